"""Column expressions that several text operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_words(text: Column) -> Column:
    """Words of a text: runs of characters other than ASCII white space. A null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
