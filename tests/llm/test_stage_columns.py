"""Operators that return whole documents keep every column, whatever its name."""

import pytest
from pyspark.sql import functions as F

from strata.llm import mixture, ngram_join, passages, quality_rules

STAGES = {
    "quality": quality_rules.passing_documents,
    "near duplicates": ngram_join.keep_first_of_class,
    "passages": passages.without_repeats,
    "mixture": lambda docs: mixture.mixed_documents(docs, weights=(5, 2, 1)),
}
#: Made up: names that the operators also use for columns of their own.
CLASHING = ("row_key", "copies", "spans", "whole", "rest", "doc", "words", "size", "sources", "kept", "order", "start", "_row")


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up texts of different words, one copy, an empty and a null text.
    texts = [" ".join(f"word{(7 * k + 13 * i) % 997}" for i in range(60)) for k in range(20)]
    rows = [(k, t, f"s{k % 3}") for k, t in enumerate([*texts, texts[3], "", None])]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").select(
        "*", *[F.concat(F.lit(name), F.col("doc_id")).alias(name) for name in CLASHING])


@pytest.mark.parametrize("name", STAGES)
def test_clashing_columns_pass_through(docs, name):
    out = STAGES[name](docs)
    assert out.columns == docs.columns
    rows = out.collect()
    assert rows and all(r[c] == f"{c}{r['doc_id']}" for r in rows for c in CLASHING)


@pytest.mark.parametrize("name", STAGES)
def test_an_empty_table_stays_empty(docs, name):
    out = STAGES[name](docs.where("false"))
    assert out.columns == docs.columns and out.count() == 0
