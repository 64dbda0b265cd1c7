"""Column expressions for cleaning raw text fields.

All of these are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Occurrence times in the incident feed: 12-hour clock with an AM/PM marker.
INCIDENT_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: str | Column, fmt: str = INCIDENT_TIME_FORMAT) -> Column:
    """Text to ``timestamp_ntz``; NULL when the text does not match ``fmt``.

    Impossible dates (30 February) and other layouts give NULL rather than an
    error, so ANSI mode can stay on. The wall-clock value is kept: parsing and
    the cast back to a zone-less timestamp both use the session zone (UTC).
    """
    return F.try_to_timestamp(col_of(c), F.lit(fmt)).cast("timestamp_ntz")


def strip_ws(c: str | Column) -> Column:
    """Trim all leading and trailing white space (tabs and newlines too)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def normalize_key(c: str | Column) -> Column:
    """Trim, collapse inner white-space runs to one space, upper-case."""
    return F.upper(F.regexp_replace(strip_ws(c), r"\s+", " "))


def padded_code(c: str | Column, width: int = 4) -> Column:
    """Trim and left-pad with zeros to ``width``; longer values stay as they are."""
    t = F.trim(col_of(c))
    return F.when(F.length(t) > width, t).otherwise(F.lpad(t, width, "0"))


def padded_digits(c: str | Column, width: int = 4) -> Column:
    """Zero-padded key for values of 1..``width`` ASCII digits, else NULL."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(rf"^[0-9]{{1,{width}}}$"), F.lpad(t, width, "0"))


def is_true_text(c: str | Column) -> Column:
    """``true`` only for the exact text 'true'; NULL and anything else are false."""
    return F.coalesce(col_of(c) == F.lit("true"), F.lit(False))


def text_to_bool(c: str | Column) -> Column:
    """'true'/'false' after trimming and ignoring case; NULL otherwise."""
    t = F.lower(F.trim(col_of(c)))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def parse_grouped_number(c: str | Column, thousands: str = ",") -> Column:
    """Numbers written with group separators, e.g. '1,234.50'; NULL for any other text, 'NaN' and 'Infinity' included."""
    return finite_decimal(F.regexp_replace(col_of(c), thousands, ""))


def finite_decimal(c: str | Column) -> Column:
    """Plain decimal text ('172.5', '-3', '.5') as double; NULL otherwise.

    Rejects 'NaN', 'Infinity', exponents and any other text, so only finite
    numbers survive.
    """
    t = F.trim(col_of(c))
    return F.when(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), t.try_cast("double"))


def all_digits(c: str | Column) -> Column:
    return col_of(c).rlike(r"^[0-9]+$")


def district_in_range(c: str | Column, low: int = 1, high: int = 25,
                      exclude: tuple[int, ...] = (13, 21, 23)) -> Column:
    """All-digit district codes whose value lies in [low, high] minus ``exclude``."""
    v = col_of(c).try_cast("bigint")
    return F.coalesce(all_digits(c) & v.between(low, high) & ~v.isin(*exclude), F.lit(False))
