"""Parsing of raw text lines into typed records, with reject reasons.

Each parser returns every input line with its parsed fields and a
``reject_reason`` column (NULL for accepted lines), so a job can both use
the clean rows and report or quarantine the rejects from the same pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import finite_decimal

# The quoted part of a field: an opening quote, then text in which doubled quotes stand for one. The possessive
# repetitions never go back, so a field of any length takes linear time and no stack.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
# A field with the comma before it. After its closing quote a field runs on to the next comma.
_FIELD = rf',({_QUOTED}(?:"[^,]*+)?|[^,]*+)'


def split_whitespace(c: Column) -> Column:
    """Fields separated by runs of white space, ignoring leading and trailing space."""
    return F.split(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+")


def parse_ngram_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """``words... year occurrences volumes`` lines, lower-cased and validated.

    Adds ``words`` (array), ``year`` (int), ``volumes`` (bigint) and
    ``reject_reason`` ('short', 'bad_year' or 'bad_volumes').
    """
    f = split_whitespace(F.lower(F.col(line)))
    parsed = lines.select("*", f.alias("_f")).withColumn("_n", F.size("_f"))
    # index 0 is an error even for try_element_at, so lines with fewer than three fields get NULL here
    year_txt = F.when(F.col("_n") >= 3, F.element_at("_f", F.col("_n") - 2))
    vol_txt = F.regexp_replace(F.try_element_at("_f", F.col("_n")), '"', "")
    reason = (F.when(F.col("_n") < 4, "short")
              .when(~year_txt.rlike("^[0-9]+$"), "bad_year")
              .when(~vol_txt.rlike("^[0-9]+$"), "bad_volumes"))
    return parsed.select(
        *lines.columns,
        F.when(F.col("_n") >= 4, F.slice("_f", 1, F.col("_n") - 3)).alias("words"),
        year_txt.try_cast("int").alias("year"), vol_txt.try_cast("bigint").alias("volumes"),
        reason.alias("reject_reason"))


def split_record(line: Column) -> Column:
    """Fields of one comma-separated record.

    A double quote opens a quoted field only as its first character. Inside,
    commas and line breaks are text and a doubled quote is one quote. Anywhere
    else a quote is an ordinary character, and so is a backslash. A quoted
    field that is never closed runs to the end of the line.
    """
    def value(field: Column) -> Column:
        quoted = F.regexp_replace(F.substring(F.regexp_extract(field, f"^{_QUOTED}", 0), 2, 2**31 - 1), '""', '"')
        return F.when(field.startswith('"'), F.concat(quoted, F.regexp_replace(field, f'^{_QUOTED}"?', ""))).otherwise(field)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1), value)


def parse_records(lines: DataFrame, fields: Sequence[str], min_fields: int, line: str = "line") -> DataFrame:
    """``lines`` with one text column per name in ``fields`` and a ``reject_reason``.

    The reason is 'header' for lines that only list the names, 'short' for
    fewer than ``min_fields`` fields, else null. Fields that a line lacks are
    null; further ones are ignored.
    """
    parsed = lines.select("*", split_record(F.col(line)).alias("_f"))
    reason = F.when(F.col(line) == ",".join(fields), "header").when(F.size("_f") < min_fields, "short")
    return parsed.select(*lines.columns, *(F.get("_f", F.lit(i)).alias(name) for i, name in enumerate(fields)),
                         reason.alias("reject_reason"))


# Columns of the song extract, also its header line.
SONG_FIELDS = ("track_id", "title", "artist_name", "duration", "year")


def parse_song_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Song lines as typed columns: track_id, title, artist, duration, year, reject_reason.

    Reasons, first that applies: 'header', 'short' (fewer than 4 fields),
    'empty_artist', 'bad_duration' (not a finite decimal number). ``year`` is
    null if it is absent, 0 or no whole number.
    """
    parsed = parse_records(lines, SONG_FIELDS, 4, line)
    artist, duration = F.trim("artist_name"), finite_decimal("duration")
    year = F.when(F.trim("year").rlike(r"^[+-]?[0-9]+$"), F.trim("year").try_cast("int"))
    reason = (F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
              .when(artist.isNull() | (artist == ""), "empty_artist")
              .when(duration.isNull(), "bad_duration"))
    return parsed.select(*lines.columns, "track_id", "title", artist.alias("artist"), duration.alias("duration"),
                         F.when(year != 0, year).alias("year"), reason.alias("reject_reason"))


def write_rejects(parsed: DataFrame, path: str) -> None:
    """Write rejected lines with their reason to a quarantine folder."""
    parsed.where(F.col("reject_reason").isNotNull()).write.mode("errorifexists").parquet(path)
