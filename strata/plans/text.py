"""Text-line jobs: n-gram statistics and the song-extract map-reduce job.

Both read raw lines exactly as delivered, parse them with validation, count
rejects by reason, and aggregate the accepted records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import materialize, output_folder, spread, stored
from strata.sources.catalog import create_table_as, ensure_database
from strata.sources.delimited import write_delimited, write_report
from strata.sources.tables import read_table
from strata.sources.text import parse_ngram_lines, parse_song_lines, write_rejects

# Substrings whose yearly mean volume counts the n-gram job reports.
NGRAM_SUBSTRINGS = ("nu", "chi", "haw")


def _ngrams(spark: SparkSession, root: str) -> DataFrame:
    return parse_ngram_lines(spread(read_table(spark, root, "ngram_lines")))


def _contains(pattern: str):
    return lambda word: word.contains(pattern)


def _write_reject_counts(counts: DataFrame, path: str) -> None:
    write_report(counts, path, "%s %d", ["reason", "lines"], ["reason"])


def ngram_substring_means(spark: SparkSession, root: str, patterns: Sequence[str] = NGRAM_SUBSTRINGS,
                          output: str | None = None) -> DataFrame:
    """Mean volumes per (year, substring), one observation per word and substring in it.

    Also writes 'year,substring,mean' lines to ``means`` and the number of
    rejected lines per reason to ``rejects``, both below ``output``. Rejected
    lines form groups of their own in the same aggregation, so the lines are
    read once.
    """
    output = output_folder(spark, "ngram-means", output)
    accepted = F.col("reject_reason").isNull()
    inside = F.concat(*[F.array_repeat(F.lit(p), F.size(F.filter("words", _contains(p)))) for p in patterns])
    seen = _ngrams(spark, root).select(
        F.col("reject_reason").alias("reason"), F.when(accepted, F.col("year")).alias("year"), "volumes",
        F.explode(F.when(accepted, inside).otherwise(F.array(F.lit(None).cast("string")))).alias("substring"))
    groups = materialize(seen.groupBy("reason", "year", "substring").agg(
        F.avg("volumes").alias("mean_volumes"), F.count("*").alias("lines")))
    _write_reject_counts(groups.where("reason IS NOT NULL"), f"{output}/rejects")
    means = groups.where("reason IS NULL").select("year", "substring", "mean_volumes")
    write_delimited(means, f"{output}/means", header=False)
    return means


def reject_counts(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNotNull()).groupBy(
        F.col("reject_reason").alias("reason")).agg(F.count(F.lit(1)).alias("lines"))


def longest_ngram_word(spark: SparkSession, root: str) -> DataFrame:
    """The longest word of valid lines (ties: smallest in byte order), as one row."""
    ok = _ngrams(spark, root).where(F.col("reject_reason").isNull())
    words = ok.select(F.explode("words").alias("word")).select("word", F.length("word").alias("length"))
    best = words.agg(F.min(F.struct((-F.col("length")).alias("neg"), F.col("word"))).alias("b"))
    return best.select(F.col("b.word").alias("word"), (-F.col("b.neg")).cast("int").alias("length")) \
        .where(F.col("word").isNotNull())


def _songs(spark: SparkSession, root: str) -> DataFrame:
    return parse_song_lines(spread(read_table(spark, root, "song_lines")))


def artist_longest_duration(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Longest song of each artist.

    Also writes 'artist,duration' lines to ``durations`` and the number of
    rejected lines per reason to ``rejects``, both below ``output``. One
    aggregation gives both, as in :func:`ngram_substring_means`.
    """
    output = output_folder(spark, "artist-durations", output)
    accepted = F.col("reject_reason").isNull()
    groups = stored(_songs(spark, root).groupBy(
        F.col("reject_reason").alias("reason"), F.when(accepted, F.col("artist")).alias("artist")).agg(
        F.max("duration").alias("max_duration"), F.count("*").alias("lines")), "artists")
    _write_reject_counts(groups.where("reason IS NOT NULL"), f"{output}/rejects")
    longest = groups.where("reason IS NULL").select("artist", "max_duration")
    write_delimited(longest, f"{output}/durations", header=False)
    return longest


def song_line_rejects(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Rejected song lines per reason; the lines go to the quarantine folder ``output`` with their reason."""
    parsed, output = _songs(spark, root), output_folder(spark, "song-rejects", output)
    write_rejects(parsed, output)
    return reject_counts(spark.read.schema(parsed.schema).parquet(output))


def song_catalogue_load(spark: SparkSession, root: str, table: str = "music.songs", output: str | None = None) -> DataFrame:
    """Load the valid song lines into a typed catalog table and return its rows.

    The table is replaced. The number of skipped lines per reason is written as
    text lines to ``output``. Columns: track_id, title, artist_name, duration,
    year.
    """
    ensure_database(spark, table.split(".")[0])
    parsed = stored(_songs(spark, root), "song-lines")
    _write_reject_counts(reject_counts(parsed), output_folder(spark, "skipped-songs", output))
    create_table_as(parsed.where("reject_reason IS NULL").select(
        "track_id", "title", F.col("artist").alias("artist_name"), "duration", "year"), table)
    return spark.table(table)


_NGRAM_VALID = r"""
l AS (SELECT regexp_split_to_array(regexp_replace(lower(line), '^\s+|\s+$', '', 'g'), '\s+') AS f
      FROM ngram_lines),
v AS (SELECT f, len(f) AS n FROM l
      WHERE len(f) >= 4 AND regexp_full_match(f[len(f) - 2], '[0-9]+')
        AND regexp_full_match(replace(f[len(f)], '"', ''), '[0-9]+')),
w AS (SELECT unnest(f[1:n - 3]) AS word, f[n - 2]::INT AS year, replace(f[n], '"', '')::BIGINT AS volumes FROM v)"""

NGRAM_SUBSTRING_MEANS_SQL = "WITH" + _NGRAM_VALID + """,
s AS (SELECT year, volumes, word, unnest(['nu', 'chi', 'haw']) AS substring FROM w)
SELECT year, substring, avg(volumes) AS mean_volumes FROM s WHERE contains(word, substring) GROUP BY 1, 2"""

LONGEST_NGRAM_WORD_SQL = "WITH" + _NGRAM_VALID + """
SELECT word, length(word)::INT AS length FROM w ORDER BY length(word) DESC, word LIMIT 1"""


def ngram_yearly_volume_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total volumes and valid lines per year of the n-gram extract (the denominators for shares)."""
    ok = _ngrams(spark, root).where(F.col("reject_reason").isNull())
    return ok.groupBy("year").agg(F.sum("volumes").alias("total_volumes"), F.count(F.lit(1)).alias("lines"))


NGRAM_YEARLY_VOLUME_TOTALS_SQL = "WITH" + _NGRAM_VALID.replace(
    "w AS (SELECT unnest(f[1:n - 3]) AS word, f[n - 2]::INT AS year, replace(f[n], '\"', '')::BIGINT AS volumes FROM v)",
    "w AS (SELECT f[n - 2]::INT AS year, replace(f[n], '\"', '')::BIGINT AS volumes FROM v)") + """
SELECT year, sum(volumes)::BIGINT AS total_volumes, count(*) AS lines FROM w GROUP BY year"""
