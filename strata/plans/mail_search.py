"""Word search over mail bodies from a stored index.

The index has one row per word and mail, ordered by word, so a search reads
only the parts of it that can hold its words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.series import global_row_number
from strata.plans.mail import parsed_mail
from strata.session import output_folder, stored

SEARCH_WORDS = ("gas", "contract", "price")


def index_words(text: Column) -> Column:
    """Lower-cased words of a text: the longest runs of letters, combining marks and digits of any script."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0)), F.lower)


def write_word_index(mail: DataFrame, path: str) -> None:
    """Index the bodies of ``mail`` (row_key, body) in the new folder ``path``.

    ``path/words`` holds (word, row_key, uses) and ``path/mails`` the number of
    mails. The order by word and key splits a very common word over many files.
    """
    mail = stored(mail.select("row_key", index_words(F.col("body")).alias("words")), "mail-words")
    uses = mail.select("row_key", F.explode("words").alias("word")).groupBy("word", "row_key").agg(F.count("*").alias("uses"))
    uses.repartitionByRange("word", "row_key").sortWithinPartitions("word", "row_key").write.parquet(f"{path}/words")
    mail.agg(F.count("*").alias("mails")).write.parquet(f"{path}/mails")


def search_index(spark: SparkSession, path: str, words: Sequence[str]) -> DataFrame:
    """Mails of a stored index that hold at least one of ``words``: (position, row_key, matched, score), best first.

    A word counts for more the fewer mails hold it, and for somewhat more when
    a mail repeats it. Case, punctuation, order and repeats of the search words
    don't matter. Equal scores are ordered by key.
    """
    wanted = spark.range(1).select(F.array_distinct(index_words(F.lit(" ".join(words))))).first()[0]
    hits = spark.read.parquet(f"{path}/words").where(F.col("word").isin(wanted))
    mails = spark.read.parquet(f"{path}/mails").select("mails").scalar()
    weights = stored(hits.groupBy("word").agg(F.log(mails / F.count("*")).alias("weight")), "word-weights")
    found = hits.join(weights, "word").groupBy("row_key").agg(
        F.count("*").cast("int").alias("matched"), F.round(F.sum((1 + F.log("uses")) * F.col("weight")), 6).alias("score"))
    return global_row_number(found, [F.desc("score"), F.asc("row_key")], "position").select(
        F.col("position").cast("long").alias("position"), "row_key", "matched", "score")


def mail_search(spark: SparkSession, root: str, words: Sequence[str] = SEARCH_WORDS, output: str | None = None) -> DataFrame:
    """Index all mail bodies in the folder ``output`` and search the stored index for ``words``."""
    index = output_folder(spark, "mail-index", output)
    write_word_index(parsed_mail(spark, root), index)
    return search_index(spark, index, words)


MAIL_SEARCH_SQL = r"""
WITH m AS (SELECT path AS row_key, CASE WHEN regexp_matches(raw, '\r?\n\r?\n')
                  THEN regexp_replace(raw, '^(?s:.*?)\r?\n\r?\n', '') ELSE '' END AS body FROM mail_files),
w AS (SELECT row_key, lower(unnest(regexp_extract_all(body, '[\p{L}\p{M}\p{N}]+'))) AS word FROM m),
u AS (SELECT row_key, word, count(*) AS uses FROM w WHERE word IN ('gas', 'contract', 'price') GROUP BY ALL),
d AS (SELECT word, ln((SELECT count(*) FROM m) / count(*)) AS weight FROM u GROUP BY word),
s AS (SELECT row_key, count(*)::INT AS matched, round(sum((1 + ln(uses)) * weight), 6) AS score FROM u JOIN d USING (word) GROUP BY row_key)
SELECT row_number() OVER (ORDER BY score DESC, row_key) AS position, row_key, matched, score FROM s"""
