"""Quality rules over document texts, run as a short-circuit cascade.

A rule is a condition that rejects a document. On a sample the cascade
measures what each rule costs and how much it rejects, and then asks the rules
with the most rejections per second first. A document that one rule rejects
is not shown to the later ones. The order changes the cost only, never which
documents stay. Everything here is a DataFrame expression.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.columns import text_words
from strata.operators.raster import let
from strata.session import table_path

#: Words in a window that counts as repeated if the text holds it twice.
WINDOW = 8


class Rule(NamedTuple):
    """A named condition on a text column; documents that meet it are rejected."""

    name: str
    rejects: Callable[[Column], Column]


def repeated_words(words: Column, size: int = WINDOW) -> Column:
    """Number of words that lie in a window of ``size`` words found at least twice in the array."""
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            twin = F.transform(s, lambda e, k: F.when(
                ((k > 0) & F.get(s, k - 1)["h"].eqNullSafe(e["h"])) | F.get(s, k + 1)["h"].eqNullSafe(e["h"]), e["i"]))
            return F.sort_array(F.filter(twin, lambda i: i.isNotNull()))

        total = F.aggregate(
            let(placed, starts), F.struct(F.lit(-size).alias("last"), F.lit(0).alias("n")),
            lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(size), i - a["last"])).alias("n")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(total["n"])

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(w) - size + 1), lambda i: F.xxhash64(F.slice(w, i, size)))

    return let(words, lambda w: F.when(F.size(w) <= size, 0).otherwise(let(windows(w), covered)))


def symbol_count(text: Column) -> Column:
    """Number of characters that mark code, markup or tables rather than prose."""
    text = F.coalesce(text, F.lit(""))
    return F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))


def duplicate_lines(text: Column) -> Column:
    """Number of lines with at least one word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def _share_of_letters(text: Column, pattern: str, share: float) -> Column:
    text = F.coalesce(text, F.lit(""))
    letters = F.length(F.regexp_replace(text, r"\P{L}+", ""))
    return F.length(F.regexp_replace(text, pattern, "")) > share * letters


#: Texts that are too short or mostly say the same thing again.
BASE_RULES = (
    Rule("few_words", lambda t: F.size(text_words(t)) < 20),
    Rule("repeated_words", lambda t: let(text_words(t), lambda w: 100 * repeated_words(w) > 30 * F.size(w))),
)

#: Texts that are not running prose.
PROSE_RULES = (
    Rule("symbols", lambda t: 10 * symbol_count(t) > F.size(text_words(t))),
    Rule("capitals", lambda t: _share_of_letters(t, r"\P{Lu}+", 0.5)),
    # One or two repeated lines are no sign of junk in a text of few lines.
    Rule("duplicate_lines", lambda t: let(duplicate_lines(t), lambda n: (n > 2) & (10 * n > 3 * F.size(F.split(t, "\n"))))),
)


def order_rules(sample: DataFrame, rules: Sequence[Rule], text: str = "text") -> list[Rule]:
    """``rules`` by the rejections per second that each shows alone on ``sample``, best first.

    Each rule runs twice and the second run is timed, so that compiling it doesn't count.
    """
    sample = sample.select(text).persist()
    try:
        total = sample.count()
        worth = {}
        for rule in rules:
            judged = sample.where(rule.rejects(F.col(text)))
            judged.count()
            start = time.perf_counter()
            rejected = judged.count()
            worth[rule.name] = (rejected / max(total, 1) / (time.perf_counter() - start), rule.name)
        return sorted(rules, key=lambda r: worth[r.name], reverse=True)
    finally:
        sample.unpersist()


def first_texts(docs: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` texts, read from as few partitions as hold them. They pass through the driver, so ``rows`` bounds their number."""
    texts = docs.select("text")
    return docs.sparkSession.createDataFrame(texts.take(rows), texts.schema)


def rejected(text: Column, rules: Sequence[Rule]) -> Column:
    """Whether any rule rejects the text, asked in the given order up to the first that does."""
    answer = F.lit(False)
    for rule in reversed(rules):
        answer = F.when(rule.rejects(text), True).otherwise(answer)
    return answer


def passing_documents(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + PROSE_RULES, sample_rows: int = 1000) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns.

    ``sample_rows`` bounds the rows on which costs are estimated; every row is
    judged. A null text counts as empty, so the default rules reject it.
    """
    ordered = order_rules(first_texts(docs, sample_rows), rules)
    return docs.where(~rejected(F.col("text"), ordered))


def rule_report(docs: DataFrame, sample_rows: int = 1000) -> DataFrame:
    """One row per document with the counts behind the rules and the verdict.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept. ``base_failed`` marks texts under 20
    words or with more than 30 percent repeated words; the cascade of prose
    rules judges the others. A null text counts as empty. Repeated rows are
    reported each; other columns are ignored; an empty table gives an empty
    result.
    """
    ordered = order_rules(first_texts(docs, sample_rows), PROSE_RULES)
    text = F.col("text")
    counts = let(text_words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.length(x)).alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words")))
    out = docs.select("doc_id", text, counts.alias("c"), symbol_count(text).cast("long").alias("n_symbols"),
                      duplicate_lines(text).cast("long").alias("n_dup_lines"))
    failed = (F.col("c.n_words") < 20) | (100 * F.col("c.n_repeat_words") > 30 * F.col("c.n_words"))
    return out.select("doc_id", "c.n_words", "c.word_chars", "n_symbols", "n_dup_lines", "c.n_repeat_words",
                      failed.alias("base_failed"), F.when(failed, False).otherwise(~rejected(text, ordered)).alias("kept"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts and verdict for every document."""
    return rule_report(spark.read.parquet(table_path(root, "documents")))
