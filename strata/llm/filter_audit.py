"""How document filters interact: what each one removes in every order of use.

A document is reduced to the set of filters that it fails, so a part of the
corpus becomes one count per set. A walk over all subsets of filters in
Gray-code order toggles one filter a time. It keeps, for every set of failures,
the number of active filters that reject it, and the running number of
survivors. Each step of each order is then the difference of two stored states.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.columns import text_words
from strata.operators.raster import let
from strata.session import stored, table_path

#: What the filters of :func:`document_failures` reject.
FILTERS = {
    "A": "fewer than 200 words",
    "B": "less than half of the words are distinct",
    "C": "more than 2% capital letters A-Z",
    "D": "any of # $ % & * |",
    "E": "the same text as a document with a smaller id",
}
#: Parts that are walked together.
PARTS_AT_ONCE = 64


def subset_states(cells: np.ndarray) -> np.ndarray:
    """Survivors under every subset of filters, both indexed by bit sets on axis 1.

    ``cells[:, s]`` counts what fails exactly the filters in ``s``.
    """
    size = cells.shape[1]
    fails, active = np.zeros(size, int), 0
    states, alive = np.empty_like(cells), cells.sum(axis=1)
    states[:, 0] = alive
    for step in range(1, size):
        bit = step & -step  # the one filter that changes between neighbours of a Gray code
        active ^= bit
        met = (np.arange(size) & bit) > 0
        if active & bit:
            alive = alive - cells[:, met & (fails == 0)].sum(axis=1)
            fails[met] += 1
        else:
            fails[met] -= 1
            alive = alive + cells[:, met & (fails == 0)].sum(axis=1)
        states[:, active] = alive
    return states


def audit_orders(cells: DataFrame, filters: Sequence[str], measures: Sequence[str] = ()) -> DataFrame:
    """One row per part, order of ``filters`` and step, from counts per part and set of failed filters.

    ``cells`` has the columns part, fails (bit i set: fails filter i), n, and
    one count per name in ``measures``. Columns of the result: part,
    filter_order, step (from 1), kept, removed, redundant (fails this filter
    but was removed earlier), unique_fails (fails no other filter), ``X_lost``
    for each measure X, and shapley (what the filter removes, summed over all
    orders). All orders are listed, so the number of filters should stay small.
    """
    orders = list(permutations(range(len(filters))))
    used = np.array([[sum(1 << f for f in order[:k]) for k in range(len(filters) + 1)] for order in orders])
    before, after, current = used[:, :-1].ravel(), used[:, 1:].ravel(), np.array(orders).ravel()
    names = pa.array(np.repeat(["".join(filters[f] for f in order) for order in orders], len(filters)))
    steps = np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders))
    counts = ["n", *measures]
    fields = ["kept", "removed", "redundant", "unique_fails", *(f"{m}_lost" for m in measures), "shapley"]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, PARTS_AT_ONCE):
                some = batch.slice(low, PARTS_AT_ONCE).to_pylist()
                table = np.zeros((len(some), 1 << len(filters), len(counts)), np.int64)
                for place, row in enumerate(some):
                    for cell in row["cells"]:
                        table[place, cell["fails"]] = [cell[c] for c in counts]
                states = subset_states(table)
                lost = states[:, before] - states[:, after]
                alone, removed = 1 << current, lost[:, :, 0]
                failing = states[:, [0], 0] - states[:, alone, 0]
                share = np.stack([removed[:, current == f].sum(axis=1) for f in range(len(filters))], axis=1)
                columns = [states[:, after, 0], removed, failing - removed, table[:, alone, 0],
                           *np.moveaxis(lost[:, :, 1:], 2, 0), share[:, current]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([r["part"] for r in some], len(steps)), pa.string()),
                     pa.concat_arrays([names] * len(some)), pa.array(np.tile(steps, len(some))),
                     *(pa.array(c.ravel()) for c in columns)], ["part", "filter_order", "step", *fields])

    listed = cells.groupBy("part").agg(F.collect_list(F.struct("fails", *counts)).alias("cells"))
    return listed.mapInArrow(walk, "part string, filter_order string, step int, " + ", ".join(f"{f} long" for f in fields))


def document_failures(docs: DataFrame) -> DataFrame:
    """(doc_id, part, fails) per document: its source and the bit set of the ``FILTERS`` that it fails.

    Null sources and texts count as empty. A document without an id is never a
    copy and has none. Repeated rows are judged each; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    words = let(text_words(text), lambda w: F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("different")))
    judged = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"),
                         F.unhex(F.md5(text)).alias("digest"), words.alias("words"),
                         (100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 2 * F.length(text)).alias("C"),
                         text.rlike("[#$%&*|]").alias("D"))
    fails = [F.col("words.n") < 200, 100 * F.col("words.different") < 50 * F.col("words.n"), F.col("C"), F.col("D")]
    bits = sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))
    judged = stored(judged.select("doc_id", "part", "digest", bits.alias("fails")), "judged")
    # Only texts that occur under several ids are joined back. The table is stored, so a very common text can be split.
    copied = stored(judged.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where(
        "first < last").drop("last"), "copied")
    copy = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    return judged.join(copied, "digest", "left").select(
        "doc_id", "part", (F.col("fails") + F.when(copy, 1 << 4).otherwise(0)).alias("fails"))


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Interaction of the five ``FILTERS`` per source, in all 120 orders; see :func:`audit_orders`.

    ``good_lost`` and ``toxic_lost`` count removed documents that ``labels``
    marks with quality = 1 and toxic = 1. Of repeated labels of a document, one
    such mark is enough. An empty table of documents gives an empty result.
    """
    marks = stored(labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic")), "marks")
    cells = document_failures(docs).join(marks, "doc_id", "left").groupBy("part", "fails").agg(
        F.count("*").alias("n"), *(F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in ("good", "toxic")))
    return audit_orders(cells, list(FILTERS), ("good", "toxic"))


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """Filter interactions over all documents."""
    return audit_documents(*(spark.read.parquet(table_path(root, t)) for t in ("documents", "labels")))
