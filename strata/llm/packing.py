"""Batches of texts of similar length, with bucket boundaries that minimise padding.

The lengths of all texts form one histogram. Dynamic programming over it finds
the bucket boundaries with the least padding, if every text is padded to the
boundary of its bucket. Each bucket is then cut into batches of a fixed token
budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.columns import text_words
from strata.session import stored, table_path

#: Texts numbered by one task; a bucket has as many shards as it needs.
SHARD = 8192


def choose_boundaries(longest: np.ndarray, count: np.ndarray, total: np.ndarray, buckets: int) -> list[int]:
    """Upper ends of at most ``buckets`` length buckets with the least padding overall.

    Each bin holds ``count`` texts with ``total`` tokens, the longest of which
    has ``longest``; bins are in ascending order. If the last bucket starts
    after bin i and ends with bin j, the padding is that of the bins up to i
    plus a part linear in ``longest[j]``. So the best i for all j lie on a
    convex hull, and each bucket takes one pass over the bins.
    """
    counts, totals = ([0, *np.cumsum(x).tolist()] for x in (count, total))
    width = np.concatenate([[0], longest])
    full = width * np.array(counts) - np.array(totals)  # padding of the first j bins in one bucket
    best, cuts = full, []
    for _ in range(min(buckets, len(longest)) - 1):
        hull, slopes = [0], []
        height = [a + b for a, b in zip(best.tolist(), totals)]
        for i in range(1, len(counts)):
            while slopes and (height[i] - height[hull[-1]]) * (counts[hull[-1]] - counts[hull[-2]]) <= (
                    height[hull[-1]] - height[hull[-2]]) * (counts[i] - counts[hull[-1]]):
                hull.pop()
                slopes.pop()
            slopes.append((height[i] - height[hull[-1]]) // (counts[i] - counts[hull[-1]]))
            hull.append(i)
        cut = np.array(hull)[np.searchsorted(slopes, width)]
        cuts.append(cut)
        best = full + np.array(height)[cut] - width * np.array(counts)[cut]
    ends, j = [], len(longest)
    for cut in [*reversed(cuts), np.zeros(len(counts), int)]:
        if cut[j] < j:
            ends.append(int(longest[j - 1]))
            j = int(cut[j])
    return ends[::-1]


def length_batches(docs: DataFrame, length: str = "length", buckets: int = 16, budget: int = 65536) -> DataFrame:
    """One row per document: (doc_id, length, padded_length, batch, slot).

    ``padded_length`` is the boundary of the document's bucket, and ``batch``
    counts from 0 within the bucket. A batch holds as many documents as fit
    ``budget`` tokens after padding; a document longer than the budget forms a
    batch of its own. Only the last batch of a bucket can be short. A null
    length counts as 0. Repeated rows are packed each; other columns are
    ignored; an empty table gives an empty result.
    """
    rows = stored(docs.select("doc_id", F.coalesce(F.col(length).cast("long"), F.lit(0)).alias("length")), "lengths")
    # n different lengths take at least n * n / 2 tokens, so there are few of them even in a very large table
    bins = rows.groupBy("length").agg(F.count("*").alias("n"), F.sum("length").alias("total")).orderBy("length").collect()
    if not bins:
        return rows.select("doc_id", "length", F.col("length").alias("padded_length"),
                           F.lit(0).cast("long").alias("batch"), F.lit(0).alias("slot"))
    ends = choose_boundaries(*(np.array([b[k] for b in bins], np.int64) for k in ("length", "n", "total")), buckets)
    padded = F.lit(ends[-1])
    for end in reversed(ends[:-1]):
        padded = F.when(F.col("length") <= end, F.lit(end)).otherwise(padded)
    rows = rows.withColumn("padded_length", padded.cast("long")).withColumn("_order", F.xxhash64("doc_id", "length"))

    per_bin = {e: 0 for e in ends}
    for b in bins:
        per_bin[next(e for e in ends if b["length"] <= e)] += b["n"]
    shards = F.lit(1)
    for end, n in per_bin.items():
        shards = F.when(F.col("padded_length") == end, F.lit(-(-n // SHARD))).otherwise(shards)
    rows = rows.withColumn("_shard", F.pmod("_order", shards))
    counts = rows.groupBy("padded_length", "_shard").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("padded_length").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("padded_length", "_shard", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    size = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.greatest("padded_length", F.lit(1))))
    place = F.col("_place") - 1 + F.col("_before")
    numbered = rows.withColumn("_place", F.row_number().over(
        Window.partitionBy("padded_length", "_shard").orderBy("_order", "doc_id", "length")))
    return numbered.join(offsets, ["padded_length", "_shard"]).select(
        "doc_id", "length", "padded_length", F.floor(place / size).alias("batch"), (place % size).cast("int").alias("slot"))


def document_batches(spark: SparkSession, root: str) -> DataFrame:
    """Batches of all documents by their number of words."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return length_batches(docs.select("doc_id", F.size(text_words(F.col("text"))).alias("length")))
