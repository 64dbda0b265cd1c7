"""Mixing overlapping sources to target weights by minimum-cost flow.

Documents with the same set of sources form one pattern. The patterns' sizes
flow to the quotas of their sources; a pattern may be used again, but each
further use costs more, so repeats spread evenly. What flows out of a pattern
says how often all its documents are taken, and a seeded order picks the
documents that are taken once more.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.columns import text_words
from strata.llm.flow import min_cost_flow
from strata.session import stored, table_path


def share_targets(sizes: Sequence[float], weights: Sequence[float], total: float, most: float) -> list[float]:
    """``total`` shared by ``weights``, none above ``most`` times its size; the excess is shared again by weight."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        rest = total - sum(targets[k] for k in range(len(sizes)) if k not in open_)
        weight = sum(weights[k] for k in open_)
        if weight <= 0:
            break
        for k in open_:
            targets[k] = rest * weights[k] / weight
        full = {k for k in open_ if targets[k] > most * sizes[k]}
        if not full:
            break
        for k in full:
            targets[k] = float(most * sizes[k])
        open_ -= full
    return targets


def pattern_uses(patterns: Mapping[tuple, int], targets: Mapping[str | None, float], most: int) -> dict[tuple, int]:
    """Tokens to take from each pattern of sources so that the sources meet their targets.

    The k-th use of a pattern costs k, which makes the total cost convex.
    """
    names, sources = list(patterns), list(targets)
    edges = [(0, 2 + i, patterns[p], k) for i, p in enumerate(names) for k in range(1, most + 1)]
    edges += [(2 + i, 2 + len(names) + sources.index(s), most * patterns[p], 0) for i, p in enumerate(names) for s in p]
    edges += [(2 + len(names) + i, 1, round(targets[s]), 0) for i, s in enumerate(sources)]
    flow = min_cost_flow(edges, 0, 1)
    return {p: sum(flow[i * most:(i + 1) * most]) for i, p in enumerate(names)}


def _last_taken(rows: DataFrame, rest: DataFrame) -> DataFrame:
    """(pattern, last): the documents up to ``last`` in the seeded order fill the pattern's rest.

    Two histograms over the order's leading bits narrow the place down, and
    only the documents of one small bin are added up one by one. The place
    reached is one row per pattern, which the driver has listed before, so it
    is broadcast and a pattern with most documents stays in many tasks.
    """
    rows = rows.select("pattern", "size", "order", F.shiftright("order", 51).alias("bin1"),
                       (F.shiftright("order", 39) % 4096).alias("bin2"))
    left, keys = rest.select("pattern", "left"), ["pattern"]
    for step in ("bin1", "bin2", "order"):
        sums = rows.join(F.broadcast(left), keys).groupBy(*keys, "left", step).agg(F.sum("size").alias("n"))
        ranked = sums.withColumn("upto", F.sum("n").over(Window.partitionBy(*keys).orderBy(step)))
        if step == "order":
            # The last document is taken if that brings the sum nearer to the rest.
            ranked = ranked.where(F.col("upto") - F.col("n") / 2 <= F.col("left"))
            found = ranked.groupBy(*keys).agg(F.max("order").alias("last"))
            shift = F.shiftleft("bin1", 51) + F.shiftleft("bin2", 39) - 1
            return left.join(found, keys, "left").select("pattern", F.coalesce("last", shift).alias("last"))
        ranked = ranked.where(F.col("upto") >= F.col("left")).groupBy(*keys, "left").agg(
            F.min(F.struct(step, (F.col("left") - F.col("upto") + F.col("n")).alias("_left"))).alias("_cut"))
        keys = [*keys, step]
        left = ranked.select(*keys[:-1], F.col(f"_cut.{step}").alias(step), F.col("_cut._left").alias("left"))


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float = 1.0, most: int = 3, seed: int = 5) -> DataFrame:
    """One row per document: (doc_id, row_key, sources, size, target, source_size, copies, taken).

    ``docs`` has the columns doc_id, row_key, size (long) and sources (array of
    strings, possibly with a null for an unnamed source). Sources in ascending
    order by code point, null last, get the ``weights`` in turn. Together they
    take ``share`` of all tokens; no source aims at more than ``most`` times
    its own size. ``copies`` says how often the mix takes the document, at
    most ``most`` times, and ``taken`` the tokens that makes. ``target`` and
    ``source_size`` are arrays in the order of ``sources``.

    The driver sees one row per combination of sources, never documents.
    Rows that repeat id and text stand at one place in the seeded order and are
    taken alike. Documents without tokens count in no target. An empty table
    gives an empty result.
    """
    rows = stored(docs.select("doc_id", "row_key", F.array_sort(F.array_distinct("sources")).alias("sources"), "size").withColumn(
        "order", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row_key"), 1)), "sizes")
    found = {tuple(r["sources"]): r["n"] for r in rows.groupBy("sources").agg(F.sum("size").alias("n")).collect()}
    names = sorted({s for p in found for s in p}, key=lambda s: (s is None, s or ""))
    sizes = {s: sum(n for p, n in found.items() if s in p) for s in names}
    targets = dict(zip(names, share_targets(
        list(sizes.values()), [weights[k % len(weights)] for k in range(len(names))], share * sum(found.values()), most)))
    uses = pattern_uses(found, targets, most)

    spark = docs.sparkSession
    plan = spark.createDataFrame(
        [(list(p), k, uses[p] // max(n, 1), uses[p] % max(n, 1), [float(targets[s]) for s in p], [sizes[s] for s in p])
         for k, (p, n) in enumerate(found.items())],
        "sources array<string>, pattern int, uses long, left long, target array<double>, source_size array<long>")
    # Nulls in arrays compare as equal here, which a join on the arrays themselves keeps.
    rows = rows.join(plan, "sources")
    last = stored(_last_taken(rows.select("pattern", "size", "order"), plan.where("left > 0")), "last")
    copies = F.col("uses") + (F.col("order") <= F.coalesce("last", F.lit(-1))).cast("long")
    return rows.join(last, "pattern", "left").withColumn("copies", copies).select(
        "doc_id", "row_key", "sources", "size", "target", "source_size", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def sized_documents(docs: DataFrame) -> DataFrame:
    """doc_id, row_key, size in words and the single source of each document, as :func:`mix_sources` takes them."""
    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), F.array("source").alias("sources"),
                       F.size(text_words(F.col("text"))).cast("long").alias("size"))


def mixed_documents(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """The rows of ``docs`` in the mix, each as often as :func:`mix_sources` takes it, all columns unchanged."""
    taken = mix_sources(sized_documents(docs), weights).where("copies > 0").select("row_key", "copies").distinct()
    packed = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row_key"))
    return packed.join(taken, "row_key").select(
        "doc", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc.*")


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """A mix of all documents with source weights 5, 2 and 1 in turn, as large as the documents themselves."""
    mixed = mix_sources(sized_documents(spark.read.parquet(table_path(root, "documents"))), weights=(5, 2, 1))
    return mixed.select("doc_id", "size", F.col("source_size")[0].alias("source_size"),
                        F.col("target")[0].alias("target"), "taken")
