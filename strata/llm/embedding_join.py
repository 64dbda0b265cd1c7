"""Near-duplicate vectors: p-stable hashing of normalised vectors, then exact cosine checks.

For unit vectors the Euclidean distance fixes the cosine, so quantised random
projections (a p-stable hash) bring similar vectors into one bucket. Each of
several tables joins a number of projections into one bucket key. Only equal
labels are compared, so each label gets the tables that its own size needs.
Buckets are cut into cells of two blocks, so a crowded bucket spreads over many tasks, and
a cell reports counts and one link per vector instead of its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrays import group_starts, grouped, mix
from strata.llm.graphs import local_labels
from strata.operators.graph import connected_components
from strata.session import stored, table_path

#: Vectors in a block; a cell compares two blocks.
BLOCK = 512
#: Width of a quantisation step, in units of the distance between unit vectors.
WIDTH = 2.0
#: Vectors at right angles that may share a bucket by chance. Comparing them costs less than more tables would.
CHANCE_MEETINGS = 64


def collision_rate(distance: float, width: float = WIDTH) -> float:
    """Probability that one quantised Gaussian projection agrees for two points at ``distance``."""
    r = width / distance
    return math.erf(r / math.sqrt(2)) - math.sqrt(2 / math.pi) / r * (1 - math.exp(-r * r / 2))


def choose_projections(n: Column) -> Column:
    """Projections per table that leave at most ``CHANCE_MEETINGS`` for each of ``n`` vectors; 0 if there are no more than that."""
    return F.greatest(F.lit(0), F.ceil(F.log(n / CHANCE_MEETINGS) / -math.log(collision_rate(math.sqrt(2))))).cast("int")


def choose_tables(similarity: float, recall: float, projections: int) -> int:
    """Tables needed to find a pair at ``similarity`` with probability ``recall``."""
    if similarity >= 1 or not projections:
        return 1
    rate = collision_rate(math.sqrt(2 - 2 * similarity)) ** projections
    return math.ceil(math.log(1 - recall) / math.log1p(-rate))


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision. Their largest components are divided out first, so no square overflows."""
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def bucket_keys(unit: np.ndarray, projections: int, tables: int, seed: int) -> np.ndarray:
    """One bucket key per row and table; vectors of different lengths never share one."""
    rng = np.random.default_rng([seed, unit.shape[1]])
    planes = rng.standard_normal((unit.shape[1], projections * tables))
    steps = np.floor((unit @ planes) / WIDTH + rng.random(projections * tables)).astype(np.int64).view(np.uint64)
    places = mix(np.arange(1, projections * tables + 1, dtype=np.uint64) + (np.uint64(unit.shape[1]) << np.uint64(32)))
    return mix(steps + places).reshape(len(unit), tables, projections).sum(axis=2, dtype=np.uint64) + np.uint64(unit.shape[1])


def _hasher(similarity: float, recall: float, seed: int):
    """Arrow function from vectors to one bucket key per table."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, projections = batch["vector"], batch["projections"].to_numpy()
            starts, flat = vectors.offsets.to_numpy() - vectors.offsets[0].as_py(), vectors.flatten().to_numpy()
            sizes, found = np.diff(starts), [None] * batch.num_rows
            for size, count in {*zip(sizes.tolist(), projections.tolist())}:
                rows = np.flatnonzero((sizes == size) & (projections == count))
                for some in np.array_split(rows, len(rows) // 1024 + 1):
                    unit = unit_vectors(flat[starts[some][:, None] + np.arange(size)])
                    keys = bucket_keys(unit, count, choose_tables(similarity, recall, count), seed).view(np.int64)
                    for row, key in zip(some, keys):
                        found[row] = key
            yield pa.RecordBatch.from_arrays([batch["class"], batch["label"], batch["projections"], pa.array(found, pa.list_(pa.int64()))],
                                             ["class", "label", "projections", "keys"])
    return hashed


def _verifier(similarity: float, recall: float, seed: int):
    """Arrow function that compares each cell exactly and returns counts and one link per vector."""
    def links(table: pa.Table) -> tuple[np.ndarray, ...] | None:
        ids, copies, block = (table[c].to_numpy() for c in ("class", "copies", "block"))
        unit = unit_vectors(np.stack(table["vector"].to_numpy()))
        linked = unit @ unit.T >= similarity
        np.fill_diagonal(linked, False)
        if table["low"][0].as_py() != table["high"][0].as_py():
            linked &= block[:, None] != block[None, :]
        some = np.flatnonzero(linked.any(axis=1))
        if not len(some):
            return None
        # A pair may share several buckets; it counts in the first table where it meets.
        linked, count, place = linked[np.ix_(some, some)], table["projections"][0].as_py(), table["place"][0].as_py()
        keys = bucket_keys(unit[some], count, choose_tables(similarity, recall, count), seed)
        for earlier in range(place):
            linked &= keys[:, earlier][:, None] != keys[:, earlier][None, :]
        ids, copies, some = ids[some], copies[some], linked.any(axis=1)
        return (ids[some], (linked @ copies)[some], ids[local_labels(linked)][some]) if some.any() else None

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches, "label", "place", "key", "low", "high"):
            cells = np.append(group_starts(table, "label", "place", "key", "low", "high"), table.num_rows)
            found = [links(table.slice(a, b - a)) for a, b in zip(cells[:-1], cells[1:]) if b - a > 1]
            found = [x for x in found if x]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                 ["class", "links", "hub"])
    return verify


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.93, recall: float = 0.999,
                           seed: int = 11) -> DataFrame:
    """One row per vector: (vec_id, n_links, component_id, kept).

    Two vectors are linked if they have the same non-null label, the same
    length and a cosine of at least ``similarity`` in double precision.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest vec_id that links reach, and ``kept`` marks the vector that
    carries this id. A pair exactly at ``similarity`` is found with probability
    ``recall``, closer pairs more often; no pair below it is linked.

    A vector links with nothing if its label is null, or if it is null, empty,
    zero or holds a null, NaN or infinite component. Repeated rows are copies
    of each other and link. Other columns are ignored; an empty table gives an
    empty result.
    """
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"),
                          F.transform("embedding", lambda v: v.cast("double") + 0.0).alias("exact"))
    usable = F.col("label").isNotNull() & ~F.exists("exact", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    # Dividing by the largest component first keeps squares of extreme values finite.
    rows = rows.withColumn("top", F.when(usable, F.array_max(F.transform("exact", F.abs)))).withColumn(
        "exact", F.when(F.col("top") > 0, F.transform("exact", lambda v: v / F.col("top"))))
    rows = rows.withColumn("norm", F.sqrt(F.aggregate("exact", F.lit(0.0), lambda s, v: s + v * v)))
    unit = F.transform("exact", lambda v: v / F.col("norm"))
    rows = stored(rows.select("vec_id", "label", "vector", F.when(F.col("norm").isNotNull(), F.xxhash64("label", unit)).alias("class")),
                  "vectors")

    classes = stored(rows.where("class IS NOT NULL").groupBy("class").agg(
        F.first("label").alias("label"), F.min("vec_id").alias("first_id"), F.count("*").alias("copies"),
        F.first("vector").alias("vector")), "classes")
    sizes = stored(classes.groupBy("label").agg(choose_projections(F.count("*")).alias("projections")), "label-sizes")
    hashed = stored(classes.join(sizes, "label").select("class", "label", "projections", "vector").mapInArrow(
        _hasher(similarity, recall, seed), "class long, label long, projections int, keys array<long>"), "hashes")
    buckets = hashed.select("class", "label", "projections", F.posexplode("keys").alias("place", "key"))
    shared = stored(buckets.groupBy("label", "place", "key").agg(F.count("*").alias("n")).where("n > 1").withColumn(
        "blocks", F.ceil(F.col("n") / BLOCK)).drop("n"), "shared-buckets")
    cells = buckets.join(shared, ["label", "place", "key"]).withColumn("block", F.pmod("class", "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cells = cells.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other", "blocks")
    cells = cells.join(classes.select("class", "copies", "vector"), "class")
    order = ["label", "place", "key", "low", "high"]
    links = stored(cells.repartition(*order).sortWithinPartitions(*order).mapInArrow(
        _verifier(similarity, recall, seed), "class long, links long, hub long"), "links")

    joined = connected_components(links.where("class <> hub").select(F.col("class").alias("src"), F.col("hub").alias("dst")))
    labelled = stored(classes.select("class", "first_id", "copies").join(
        joined.withColumnRenamed("vertex_id", "class"), "class", "left").join(
        links.groupBy("class").agg(F.sum("links").alias("links")), "class", "left").withColumn(
        "component", F.coalesce("component", "class")), "labelled")
    heads = stored(labelled.groupBy("component").agg(F.min("first_id").alias("head")), "heads")
    found = labelled.join(heads, "component").select(
        "class", "head", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    out = rows.select("vec_id", "class").join(found, "class", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("head", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def vector_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of all vectors with equal labels and a cosine of 0.93 or more."""
    return near_duplicate_vectors(spark.read.parquet(table_path(root, "embeddings")))
