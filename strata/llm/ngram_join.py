"""Near-duplicate documents: a Jaccard join on word n-grams with MinHash banding.

Documents with the same words in the same order form one class and are
compared once. Each class gets a MinHash signature cut into bands. Classes
that share a band are candidates, and every candidate group is verified on
the full n-gram sets. Chance candidates can chain into large groups of texts
that have little in common, such as pages of one template. So before a large
group is verified, the links inside its bands that the signatures refute are
dropped, which leaves only groups of likely duplicates. Groups of any size are cut into cells of two blocks, so
no task holds more than two blocks of documents, and a cell reports a count
and one link per document instead of its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrays import chunks, group_starts, grouped, mix, ngram_hashes, text_bytes, word_hashes
from strata.llm.graphs import local_labels
from strata.operators.graph import connected_components
from strata.session import stored, table_path

#: Classes in a block; a cell compares two blocks.
BLOCK = 256


def choose_bands(similarity: float, recall: float, most_hashes: int = 256) -> tuple[int, int]:
    """(bands, rows per band) that find a pair at ``similarity`` with probability ``recall``.

    More rows per band mean fewer false candidates but more bands; the result
    has the most rows that keep the signature within ``most_hashes`` values.
    """
    best = (math.ceil(math.log(1 - recall) / math.log(1 - similarity)), 1)
    for rows in range(2, 33):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-similarity**rows))
        if bands * rows > most_hashes:
            break
        best = (bands, rows)
    return best


def _signer(n: int, bands: int, rows: int):
    """Arrow function from (doc_id, row_key, text) to word-order fingerprints, band hashes and a byte per hash."""
    rng = np.random.default_rng(7)
    factors = rng.integers(1 << 31, 1 << 32, bands * rows, dtype=np.uint32) | np.uint32(1)
    shifts = rng.integers(0, 1 << 32, bands * rows, dtype=np.uint32)
    places = mix(np.arange(1, bands * rows + 1, dtype=np.uint64))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            words_hash = np.zeros(batch.num_rows, np.uint64)
            keys = np.zeros((batch.num_rows, bands), np.uint64)
            filled = np.zeros(batch.num_rows, dtype=bool)
            sketches = np.zeros((batch.num_rows, bands * rows), np.uint8)
            for i, j in chunks(offsets):
                words, bounds = word_hashes(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
                has = np.diff(bounds) > 0
                if not has.any():
                    continue
                filled[i:j] = has
                place = (np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))).astype(np.uint64)
                order = mix(words + place * np.uint64(0x9E3779B97F4A7C15))
                words_hash[i:j][has] = mix(np.add.reduceat(order, bounds[:-1][has]))
                grams, starts = ngram_hashes(words, bounds, n)
                grams, starts = (grams >> np.uint64(32)).astype(np.uint32), starts[:-1][has]
                found = np.zeros((int(has.sum()), bands), np.uint64)
                some = np.flatnonzero(has) + i
                for k in range(bands * rows):
                    least = np.minimum.reduceat(grams * factors[k] + shifts[k], starts)
                    sketches[some, k] = least & np.uint32(255)
                    found[:, k // rows] += mix(least.astype(np.uint64) + places[k])
                keys[i:j][has] = found
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["row_key"],
                pa.array(words_hash.view(np.int64), mask=~filled),
                pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(filled * bands)]).astype(np.int32),
                                         keys[filled].ravel().view(np.int64)),
                pa.array([s.tobytes() for s in sketches], pa.binary()),
            ], ["doc_id", "row_key", "words", "bands", "sketch"])
    return sign


def likely_groups(sketches: np.ndarray, least_equal: int) -> np.ndarray:
    """Index of a group member for each row; rows that agree in ``least_equal`` places share a group, directly or by others."""
    hubs, left = np.arange(len(sketches)), np.arange(len(sketches))
    while len(left):
        hub, left, reached = left[0], left[1:], [left[0]]
        while reached and len(left):
            near = (sketches[left] == sketches[reached.pop()]).sum(axis=1) >= least_equal
            hubs[left[near]] = hub
            reached += left[near].tolist()
            left = left[~near]
    return hubs


def _linker(least_equal: int):
    """Arrow function from cells of documents that share a band to one likely link per document."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches, "key", "low", "high"):
            ids, sketches = table["words"].to_numpy(), table["sketch"].to_pylist()
            cells = [*group_starts(table, "key", "low", "high"), table.num_rows]
            for a, b in zip(cells[:-1], cells[1:]):
                hubs = likely_groups(np.stack([np.frombuffer(s, np.uint8) for s in sketches[a:b]]), least_equal)
                linked = hubs != np.arange(b - a)
                if linked.any():
                    yield pa.RecordBatch.from_arrays([pa.array(ids[a:b][linked]), pa.array(ids[a:b][hubs[linked]])], ["src", "dst"])
    return link


def _cells(rows: DataFrame, *group: str) -> DataFrame:
    """Rows with a number of ``blocks`` per group, copied to every pair of blocks (low, high) that holds their own."""
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    cells = rows.withColumn("block", F.pmod(F.col("words"), F.col("blocks"))).withColumn("other", other)
    return cells.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop(
        "other", "blocks").repartition(*group, "low", "high").sortWithinPartitions(*group, "low", "high")


def _without_chains(groups: DataFrame, classes: DataFrame, keys: DataFrame, similarity: float, hashes: int) -> DataFrame:
    """Candidate groups (words, component), those beyond one block cut where signatures refute every link.

    A pair at ``similarity`` agrees in too few hashes with a probability below one in a billion.
    """
    sizes = stored(groups.groupBy("component").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK).select("component"), "large-groups")
    if sizes.isEmpty():
        return groups
    large = stored(groups.join(sizes, "component").select("words"), "large-group-members")
    shared = keys.join(large, "words")
    blocks = stored(shared.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("n")).where(
        "n > 1").drop("n"), "band-sizes")
    rows = shared.join(blocks, "key").join(classes.select("words", "sketch"), "words")
    least_equal = math.floor(hashes * similarity - 6 * math.sqrt(hashes * similarity * (1 - similarity)))
    likely = stored(_cells(rows, "key").mapInArrow(_linker(least_equal), "src long, dst long"), "likely-links")
    rest = groups.join(sizes, "component", "left_anti").select("words", "component")
    return stored(rest.unionByName(connected_components(likely).withColumnRenamed("vertex_id", "words")), "groups")


def _gram_sets(n: int):
    """Arrow function that replaces a text by its sorted set of n-gram hashes."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            found = []
            for i, j in chunks(offsets):
                grams, starts = ngram_hashes(*word_hashes(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]), n)
                found += [np.unique(grams[a:b]).tobytes() for a, b in zip(starts[:-1], starts[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in batch.schema.names if c != "text"), pa.array(found, pa.binary())],
                [*(c for c in batch.schema.names if c != "text"), "grams"])
    return sets


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of intersection sizes of sorted sets without repeats."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column = (np.cumsum(shared) - 1)[column][keep := shared[column]]
    owner, total = owner[keep], np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for low in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        total += part @ part.T
    return total


def _verifier(similarity: float):
    """Arrow function that verifies each cell and returns counts and one link per document."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches, "component", "low", "high"):
            ids, copies, block = (table[c].to_numpy() for c in ("words", "copies", "block"))
            cells, grams = group_starts(table, "component", "low", "high"), table["grams"].to_pylist()
            out: list[tuple[np.ndarray, ...]] = []
            for a, b in zip(cells, [*cells[1:], table.num_rows]):
                _, first = np.unique(ids[a:b], return_index=True)  # repeated rows of one document count once here
                rows = first + a
                if len(rows) < 2:
                    continue
                sets = [np.frombuffer(grams[r], np.uint64) for r in rows]
                size, both = np.array([len(s) for s in sets], np.float64), overlaps(sets).astype(np.float64)
                linked = both / (size[:, None] + size[None, :] - both) >= similarity
                np.fill_diagonal(linked, False)
                if block[rows].min() != block[rows].max():
                    linked &= block[rows][:, None] != block[rows][None, :]
                elif table["low"][int(a)] != table["high"][int(a)]:
                    continue
                if linked.any():
                    some = linked.any(axis=1)
                    out.append((ids[rows][some], (linked @ copies[rows])[some], ids[rows][local_labels(linked)][some]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)],
                                                 ["words", "links", "hub"])
    return verify


def near_duplicate_classes(docs: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One row per document: (doc_id, row_key, class_id, n_links, kept).

    Two documents are linked if the Jaccard similarity of their sets of
    ``n``-word n-grams is at least ``similarity``. Linked documents share
    ``class_id``, the smallest doc_id that links reach. ``n_links`` counts the
    other documents linked directly, copies included. ``kept`` marks one
    document of each class; ``row_key`` identifies a row by its id and text.

    A text of fewer than ``n`` words has a single n-gram of all its words.
    Null texts and texts without words link with nothing and are kept. A null
    doc_id counts as larger than all others. Rows that repeat both id and text
    are copies of each other and share one ``row_key``. Other columns are
    ignored; an empty table gives an empty result.
    """
    bands, rows = choose_bands(similarity, recall)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    docs = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    signed = stored(docs.mapInArrow(_signer(n, bands, rows),
                                    "doc_id long, row_key long, words long, bands array<long>, sketch binary"), "signatures")
    own = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_key")
    classes = stored(signed.where("words IS NOT NULL").groupBy("words").agg(
        F.min(own).alias("first"), F.count("*").alias("copies"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "classes")

    keys = classes.select("words", F.explode("bands").alias("key"))
    hubs = stored(keys.groupBy("key").agg(F.min("words").alias("hub"), F.max("words").alias("_most")).where("hub < _most").select(
        "key", "hub"), "hubs")
    candidates = keys.join(hubs, "key").where("words <> hub").select(
        F.col("words").alias("src"), F.col("hub").alias("dst"))
    groups = stored(connected_components(candidates).withColumnRenamed("vertex_id", "words"), "candidates")
    groups = _without_chains(groups, classes, keys, similarity, bands * rows)
    blocks = stored(groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")), "group-sizes")
    members = groups.join(blocks, "component").join(classes.select("words", "copies", "first.row_key"), "words")
    sets = docs.select("row_key", "text").join(members, "row_key").select(
        "component", "blocks", "words", "copies", "text").mapInArrow(
        _gram_sets(n), "component long, blocks long, words long, copies long, grams binary")
    links = stored(_cells(sets, "component").mapInArrow(_verifier(similarity), "words long, links long, hub long"), "links")

    joined = connected_components(links.where("words <> hub").select(F.col("words").alias("src"), F.col("hub").alias("dst")))
    labelled = classes.select("words", "first", "copies").join(
        joined.withColumnRenamed("vertex_id", "words"), "words", "left").join(
        links.groupBy("words").agg(F.sum("links").alias("links")), "words", "left").withColumn(
        "component", F.coalesce("component", "words"))
    labelled = stored(labelled, "labelled")
    heads = stored(labelled.groupBy("component").agg(F.min("first").alias("head")), "heads")
    found = labelled.join(heads, "component").select(
        "words", "head", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return signed.join(found, "words", "left").select(
        "doc_id", "row_key", F.when(F.col("head").isNull(), F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        (F.col("head").isNull() | (F.col("head.row_key") == F.col("row_key"))).alias("kept"))


def keep_first_of_class(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicate_classes` keeps, one for each class, all columns unchanged."""
    kept = near_duplicate_classes(docs, **settings).where("kept").select("row_key").distinct()
    packed = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row_key"))
    return packed.join(kept, "row_key").dropDuplicates(["row_key"]).select("doc.*")


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of all documents: five-word n-grams, Jaccard similarity of 0.8 or more."""
    return near_duplicate_classes(spark.read.parquet(table_path(root, "documents"))).drop("row_key")
