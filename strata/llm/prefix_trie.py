"""Prefix trie of conversations: what they share from their first turn on.

A node stands for all conversations that begin with the same turns. It is named
by its smallest member and its depth. Sums over subtrees are rolled up in bands
of fixed height. Inside a band, a node's values go to its ancestors of that
band only. The nodes that start a band then form a smaller trie of their own,
summed in the same way, and their completed totals go to the band above. So
neither the number of rounds nor the rows of a round grow with the product of
nodes and depth. Long conversations are cut into the same bands, so no task
needs to hold one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.series import global_row_number
from strata.session import stored

#: Levels in a band.
HEIGHT = 32
#: Binary digits of a member's id that are free within one piece of a list of members.
PIECE_BITS = 16


def numbered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, role, text) with the turns of each conversation numbered from 1.

    Turns come in the order of ``turn``, null first, ties by role and text.
    Null roles and texts become empty. Rows without a conv_id are left out;
    repeated rows are turns of their own; other columns are ignored. The rows
    are sorted as one table, so a conversation of any length spreads over tasks.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    placed = global_row_number(rows, [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")], "place")
    first = stored(placed.groupBy("conv_id").agg(F.min("place").alias("first")), "starts")
    return placed.join(first, "conv_id").select(
        "conv_id", (F.col("place") - F.col("first") + 1).alias("depth"), "role", "text")


def _xor(a: str, b: str) -> Column:
    return F.col(a).bitwiseXOR(F.col(b))


def _paths(numbered: DataFrame, members: DataFrame) -> DataFrame:
    """One row per conversation and depth, from depth 0: its node (a, b), the node above and the text's length.

    A node's name joins the hashes of its turns and their depths by exclusive
    or. It is summed within each band first, then over the bands before it.
    """
    turns = stored(numbered.select(
        "conv_id", "depth", F.floor(F.col("depth") / HEIGHT).alias("band"), F.length("text").cast("long").alias("length"),
        F.xxhash64("depth", "role", "text").alias("turn_a"), F.xxhash64("text", "role", "depth").alias("turn_b")), "turns")
    inside = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = turns.groupBy("conv_id", "band").agg(F.bit_xor("turn_a").alias("all_a"), F.bit_xor("turn_b").alias("all_b"))
    bands = bands.select("conv_id", "band", *(F.coalesce(F.bit_xor(f"all_{x}").over(earlier), F.lit(0)).alias(f"before_{x}") for x in "ab"))
    rows = turns.select("*", *(F.bit_xor(f"turn_{x}").over(inside).alias(f"in_{x}") for x in "ab")).join(bands, ["conv_id", "band"])
    rows = rows.select("conv_id", "depth", "length", "turn_a", "turn_b", *(_xor(f"in_{x}", f"before_{x}").alias(x) for x in "ab"))
    rows = rows.select("conv_id", "depth", "length", "a", "b", *(_xor(x, f"turn_{x}").alias(f"up_{x}") for x in "ab"))
    zero = F.lit(0).cast("long")
    top = members.select("conv_id", zero.alias("depth"), zero.alias("length"), zero.alias("a"), zero.alias("b"),
                         F.lit(None).cast("long").alias("up_a"), F.lit(None).cast("long").alias("up_b"))
    return stored(rows.unionByName(top), "paths")


def _subtree_sums(paths: DataFrame, nodes: DataFrame, values: Sequence[str]) -> DataFrame:
    """(a, b, *values) with the values of each node summed over its subtree.

    ``nodes`` has (a, b, conv_id, depth, start, *values). conv_id is the node's
    smallest member, and start the first depth at which it is so. From there on
    the conversation's path runs through nodes of its own.
    """
    band, step = F.floor(F.col("depth") / HEIGHT), F.pmod("depth", F.lit(HEIGHT))
    upward = Window.partitionBy("conv_id", "band").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    own = stored(nodes.withColumn("band", band).select(
        "a", "b", "conv_id", "depth", "start", "band", *(F.sum(v).over(upward).alias(v) for v in values)), "own-sums")

    def given(sums: DataFrame, above: Column) -> DataFrame:
        """Sums handed to the nodes on the conversation's path in the band ``to``, as far as ``above`` holds."""
        places = paths.select("conv_id", band.alias("to"), F.col("depth").alias("at"), "a", "b")
        return places.join(sums, ["conv_id", "to"]).where(above).groupBy("a", "b").agg(*(F.sum(v).alias(v) for v in values))

    # Where a conversation's own path starts within a band, the nodes above it belong to other conversations.
    lifted = given(own.where((F.col("depth") == F.col("start")) & (step > 0)).select(
        "conv_id", F.col("band").alias("to"), "depth", *values), F.col("at") < F.col("depth"))
    names = ["a", "b", *values]
    within = stored(own.select(names).unionByName(lifted).groupBy("a", "b").agg(*(F.sum(v).alias(v) for v in values)), "band-sums")
    if own.where("band > 0").isEmpty():
        return within
    tops = own.where(step == 0).select("a", "b", "conv_id", band.alias("depth"), F.ceil(F.col("start") / HEIGHT).alias("start"))
    tops = stored(tops.join(within, ["a", "b"]), "band-tops")
    done = _subtree_sums(paths.where(step == 0).withColumn("depth", band), tops, values)
    below = tops.where("depth > 0").select("a", "b", "conv_id", (F.col("depth") - 1).alias("to")).join(done, ["a", "b"]).drop("a", "b")
    return stored(within.unionByName(given(below, F.lit(True))).groupBy("a", "b").agg(
        *(F.sum(v).alias(v) for v in values)), "subtree-sums")


def _member_hashes(ends: DataFrame) -> DataFrame:
    """(a, b, ends_sha256): SHA-256 of each node's sorted, comma-joined conv_ids.

    Many tasks join ids to pieces of bounded length; the hash then reads the pieces in order.
    """
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))
    pieces = ends.groupBy("a", "b", F.shiftright("conv_id", PIECE_BITS).alias("piece")).agg(F.array_join(ids, ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, total = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch[c].to_pylist() for c in ("a", "b", "ids"))):
                if node != (a, b):
                    if node:
                        done.append((*node, total.hexdigest()))
                    node, total = (a, b), hashlib.sha256(ids.encode())
                else:
                    total.update(f",{ids}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["a", "b", "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, total.hexdigest())], ["a", "b", "ends_sha256"])

    return pieces.repartition("a", "b").sortWithinPartitions("a", "b", "piece").select("a", "b", "ids").mapInArrow(
        digest, "a long, b long, ends_sha256 string")


def prefix_nodes(numbered: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per distinct start of the conversations, the root (no turns) included.

    ``numbered`` has the columns of :func:`numbered_turns`. ``members`` lists
    the conv_ids, including those without turns; by default, those that occur
    in ``numbered``. Columns: conv_id (smallest member), depth, parent_conv_id
    (null for the root), n_convs (members), n_children, n_leaves (childless
    nodes in the subtree), saved_tokens (characters of last texts that need
    storing only once, over the subtree) and ends_sha256 (of the members that
    end here). Without conversations the result is empty.
    """
    if members is None:
        members = numbered
    paths = _paths(numbered, members.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct())
    least = [F.min(c).alias(c) for c in ("conv_id", "depth", "length", "up_a", "up_b")]
    found = stored(paths.groupBy("a", "b").agg(*least, F.count("*").alias("n_convs")), "nodes")
    children = stored(found.where("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.count("*").alias("n_children")), "children")
    starts = stored(found.groupBy("conv_id").agg(F.min("depth").alias("start")), "starts")
    nodes = stored(found.join(children, ["a", "b"], "left").join(starts, "conv_id").withColumn(
        "n_children", F.coalesce("n_children", F.lit(0))), "trie")
    sums = _subtree_sums(paths, nodes.select(
        "a", "b", "conv_id", "depth", "start", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("length")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    last = paths.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    hashes = _member_hashes(paths.join(stored(last, "lengths"), ["conv_id", "depth"]).select("a", "b", "conv_id"))
    above = found.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(sums, ["a", "b"]).join(hashes, ["a", "b"], "left").join(above, ["up_a", "up_b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
