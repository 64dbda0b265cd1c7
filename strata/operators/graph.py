"""Graph algorithms over vertex and edge tables.

Iterative algorithms (components, shortest paths) relax only the rows that
changed in the previous round, and store their state in the shared folder every
round, so lineage stays short and a lost executor
costs one round, not the whole computation. They stop when nothing changes
and raise if the iteration limit is reached, never returning a partial
answer.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.series import global_row_number
from strata.session import stored


def undirected_min_edges(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight") -> DataFrame:
    """Both directions of every edge; parallel edges collapse to their smallest weight."""
    e = edges.where(F.col(weight).isNotNull() & (F.col(weight) >= 0) & (F.col(src) != F.col(dst)))
    both = e.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).alias("weight")).unionByName(
        e.select(F.col(dst).alias("src"), F.col(src).alias("dst"), F.col(weight).alias("weight")))
    return both.groupBy("src", "dst").agg(F.min("weight").alias("weight"))


def connected_components(edges: DataFrame, max_iter: int = 200) -> DataFrame:
    """(vertex_id, component) with the component labelled by its smallest vertex id.

    Each round every vertex moves to its first neighbour's first neighbour in a
    random order (that of the ids' hashes), and the edges are redrawn between
    the places reached. Edges that fall together or within one place go. Since
    ascending chains are short in a random order, the graph shrinks by a
    constant factor a round, also along a path of ascending ids. The moves of
    all rounds together lead each vertex to one place per component.
    """
    def rank(vertex: str):
        return F.struct(F.xxhash64(vertex).alias("rank"), F.col(vertex).alias("id"))

    edges = stored(edges.select("src", "dst").where("src <> dst").distinct(), "edges")
    labels = None
    for _ in range(max_iter):
        near = stored(edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).groupBy("src").agg(
            F.min(rank("dst")).alias("near")).select("src", F.least("near", rank("src"))["id"].alias("near")), "neighbours")
        move = stored(near.join(near.select(F.col("src").alias("near"), F.col("near").alias("place")), "near").select(
            "src", "place"), "moves")
        if labels is None:
            labels = move.withColumnRenamed("src", "vertex_id")
        else:
            labels = labels.join(move.select(F.col("src").alias("place"), F.col("place").alias("_to")), "place", "left").select(
                "vertex_id", F.coalesce("_to", "place").alias("place"))
        edges = stored(edges.join(move, "src").select(F.col("place").alias("src"), "dst").join(
            move.select(F.col("src").alias("dst"), F.col("place").alias("_to")), "dst").select(
            F.least("src", "_to").alias("src"), F.greatest("src", "_to").alias("dst")).where("src <> dst").distinct(), "edges")
        if edges.isEmpty():
            labels = stored(labels, "labels")
            names = stored(labels.groupBy("place").agg(F.min("vertex_id").alias("component")), "component-names")
            return labels.join(names, "place").select("vertex_id", "component")
    raise RuntimeError(f"connected components did not converge in {max_iter} rounds")


def _without_small_places(edges: DataFrame, most: int = 3) -> tuple[DataFrame, list[tuple[DataFrame, DataFrame]]]:
    """Take places with at most ``most`` neighbours out of a graph, and keep all distances between the others.

    Each round takes places that aren't neighbours of each other and joins
    their neighbours directly. With three neighbours at most that never adds
    more roads than it takes. Returns the roads left, and per round its places
    (src, taken) and the roads of those taken: src, dst, weight, and which end
    was taken.
    """
    rounds = []
    while True:
        links = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
        places = stored(links.groupBy("src").agg((F.count("*") <= most).alias("small")), "places")
        small = places.where("small").select("src")
        # of two small neighbours only the first in the order of hashes may go, so at least one goes each round
        later = F.struct(F.xxhash64("src"), "src") > F.struct(F.xxhash64("dst"), "dst")
        stay = links.where(later).join(small, "src").join(small.withColumnRenamed("src", "dst"), "dst").select("src").distinct()
        places = stored(places.join(stay.withColumn("stays", F.lit(True)), "src", "left").select(
            "src", (F.col("small") & F.col("stays").isNull()).alias("taken")), "places")
        share = places.agg(F.avg(F.col("taken").cast("double"))).first()[0] or 0.0
        if share < 0.05:  # every round costs several passes over the roads
            return edges, rounds
        marked = stored(edges.join(places.withColumnRenamed("taken", "src_taken"), "src").join(
            places.select(F.col("src").alias("dst"), F.col("taken").alias("dst_taken")), "dst"), "marked-roads")
        rounds.append((places, marked.where("src_taken OR dst_taken")))
        through = marked.where("dst_taken").select("src", F.col("dst").alias("via"), "weight").join(
            marked.where("src_taken").select(F.col("src").alias("via"), "dst", F.col("weight").alias("rest")), "via").where("src <> dst")
        edges = stored(marked.where("NOT src_taken AND NOT dst_taken").select("src", "dst", "weight").unionByName(
            through.select("src", "dst", (F.col("weight") + F.col("rest")).alias("weight"))).groupBy("src", "dst").agg(
            F.min("weight").alias("weight")), "roads")


def _ways_out(rounds: list[tuple[DataFrame, DataFrame]], near: str, far: str) -> DataFrame:
    """(place, stop, distance): what each place reaches by leaving places in the round that takes them, itself included.

    ``near`` and ``far`` name the ends of a road: src and dst for ways from the
    place, dst and src for ways to it.
    """
    stays = rounds[0][0].select(F.col("src").alias("stop"), F.col("src").alias("to"), F.lit(0.0).alias("weight"))
    ways = stays.select(F.col("stop").alias("place"), "stop", F.col("weight").alias("distance"))
    for _, roads in rounds:
        leave = roads.where(f"{near}_taken").select(F.col(near).alias("stop"), F.col(far).alias("to"), "weight")
        ways = ways.join(stays.unionByName(leave), "stop").select(
            "place", F.col("to").alias("stop"), (F.col("distance") + F.col("weight")).alias("distance"))
    return stored(ways.groupBy("place", "stop").agg(F.min("distance").alias("distance")), "ways")


def _with_places_taken(known: DataFrame, rounds: list[tuple[DataFrame, DataFrame]], block: int) -> DataFrame:
    """Distances between all places before ``rounds``, from those ``known`` between the places left after them.

    A shortest path leaves the places taken, crosses the others and comes back.
    Places are numbered so that close ones follow each other, and cut into
    blocks. The three parts of all paths from one block to another meet in one
    task, which joins them there: pairs of places are never shuffled. Only the
    parts are, and these are few.
    """
    out, back = _ways_out(rounds, "src", "dst"), _ways_out(rounds, "dst", "src")
    places = rounds[0][0].select("src")
    left = places
    for marked, _ in rounds:
        left = left.join(marked.where("taken").select("src"), "src", "left_anti")
    # the smallest place in reach tells separate parts of the graph apart
    regions = left.join(known.groupBy("src").agg(F.min("dst").alias("first")), "src", "left").select(
        F.col("src").alias("stop"), F.least("src", "first").alias("region"))
    nearest = out.join(regions, "stop", "left").groupBy("place").agg(
        F.min(F.struct(F.col("region").isNull().alias("alone"), "distance", "stop", "region")).alias("at"))
    blocks = stored(global_row_number(nearest.select("place", "at.region", "at.stop"), [F.col("region"), F.col("stop"), F.col("place")]).select(
        "place", F.floor(F.col("seq") / block).alias("block")), "blocks")
    out = stored(out.join(blocks, "place").select(F.col("block").alias("from"), F.col("place").alias("src"), F.col("stop").alias("a"),
                                                  "distance"), "ways")
    back = stored(back.join(blocks, "place").select(F.col("block").alias("to"), F.col("place").alias("dst"), F.col("stop").alias("b"),
                                                    "distance"), "ways")
    across = known.select(F.col("src").alias("a"), F.col("dst").alias("b"), "distance").unionByName(
        places.select(F.col("src").alias("a"), F.col("src").alias("b"), F.lit(0.0).alias("distance")))
    across = stored(across.join(out.select("from", "a").distinct(), "a").join(back.select("to", "b").distinct(), "b"), "crossings")
    cells = stored(across.select("from", "to").distinct(), "cells")
    parts = [part.select("from", "to", F.lit(name).alias("part"), F.col(start).alias("src"), F.col(end).alias("dst"), "distance")
             for name, part, start, end in (("out", out.join(cells, "from"), "src", "a"), ("across", across, "a", "b"),
                                            ("back", back.join(cells, "to"), "b", "dst"))]
    tasks = cells.count() // 8 + 1  # up to 8 * block * block pairs each
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).repartition(tasks, "from", "to").groupBy("from", "to").applyInPandas(
        _joined_paths, known.select("src", "dst", "distance").schema)


def _joined_paths(parts: pd.DataFrame) -> pd.DataFrame:
    """The smallest distances from one block of places to another, from the three parts of all paths between them."""
    paths = None
    for name in ("out", "across", "back"):
        step = parts.loc[parts["part"] == name, ["src", "dst", "distance"]]
        if paths is None:
            paths = step
            continue
        paths = paths.rename(columns={"dst": "via", "distance": "before"}).merge(step.rename(columns={"src": "via"}), on="via")
        paths["distance"] += paths["before"]
        paths = paths.groupby(["src", "dst"], as_index=False, sort=False)["distance"].min()
    return paths[paths["src"] != paths["dst"]]


def _extended(known: DataFrame, edges: DataFrame, max_iter: int, hops: int) -> DataFrame:
    """Smallest distances from the sources of ``known``, whose first roads it holds.

    Each round extends only the distances that changed in the round before,
    along up to ``hops`` edges, and keeps the smallest per pair. So a round
    costs what has changed times the edges of a place, never a join of all
    distances with each other.
    """
    step = edges.select(F.col("src").alias("dst"), F.col("dst").alias("to"), "weight")
    known = stored(known.withColumn("changed", F.lit(True)), "distances")
    for _ in range(max_iter):
        frontier = known.where("changed").select("src", "dst", "distance")
        found = known.select("src", "dst", "distance", F.col("distance").alias("before"))
        for _ in range(hops):
            frontier = frontier.join(step, "dst").where("src <> to").groupBy("src", F.col("to").alias("dst")).agg(
                F.min(F.col("distance") + F.col("weight")).alias("distance"))
            found = found.unionByName(frontier.withColumn("before", F.lit(None).cast("double")))
        best = found.groupBy("src", "dst").agg(F.min("distance").alias("distance"), F.min("before").alias("before"))
        known = stored(best.select("src", "dst", "distance", (F.col("before").isNull() | (F.col("distance") < F.col("before")))
                                   .alias("changed")), "distances")
        if known.where("changed").isEmpty():
            return known.drop("changed")
    raise RuntimeError(f"shortest paths did not converge in {max_iter} rounds")


def shortest_paths(edges: DataFrame, sources: DataFrame | None = None, max_iter: int = 10000, hops: int = 4,
                   block: int = 500) -> DataFrame:
    """(src, dst, distance) from every source to each other place that it reaches (weights >= 0).

    ``sources`` has the column ``src``; from these, distances are extended road
    by road. By default every place is a source. Then places with few
    neighbours are first taken out, and distances extended only between the
    others. Those of the places taken out are put together from these, a few
    rounds at a time and for ``block`` by ``block`` places together. The last
    such step runs when the result is read.
    """
    edges = stored(edges.select("src", "dst", "weight"), "roads")
    if sources is not None:
        return _extended(edges.withColumnRenamed("weight", "distance").join(sources.select("src").distinct(), "src"), edges, max_iter, hops)
    edges, rounds = _without_small_places(edges)
    known = _extended(edges.withColumnRenamed("weight", "distance"), edges, max_iter, hops)
    for start in reversed(range(0, len(rounds), 4)):
        known = _with_places_taken(known, rounds[start:start + 4], block)
        if start:
            known = stored(known, "distances")
    return known


def eccentricity(dist: DataFrame, components: DataFrame) -> DataFrame:
    """Per vertex its largest finite distance, the overall diameter and a connectivity flag."""
    ecc = dist.groupBy(F.col("src").alias("vertex_id")).agg(F.max("distance").alias("eccentricity"))
    ecc = stored(components.select("vertex_id").join(ecc, "vertex_id", "left").select(
        "vertex_id", F.coalesce("eccentricity", F.lit(0.0)).alias("eccentricity")), "eccentricities")
    diameter = ecc.agg(F.max("eccentricity")).scalar()
    connected = components.agg(F.count_distinct("component") == 1).scalar()
    return ecc.select("vertex_id", "eccentricity", diameter.alias("diameter"), connected.alias("connected"))


def influence(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4, max_iter: int = 1000) -> DataFrame:
    """(vertex, influence) of a weighted directed graph; all values add up to 1.

    ``edges`` has one row per pair: src, dst and weight. A vertex passes
    ``damping`` of its influence on, shared by weight; the rest, and all of a
    vertex without outgoing edges, goes to every vertex alike. Influence is then
    proportional to what reaches a vertex if each one sends out a unit. So each
    round passes on only what arrived in the round before, until what can still
    arrive anywhere is below ``tolerance`` of the value there.
    """
    given = stored(edges.groupBy("src").agg(F.sum("weight").alias("given")), "given")
    shares = stored(edges.join(given, "src").select("src", "dst", (damping * F.col("weight") / F.col("given")).alias("share")), "shares")
    vertices = shares.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    state = stored(vertices.select(
        "vertex", F.lit(None).cast("double").alias("before"), F.lit(1.0).alias("term"), F.lit(1.0).alias("total")), "influence")
    for _ in range(max_iter):
        arriving = shares.join(state.where("term > 0").select(F.col("vertex").alias("src"), "term"), "src").groupBy(
            F.col("dst").alias("vertex")).agg(F.sum(F.col("share") * F.col("term")).alias("new"))
        new = F.coalesce("new", F.lit(0.0))
        state = stored(state.join(arriving, "vertex", "left").select(
            "vertex", F.col("before").alias("earlier"), F.col("term").alias("before"), new.alias("term"), (F.col("total") + new).alias("total")),
            "influence")
        # every two rounds terms shrink at least by the largest ratio seen, so the rest is below a geometric series
        ratio, part, mass = state.agg(F.max(F.try_divide("term", "earlier")), F.max((F.col("before") + F.col("term")) / F.col("total")),
                                      F.sum("term")).first()
        rest = (mass or 0.0) * damping / (1 - damping)
        if rest <= tolerance or ratio is not None and ratio < 1 and part * ratio / (1 - ratio) <= tolerance:
            return state.select("vertex", (F.col("total") / state.agg(F.sum("total")).scalar()).alias("influence"))
    raise RuntimeError(f"influence did not converge in {max_iter} rounds")
