import heapq
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from strata.operators import graph
from strata.plans import ratings as ra
from strata.session import stored
from tests.support import assert_frames_match, duck

ORACLE_CASES = [
    (ra.movie_pair_counts, ra.MOVIE_PAIR_COUNTS_SQL),
    (ra.movie_recommendations_for_seed, ra.MOVIE_RECOMMENDATIONS_FOR_SEED_SQL),
    (ra.rating_summary, ra.RATING_SUMMARY_SQL),
    (ra.user_rating_lists, ra.USER_RATING_LISTS_SQL),
]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_duckdb_sql(spark, data_root, size, query, sql):
    root = f"{data_root}/{size}"
    assert_frames_match(query(spark, root), duck(sql, root), rel=1e-9, abs_=1e-9)


def _dijkstra_all(edges):
    adj = defaultdict(list)
    for s, d, w in edges:
        adj[s].append((d, w))
    out = {}
    for s in list(adj):
        best = {s: 0.0}
        heap = [(0.0, s)]
        while heap:
            d0, v = heapq.heappop(heap)
            if d0 > best[v]:
                continue
            for u, w in adj[v]:
                if d0 + w < best.get(u, float("inf")):
                    best[u] = d0 + w
                    heapq.heappush(heap, (d0 + w, u))
        for t, dd in best.items():
            if t != s:
                out[(s, t)] = dd
    return out


def test_one_way_roads_and_dense_places(spark):
    rng = random.Random(3)
    dense = {(a, b): rng.randint(1, 99) / 4 for a in range(12) for b in range(12) if a != b and rng.random() < 0.7}
    chain = {(a, a + 1): 0.5 for a in range(11, 20)} | {(a + 1, a): 2.0 for a in range(14, 20)} | {(50, 51): 0.0}
    roads = [(a, b, float(w)) for (a, b), w in (dense | chain).items()]
    got = graph.shortest_paths(spark.createDataFrame(roads, "src long, dst long, weight double")).collect()
    assert len(got) == len({(r["src"], r["dst"]) for r in got})
    assert {(r["src"], r["dst"]): r["distance"] for r in got} == _dijkstra_all(roads)


def test_distances_along_a_long_road_take_few_passes(spark):
    road = spark.range(40).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"), F.lit(1.0).alias("weight"))
    got = graph.shortest_paths(graph.undirected_min_edges(road), max_iter=3)
    assert got.count() == 41 * 40
    assert got.where("distance <> abs(src - dst)").isEmpty()


def test_diameter_of_known_graph(spark):
    # The small weighted graph with a known diameter of 14 (from A to H).
    pairs = [("A", "B", 8), ("A", "C", 5), ("A", "F", 12), ("A", "E", 6), ("B", "D", 2), ("B", "F", 2),
             ("C", "D", 4), ("C", "E", 5), ("D", "I", 8), ("D", "H", 5), ("E", "I", 6), ("F", "H", 9),
             ("H", "I", 4)]
    ids = {n: i for i, n in enumerate("ABCDEFHI", start=1)}
    df = spark.createDataFrame([(ids[a], ids[b], float(w)) for a, b, w in pairs], "src bigint, dst bigint, weight double")
    e = graph.undirected_min_edges(df)
    out = graph.eccentricity(graph.shortest_paths(e), graph.connected_components(e)).collect()
    ecc = {r["vertex_id"]: r["eccentricity"] for r in out}
    expected = {"A": 14, "B": 11, "C": 11, "D": 9, "E": 13, "F": 13, "H": 14, "I": 12}
    assert {n: ecc[i] for n, i in ids.items()} == expected
    assert {r["diameter"] for r in out} == {14.0}
    assert {r["connected"] for r in out} == {True}


def test_diameter_of_a_long_road_takes_few_passes(spark):
    road = spark.range(24).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"), F.lit(2.0).alias("weight"))
    e = graph.undirected_min_edges(road)
    out = graph.eccentricity(graph.shortest_paths(e, max_iter=3), graph.connected_components(e)).collect()
    assert {r["vertex_id"]: r["eccentricity"] for r in out} == {n: 2.0 * max(n, 24 - n) for n in range(25)}
    assert {(r["diameter"], r["connected"]) for r in out} == {(48.0, True)}


def test_diameter_stores_no_table_of_all_pairs(spark, monkeypatch):
    sizes = []

    def counted(df, name):
        out = stored(df, name)
        sizes.append(out.count())
        return out
    monkeypatch.setattr(graph, "stored", counted)
    road = spark.range(120).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"), F.lit(1.0).alias("weight"))
    e = graph.undirected_min_edges(road)
    out = graph.eccentricity(graph.shortest_paths(e), graph.connected_components(e)).collect()
    assert {r["vertex_id"]: r["eccentricity"] for r in out} == {n: float(max(n, 120 - n)) for n in range(121)}
    assert max(sizes) < 121 * 120 / 4


def test_distances_between_many_blocks_of_places(spark):
    rng = random.Random(5)
    ring = [(a, (a + 1) % 40, rng.randint(1, 99) / 4) for a in range(40)]
    chords = [(*rng.sample(range(40), 2), rng.randint(1, 99) / 4) for _ in range(12)]
    star = [(100, leaf, 0.25) for leaf in range(101, 120)] + [(leaf, 100, 0.5) for leaf in range(101, 110)]
    roads = [(a, b, w) for (a, b), w in {(a, b): w for a, b, w in ring + chords + star}.items()]
    got = graph.shortest_paths(spark.createDataFrame(roads, "src long, dst long, weight double"), block=7).collect()
    assert len(got) == len({(r["src"], r["dst"]) for r in got})
    assert {(r["src"], r["dst"]): r["distance"] for r in got} == _dijkstra_all(roads)


def test_approx_distinct_raters_within_tolerance(spark, data_root):
    root = f"{data_root}/sf0.01"
    exact = dict(duck("SELECT movie_id, count(DISTINCT user_id) FROM ratings GROUP BY 1", root)
                 .itertuples(index=False, name=None))
    got = dict(ra.movie_distinct_raters_approx(spark, root).collect())
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_one_sided_seed_lookup_returns_smaller_ids(spark, data_root):
    from pyspark.sql import functions as F
    root = f"{data_root}/sf0.01"
    high = spark.read.parquet(f"{root}/ratings.parquet").where(F.col("rating") > 3)
    old = ra.recommendations_for_seed(high, 296, both_sides=False).collect()
    assert all(r["recommended_movie"] < 296 for r in old)
