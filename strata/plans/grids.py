"""Image reports over the vector table read as 8 x 8 grids.

Element ``i`` of a vector is cell (y = i div 8, x = i mod 8). Only vectors
with exactly 64 values, none NULL or NaN, are images. Every report is a
per-row array computation followed by an explode into one row per output
cell, so it scales with the number of images without any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import raster
from strata.operators.sampling import hash_uniform
from strata.session import spread
from strata.sources.tables import read_table

SIDE = 8
CELLS = SIDE * SIDE
# Sharpening kernel of the convolution report (rows top to bottom).
SHARPEN = ((0, -1, 0), (-1, 5, -1), (0, -1, 0))
# Template of the matching report: a vertical-edge detector.
EDGE_TEMPLATE = ((1, 0, -1), (2, 0, -2), (1, 0, -1))


def images(spark: SparkSession, root: str) -> DataFrame:
    """(vec_id, label, img) for every valid vector, values as doubles."""
    v = read_table(spark, root, "embeddings")
    return spread(v.where(raster.valid_grid(F.col("embedding"), CELLS)).select(
        "vec_id", "label", raster.as_doubles(F.col("embedding")).alias("img")))


def embedding_grid_stats(spark: SparkSession, root: str) -> DataFrame:
    img = F.col("img")
    return images(spark, root).select(
        "vec_id", F.array_min(img).alias("min_value"), F.array_max(img).alias("max_value"),
        raster.array_mean(img).alias("mean_value"), raster.histogram(img, 16, -1.0, 1.0).alias("histogram"))


def embedding_grid_convolution(spark: SparkSession, root: str) -> DataFrame:
    out = images(spark, root).select("vec_id", F.inline(raster.convolve(F.col("img"), SHARPEN, SIDE, SIDE)))
    return out.select("vec_id", F.col("y").cast("int"), F.col("x").cast("int"), "value")


def embedding_grid_edges(spark: SparkSession, root: str) -> DataFrame:
    out = images(spark, root).select("vec_id", F.inline(raster.sobel_magnitude(F.col("img"), SIDE, SIDE)))
    return out.select("vec_id", F.col("y").cast("int"), F.col("x").cast("int"), "magnitude")


def embedding_grid_median_filter(spark: SparkSession, root: str) -> DataFrame:
    out = images(spark, root).select("vec_id", F.inline(raster.rank_filter(F.col("img"), SIDE, SIDE, 1)))
    return out.select("vec_id", F.col("y").cast("int"), F.col("x").cast("int"), "median", "mean")


def embedding_grid_pooling(spark: SparkSession, root: str) -> DataFrame:
    img = F.col("img")
    whole = F.struct(F.lit(-1).alias("ty"), F.lit(-1).alias("tx"), F.array_max(img).alias("max_value"),
                     raster.array_mean(img).alias("mean_value"))
    tiles = F.concat(raster.pool(img, 2, SIDE, SIDE), F.array(whole))
    out = images(spark, root).select("vec_id", F.inline(tiles))
    return out.select("vec_id", F.col("ty").cast("int"), F.col("tx").cast("int"), "max_value", "mean_value")


def embedding_grid_template_match(spark: SparkSession, root: str) -> DataFrame:
    """Best offset of the edge template by normalised cross-correlation (ties: smallest y, then x)."""
    scores = raster.template_scores(F.col("img"), EDGE_TEMPLATE, SIDE, SIDE)
    scored = F.filter(scores, lambda s: s["score"].isNotNull())
    keyed = F.transform(scored, lambda s: F.struct((-s["score"]).alias("k"), s["y"].alias("y"), s["x"].alias("x"),
                                                   s["score"].alias("score")))
    best = F.array_min(keyed)
    out = images(spark, root).select("vec_id", best.alias("b"))
    return out.select("vec_id", F.col("b.y").cast("int").alias("best_y"), F.col("b.x").cast("int").alias("best_x"),
                      F.col("b.score").alias("best_score"))


def embedding_grid_equalize(spark: SparkSession, root: str) -> DataFrame:
    eq = raster.to_cells(raster.equalize(F.col("img"), 256), SIDE)
    out = images(spark, root).select("vec_id", F.inline(eq))
    return out.select("vec_id", "y", "x", F.col("value").cast("double").alias("equalized"))


def embedding_grid_rescale_mask(spark: SparkSession, root: str) -> DataFrame:
    cells = raster.to_cells(raster.rescale(F.col("img")), SIDE)
    out = images(spark, root).select("vec_id", F.inline(cells)).withColumnRenamed("value", "scaled")
    in_disk = (F.col("y") - 3.5) ** 2 + (F.col("x") - 3.5) ** 2 <= 4
    in_band = F.col("y").between(0, 1)
    return out.select("vec_id", "y", "x", "scaled", F.when(F.col("scaled") >= 0.5, 1).otherwise(0).alias("binary"),
                      F.when(in_disk | in_band, F.lit(0.0)).otherwise(F.col("scaled")).alias("masked"))


def embedding_grid_resample(spark: SparkSession, root: str) -> DataFrame:
    img = F.col("img")

    def tagged(op, arr):
        return F.transform(arr, lambda s: F.struct(F.lit(op).alias("op"), s["y"].alias("y"), s["x"].alias("x"),
                                                   s["value"].alias("value")))
    crop = raster.map_positions(img, raster.positions(0, 3, 0, 3),
                                lambda im, y, x: {"value": raster.cell(im, y + 2, x + 2, SIDE)})
    stride = raster.map_positions(img, raster.positions(0, 3, 0, 3),
                                  lambda im, y, x: {"value": raster.cell(im, y * 2, x * 2, SIDE)})
    resize = raster.nearest_resize(img, SIDE, SIDE, 12, 12)
    allops = F.concat(tagged("crop", crop), tagged("stride", stride), tagged("resize", resize))
    out = images(spark, root).select("vec_id", F.inline(allops))
    return out.select("vec_id", "op", F.col("y").cast("int"), F.col("x").cast("int"), "value")


def embedding_grid_augment(spark: SparkSession, root: str, copies: int = 2, seed: int = 17,
                           noise_sd: float = 0.05) -> DataFrame:
    """Seeded random flips, quarter turns, one-cell shifts, zoom and Gaussian noise per copy.

    Each (vec_id, copy) draws its parameters from hashes of the id, so the
    augmentation is reproducible and independent of partitioning. Output
    cells are filled by inverse mapping to the nearest source cell (clamped
    at the border); noise is Box-Muller from two hashed uniforms per cell,
    and values are clipped to the source image's range.
    """
    base = images(spark, root).select("vec_id", "label", "img",
                                      F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"))
    key = [F.col("vec_id"), F.col("copy")]
    flip_h = hash_uniform(key, seed, 1) < 0.5
    flip_v = hash_uniform(key, seed, 2) < 0.5
    turns = F.floor(hash_uniform(key, seed, 3) * 4).cast("int")
    dy = F.floor(hash_uniform(key, seed, 4) * 3).cast("int") - 1
    dx = F.floor(hash_uniform(key, seed, 5) * 3).cast("int") - 1
    zoom = F.when(hash_uniform(key, seed, 6) < 0.5, F.lit(1.0)).otherwise(F.lit(1.25))
    params = base.select("vec_id", "label", "copy", "img", flip_h.alias("fh"), flip_v.alias("fv"),
                         turns.alias("turns"), dy.alias("dy"), dx.alias("dx"), zoom.alias("zoom"))
    last = SIDE - 1
    centre = last / 2

    def source(i):
        y = F.floor(i / SIDE)
        x = i % SIDE
        # zoom about the centre, then undo the shift, turn and flips
        y = F.round((y - centre) / F.col("zoom") + centre) - F.col("dy")
        x = F.round((x - centre) / F.col("zoom") + centre) - F.col("dx")
        t = F.col("turns")
        ry = F.when(t == 0, y).when(t == 1, x).when(t == 2, last - y).otherwise(last - x)
        rx = F.when(t == 0, x).when(t == 1, last - y).when(t == 2, last - x).otherwise(y)
        ry = F.when(F.col("fv"), last - ry).otherwise(ry)
        rx = F.when(F.col("fh"), last - rx).otherwise(rx)
        cy = F.least(F.greatest(ry, F.lit(0)), F.lit(last)).cast("int")
        cx = F.least(F.greatest(rx, F.lit(0)), F.lit(last)).cast("int")
        return raster.cell(F.col("img"), cy, cx, SIDE)

    def noisy(v, i):
        u1 = F.greatest(hash_uniform([F.col("vec_id"), F.col("copy"), i], seed, 7), F.lit(1e-12))
        u2 = hash_uniform([F.col("vec_id"), F.col("copy"), i], seed, 8)
        z = F.sqrt(-2 * F.log(u1)) * F.cos(2 * 3.141592653589793 * u2)
        return F.least(F.greatest(v + noise_sd * z, F.col("_lo")), F.col("_hi"))

    moved = F.transform(F.sequence(F.lit(0), F.lit(CELLS - 1)), lambda i: source(i))
    out = params.select("vec_id", "label", "copy", moved.alias("_m"), F.array_min("img").alias("_lo"),
                        F.array_max("img").alias("_hi"))
    return out.select("vec_id", "label", F.col("copy").cast("int"),
                      F.transform("_m", lambda v, i: noisy(v, i)).alias("augmented"))


_CELLS = """
v AS (SELECT vec_id, label, embedding FROM embeddings
      WHERE embedding IS NOT NULL AND len(embedding) = 64
        AND len(list_filter(embedding, lambda e: e IS NULL OR isnan(e))) = 0),
c AS (SELECT vec_id, (i - 1) // 8 AS y, (i - 1) % 8 AS x, embedding[i]::DOUBLE AS v
      FROM v, range(1, 65) t(i))"""

EMBEDDING_GRID_CONVOLUTION_SQL = "WITH" + _CELLS + """,
k AS (SELECT * FROM (VALUES (-1, 0, -1.0), (0, -1, -1.0), (0, 0, 5.0), (0, 1, -1.0), (1, 0, -1.0)) t(a, b, w))
SELECT o.vec_id, o.y::INT AS y, o.x::INT AS x, sum(k.w * s.v) AS value
FROM c o, k, c s WHERE o.y BETWEEN 1 AND 6 AND o.x BETWEEN 1 AND 6 AND s.vec_id = o.vec_id
  AND s.y = o.y - k.a AND s.x = o.x - k.b GROUP BY 1, 2, 3"""

EMBEDDING_GRID_MEDIAN_FILTER_SQL = "WITH" + _CELLS + """
SELECT o.vec_id, o.y::INT AS y, o.x::INT AS x, list_sort(list(s.v))[5] AS median, avg(s.v) AS mean
FROM c o JOIN c s ON s.vec_id = o.vec_id AND abs(s.y - o.y) <= 1 AND abs(s.x - o.x) <= 1
WHERE o.y BETWEEN 1 AND 6 AND o.x BETWEEN 1 AND 6 GROUP BY 1, 2, 3"""

EMBEDDING_GRID_EDGES_SQL = "WITH" + _CELLS + """,
g AS (SELECT o.vec_id, o.y, o.x,
        sum(CASE WHEN s.x = o.x + 1 THEN (CASE WHEN s.y = o.y THEN 2 ELSE 1 END) * s.v
                 WHEN s.x = o.x - 1 THEN -(CASE WHEN s.y = o.y THEN 2 ELSE 1 END) * s.v ELSE 0 END) AS gx,
        sum(CASE WHEN s.y = o.y + 1 THEN (CASE WHEN s.x = o.x THEN 2 ELSE 1 END) * s.v
                 WHEN s.y = o.y - 1 THEN -(CASE WHEN s.x = o.x THEN 2 ELSE 1 END) * s.v ELSE 0 END) AS gy
      FROM c o JOIN c s ON s.vec_id = o.vec_id AND abs(s.y - o.y) <= 1 AND abs(s.x - o.x) <= 1
      WHERE o.y BETWEEN 1 AND 6 AND o.x BETWEEN 1 AND 6 GROUP BY 1, 2, 3)
SELECT vec_id, y::INT AS y, x::INT AS x, sqrt((gx * gx + gy * gy) / 2) AS magnitude FROM g"""

EMBEDDING_GRID_POOLING_SQL = "WITH" + _CELLS + """
SELECT vec_id, (y // 2)::INT AS ty, (x // 2)::INT AS tx, max(v) AS max_value, avg(v) AS mean_value FROM c GROUP BY 1, 2, 3
UNION ALL SELECT vec_id, -1, -1, max(v), avg(v) FROM c GROUP BY 1"""

EMBEDDING_GRID_STATS_SQL = "WITH" + _CELLS + """,
h AS (SELECT vec_id, least(floor((v + 1) * 8), 15)::INT AS b FROM c WHERE v BETWEEN -1 AND 1),
g AS (SELECT v.vec_id, k.b FROM v, (SELECT unnest(range(16))::INT AS b) k),
hc AS (SELECT g.vec_id, g.b, count(h.b) AS n FROM g LEFT JOIN h ON h.vec_id = g.vec_id AND h.b = g.b GROUP BY 1, 2),
hl AS (SELECT vec_id, list(n ORDER BY b) AS histogram FROM hc GROUP BY 1)
SELECT c.vec_id, min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value, any_value(hl.histogram) AS histogram
FROM c JOIN hl USING (vec_id) GROUP BY c.vec_id"""

EMBEDDING_GRID_RESCALE_MASK_SQL = "WITH" + _CELLS + """,
r AS (SELECT vec_id, min(v) AS lo, max(v) AS hi FROM c GROUP BY 1),
s AS (SELECT c.vec_id, c.y, c.x, CASE WHEN hi = lo THEN 0.0 ELSE (v - lo) / (hi - lo) END AS scaled FROM c JOIN r USING (vec_id))
SELECT vec_id, y::INT AS y, x::INT AS x, scaled, CASE WHEN scaled >= 0.5 THEN 1 ELSE 0 END AS binary,
       CASE WHEN (y - 3.5) ^ 2 + (x - 3.5) ^ 2 <= 4 OR y <= 1 THEN 0.0 ELSE scaled END AS masked FROM s"""

EMBEDDING_GRID_EQUALIZE_SQL = "WITH" + _CELLS + """,
r AS (SELECT vec_id, min(v) AS lo, max(v) AS hi FROM c GROUP BY 1),
b AS (SELECT c.vec_id, c.y, c.x,
             CASE WHEN hi = lo THEN 0 ELSE least(floor((v - lo) / (hi - lo) * 256), 255) END AS bin
      FROM c JOIN r USING (vec_id))
SELECT o.vec_id, o.y::INT AS y, o.x::INT AS x, count(*) / 64.0 AS equalized
FROM b o JOIN b s ON s.vec_id = o.vec_id AND s.bin <= o.bin GROUP BY 1, 2, 3"""

EMBEDDING_GRID_RESAMPLE_SQL = "WITH" + _CELLS + """,
g AS (SELECT unnest(range(12)) AS y),
r AS (SELECT v.vec_id, g1.y, g2.y AS x FROM v, g g1, g g2)
SELECT vec_id, 'crop' AS op, (y - 2)::INT AS y, (x - 2)::INT AS x, v AS value FROM c
  WHERE y BETWEEN 2 AND 5 AND x BETWEEN 2 AND 5
UNION ALL SELECT vec_id, 'stride', (y // 2)::INT, (x // 2)::INT, v FROM c WHERE y % 2 = 0 AND x % 2 = 0
UNION ALL SELECT r.vec_id, 'resize', r.y::INT, r.x::INT, c.v FROM r JOIN c
  ON c.vec_id = r.vec_id AND c.y = floor(r.y * 8 / 12) AND c.x = floor(r.x * 8 / 12)"""

EMBEDDING_GRID_TEMPLATE_MATCH_SQL = "WITH" + _CELLS + """,
t AS (SELECT * FROM (VALUES (0, 0, 1.0), (0, 1, 0.0), (0, 2, -1.0), (1, 0, 2.0), (1, 1, 0.0), (1, 2, -2.0),
                            (2, 0, 1.0), (2, 1, 0.0), (2, 2, -1.0)) t(a, b, w)),
o AS (SELECT unnest(range(6)) AS k),
w AS (SELECT v.vec_id, oy.k AS oy, ox.k AS ox, t.w, c.v
      FROM v, o oy, o ox, t, c WHERE c.vec_id = v.vec_id AND c.y = oy.k + t.a AND c.x = ox.k + t.b),
m AS (SELECT vec_id, oy, ox, avg(v) AS wm FROM w GROUP BY 1, 2, 3),
s AS (SELECT w.vec_id, w.oy, w.ox,
             CASE WHEN sum((w.v - m.wm) ^ 2) > 0
                  THEN sum((w.v - m.wm) * w.w) / sqrt(sum((w.v - m.wm) ^ 2) * 12.0) END AS score
      FROM w JOIN m USING (vec_id, oy, ox) GROUP BY 1, 2, 3),
best AS (SELECT vec_id, oy, ox, score FROM s WHERE score IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY score DESC, oy, ox) = 1)
SELECT v.vec_id, best.oy::INT AS best_y, best.ox::INT AS best_x, best.score AS best_score
FROM v LEFT JOIN best USING (vec_id)"""
