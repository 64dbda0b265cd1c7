"""Colour image jobs against plain loops over the cells."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.operators import raster
from strata.plans import images
from tests.support import assert_frames_match, duck


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_training_table_matches_sql(spark, data_root, size):
    root = f"{data_root}/{size}"
    assert_frames_match(images.colour_image_training_table(spark, root), duck(images.COLOUR_IMAGE_TRAINING_TABLE_SQL, root), 1e-12, 1e-12)


def test_noise_removal_matches_plain_loops(spark, data_root):
    root = f"{data_root}/sf0.001"
    pixels = dict(duck("SELECT image_id, pixels FROM colour_images WHERE len(pixels) = 192", root).itertuples(index=False, name=None))
    got = images.image_noise_removal(spark, root).collect()
    assert len(got) == 3 * len(pixels) and len({(r["image_id"], r["channel"]) for r in got}) == len(got)
    kernel = np.outer([1, 2, 1], [1, 2, 1]) / 16
    for r in got[:30]:
        draws = [int(hashlib.md5(f"{r['image_id']}:{i}".encode()).hexdigest()[:8], 16) / 2**32 for i in range(192)]
        noisy = [255 if u > 0.99 else 0 if u < 0.01 else int(v) for u, v in zip(draws, pixels[r["image_id"]])]
        grid = np.array(noisy[64 * r["channel"]:][:64]).reshape(8, 8)
        assert r["noisy"] == grid.ravel().tolist()
        for radius in (1, 5):
            near = [sorted(grid[b, a] for b in range(8) for a in range(8) if (b - y) ** 2 + (a - x) ** 2 <= radius**2)
                    for y in range(8) for x in range(8)]
            assert r[f"median_{radius}"] == [n[len(n) // 2] for n in near]
        padded = np.pad(grid, 1, mode="symmetric")
        smooth = [(padded[y:y + 3, x:x + 3] * kernel).sum() for y in range(8) for x in range(8)]
        assert np.allclose(r["smooth"], smooth)


def test_medians_of_grids_with_and_without_missing_cells(spark):
    nan = float("nan")
    grids = [[4.0, 1.0, 3.0, 2.0], [4.0, None, 3.0, 2.0], [None, None, 3.0, None], [4.0, nan, 3.0, 2.0], [5.0, 1.0], [], None, [4.0, 1.0, 3.0, 2.0, 9.0]]
    rows = spark.createDataFrame(list(enumerate(grids)), "id int, img array<double>")
    medians = rows.select("id", raster.median_filter(F.col("img"), 2, 2, raster.disk(1)).alias("m"))
    got = [str(r["m"]) for r in medians.orderBy("id").collect()]
    near = [(0, 1, 2), (0, 1, 3), (0, 2, 3), (1, 2, 3)]

    def median(grid, cells):
        values = [grid[i] if grid and i < len(grid) else None for i in cells]
        return sorted(values, key=lambda v: (v is None, v != v, v or 0))[1]

    assert got == [str([median(g, cells) for cells in near]) for g in grids]
    # complete grids are sorted without a lambda for each comparison
    assert "sort_array(" in medians._jdf.queryExecution().optimizedPlan().toString()


def test_layouts_masks_and_maps(spark):
    row = spark.createDataFrame([(list(range(12)),)], "img array<int>")
    def one(c):
        return row.select(c).first()[0]
    img = F.col("img")
    last = one(raster.channels_last(img, 3, 4))
    assert last == [0, 4, 8, 1, 5, 9, 2, 6, 10, 3, 7, 11]
    assert one(raster.channels_first(raster.channels_last(img, 3, 4), 3, 4)) == list(range(12))
    assert one(raster.mask_cells(img, 4, lambda v, y, x: (y == 0) | (x == 3) | (v == 9), -1)) == [-1] * 4 + [4, 5, 6, -1, 8, -1, 10, -1]
    names = ("yy", "yx", "y0", "xy", "xx", "x0")
    def matrix(*values):
        return F.struct(*(F.lit(float(v)).alias(n) for n, v in zip(names, values)))
    assert one(raster.warp(img, 2, 2, 3, matrix(1, 0, 0, 0, 1, 0))) == list(range(12))
    assert one(raster.warp(img, 2, 2, 3, matrix(1, 0, 0, 0, -1, 0))) == [1, 0, 3, 2, 5, 4, 7, 6, 9, 8, 11, 10]  # flipped
    assert one(raster.warp(img, 2, 2, 3, matrix(1, 0, 1, 0, 1, 0))) == [2, 3, 2, 3, 6, 7, 6, 7, 10, 11, 10, 11]  # shifted, edge repeated


def test_copies_are_seeded_and_never_taken_from_test_images(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.01"
    pred = images.image_augmented_classifier(spark, root, output=f"{tmp_path}/a").toPandas()
    source = duck("SELECT image_id, batch, label FROM colour_images WHERE len(pixels) = 192 AND label IS NOT NULL", root).set_index("image_id")
    training = spark.read.parquet(f"{tmp_path}/a/training").toPandas()
    assert set(source.loc[pred["image_id"], "batch"]) == {"test_batch"} and not set(pred["image_id"]) & set(training["image_id"])
    assert (source.loc[training["image_id"], "label"].to_numpy() == training["label"].to_numpy()).all()
    assert training["is_copy"].mean() == pytest.approx(2 / 3)
    common = training.loc[~training["is_copy"], "label"].value_counts().idxmax()
    assert (pred["label"] == pred["predicted"]).mean() >= (pred["label"] == common).mean()
    rows = images.colour_images(spark, root).select("image_id", "pixels")
    a, b = (sorted(map(str, images.changed_copies(r).collect())) for r in (rows, rows.repartition(5)))
    assert a == b and a != sorted(map(str, rows.collect()))
