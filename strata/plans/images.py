"""Small colour images: training table, noise removal, and a classifier trained on changed copies.

An image has 8 x 8 cells and three channels, stored channel first: 64 red, 64
green and 64 blue values from 0 to 255. All work is done within a row.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import raster
from strata.operators.sampling import hash_uniform
from strata.session import output_folder, spread, stored
from strata.sources.delimited import write_delimited
from strata.sources.tables import read_table

SIDE, CHANNELS = 8, 3
CELLS = SIDE * SIDE
# Smoothing kernel of the noise report.
SMOOTH = ((1 / 16, 2 / 16, 1 / 16), (2 / 16, 4 / 16, 2 / 16), (1 / 16, 2 / 16, 1 / 16))


def colour_images(spark: SparkSession, root: str) -> DataFrame:
    """Images with exactly 192 values, none of them null, and ``split``: 'test' for the test batch, else 'train'."""
    pixels = F.col("pixels")
    rows = read_table(spark, root, "colour_images").where((F.size(pixels) == CHANNELS * CELLS) & ~F.exists(pixels, F.isnull))
    return rows.withColumn("split", F.when(F.col("batch") == "test_batch", "test").otherwise("train"))


def _channel(pixels: Column, k: int) -> Column:
    return F.slice(pixels, k * CELLS + 1, CELLS)


def colour_image_training_table(spark: SparkSession, root: str) -> DataFrame:
    """(image_id, split, label, colour, grey): values from 0 to 1, colour channel last, and a grey version."""
    pixels = F.col("pixels")
    grey = raster.mix_channels([_channel(pixels, k) for k in range(CHANNELS)])
    return colour_images(spark, root).select(
        "image_id", "split", "label", F.transform(raster.channels_last(pixels, CHANNELS, CELLS), lambda v: v / 255).alias("colour"),
        F.transform(grey, lambda v: v / 255).alias("grey"))


COLOUR_IMAGE_TRAINING_TABLE_SQL = """
SELECT image_id, CASE WHEN batch = 'test_batch' THEN 'test' ELSE 'train' END AS split, label,
       list_transform(range(192), lambda i: pixels[(i % 3) * 64 + i // 3 + 1] / 255.0::DOUBLE) AS colour,
       list_transform(range(64), lambda i: (0.299::DOUBLE * pixels[i + 1] + 0.587::DOUBLE * pixels[i + 65]
                                            + 0.114::DOUBLE * pixels[i + 129]) / 255) AS grey
FROM colour_images WHERE len(pixels) = 192 AND list_count(pixels) = 192"""


def image_noise_removal(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Per image and channel: the noisy cells, and what two median filters and a smoothing kernel make of them.

    About ``share`` of all values become black and as many white, drawn from
    hashes of the image and position. Columns: image_id, channel, noisy,
    median_1, median_5 (medians over disks of radius 1 and 5) and smooth.
    """
    def draw(i: Column) -> Column:
        digest = F.md5(F.concat_ws(":", "image_id", i).cast("binary"))
        return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / 2**32

    noisy = F.transform(raster.salt_and_pepper(F.col("pixels"), draw, share, 0, 255), lambda v: v.cast("int"))
    whole = spread(colour_images(spark, root)).select("image_id", noisy.alias("noisy"))
    rows = whole.select("image_id", F.posexplode(F.array(*(_channel(F.col("noisy"), k) for k in range(CHANNELS)))).alias("channel", "noisy"))
    return rows.select("image_id", "channel", "noisy", *(
        raster.median_filter(F.col("noisy"), SIDE, SIDE, raster.disk(r)).alias(f"median_{r}") for r in (1, 5)),
        raster.convolve_mirrored(F.col("noisy"), SMOOTH, SIDE, SIDE).alias("smooth"))


def changed_copies(images: DataFrame, copies: int = 1, seed: int = 5, degrees: float = 20.0, reach: float = 0.05) -> DataFrame:
    """``copies`` seeded random copies of each image, columns unchanged.

    A copy is rotated by up to ``degrees``, zoomed, shifted and sheared by up to
    ``reach`` of its size, and flipped left to right or not. The same seed gives
    the same copies, however the table is partitioned.
    """
    def between(low: float, high: float, stream: int) -> Column:
        return low + (high - low) * hash_uniform(["image_id", "copy"], seed, stream)

    drawn = images.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))).select(
        "*", between(-math.radians(degrees), math.radians(degrees), 1).alias("turn"), between(-reach, reach, 2).alias("shear"),
        between(1 - reach, 1 + reach, 3).alias("zoom"), F.when(between(0, 1, 4) < 0.5, -1.0).otherwise(1.0).alias("side"),
        *(between(-reach * SIDE, reach * SIDE, k).alias(c) for k, c in ((5, "down"), (6, "right"))))
    turn, shear, zoom, side = (F.col(c) for c in ("turn", "shear", "zoom", "side"))
    # From a cell of the copy to its source: rotation and shear, then zoom, then the flip.
    matrix = F.struct(
        (F.cos(turn) * zoom).alias("yy"), (-F.sin(turn + shear) * zoom * side).alias("yx"), F.col("down").alias("y0"),
        (F.sin(turn) * zoom).alias("xy"), (F.cos(turn + shear) * zoom * side).alias("xx"), F.col("right").alias("x0"))
    staged = drawn.select(*images.columns, matrix.alias("matrix"))
    return staged.withColumn("pixels", raster.warp(F.col("pixels"), SIDE, SIDE, CHANNELS, F.col("matrix"))).select(*images.columns)


def image_augmented_classifier(spark: SparkSession, root: str, copies: int = 2, seed: int = 5,
                               output: str | None = None) -> DataFrame:
    """Train on the images and on changed copies of them, and predict the labels of the test batch.

    Below ``output`` go the enlarged training set (``training``) and the test
    accuracy with and without the copies (``accuracy``). Columns: image_id,
    label, predicted.
    """
    output = output_folder(spark, "augmented-images", output)
    images = spread(colour_images(spark, root)).where("label IS NOT NULL").select("image_id", "split", "label", "pixels")
    train = images.where("split = 'train'").drop("split")
    enlarged = train.withColumn("is_copy", F.lit(False)).unionByName(
        changed_copies(train, copies, seed).withColumn("is_copy", F.lit(True)))
    scaled = F.transform("pixels", lambda v: v / 255)
    enlarged.select("image_id", "label", "is_copy", scaled.alias("values")).write.parquet(f"{output}/training")
    training = spark.read.parquet(f"{output}/training").withColumn("features", array_to_vector("values"))
    test = images.where("split = 'test'").select("image_id", "label", array_to_vector(scaled).alias("features"))

    def predicted(rows: DataFrame) -> DataFrame:
        forest = RandomForestClassifier(labelCol="label", numTrees=60, maxDepth=8, seed=seed).fit(rows)
        return stored(forest.transform(test).select("image_id", "label", F.col("prediction").cast("int").alias("predicted")), "predicted")

    results = {"with copies": predicted(training), "without copies": predicted(training.where("NOT is_copy"))}
    right = F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("accuracy")
    reports = [r.agg(right).select(F.lit(name).alias("training"), "accuracy") for name, r in results.items()]
    write_delimited(reports[0].unionByName(reports[1]), f"{output}/accuracy")
    return results["with copies"]
