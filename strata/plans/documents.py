"""Document tables: quality classification and batch model inference."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import (DecisionTreeClassifier, MultilayerPerceptronClassificationModel,
                                       MultilayerPerceptronClassifier)
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from strata.operators.sampling import split_by_key
from strata.session import output_folder, stored
from strata.sources.tables import read_table


def document_features(docs: DataFrame) -> DataFrame:
    """Length, line count and upper-case share of each text, beside its language and source."""
    text = F.coalesce(F.col("text"), F.lit(""))
    letters = F.length(F.regexp_replace(text, r"[^\p{L}]", ""))
    upper = F.length(F.regexp_replace(text, r"[^\p{Lu}]", ""))
    return docs.select(
        "doc_id", F.coalesce(F.col("n_chars"), F.length(text)).cast("double").alias("chars"),
        F.size(F.split(text, "\n")).cast("double").alias("lines"),
        F.coalesce(F.try_divide(upper, letters), F.lit(0.0)).cast("double").alias("upper_share"),
        _category("lang").alias("lang"), _category("source").alias("source"))


def _category(c: str) -> Column:
    """Category text, with a missing or blank value read as 'unknown' (encoders need a non-empty name)."""
    return F.when(F.col(c).isNull() | (F.trim(F.col(c)) == ""), F.lit("unknown")).otherwise(F.col(c))


def labelled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents with a quality label; ids labelled more than once are left out entirely."""
    labels = read_table(spark, root, "labels")
    once = labels.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_n"), F.first("quality").alias("quality")) \
        .where((F.col("_n") == 1) & F.col("quality").isNotNull()).drop("_n")
    return document_features(read_table(spark, root, "documents")).join(once, "doc_id")


def document_quality_tree(spark: SparkSession, root: str, seed: int = 99, depth: int = 5) -> DataFrame:
    """Decision tree of quality from the document features, scored on a keyed 20% holdout."""
    rows = split_by_key(labelled_documents(spark, root), "doc_id", 0.2, seed).cache()
    cats = ["lang", "source"]
    stages = [StringIndexer(inputCols=cats, outputCols=[f"{c}_i" for c in cats], handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats]),
              VectorAssembler(inputCols=["chars", "lines", "upper_share", "lang_v", "source_v"], outputCol="features"),
              DecisionTreeClassifier(labelCol="quality", featuresCol="features", maxDepth=depth, seed=seed)]
    model = Pipeline(stages=stages).fit(rows.where(F.col("role") == "train"))
    scored = model.transform(rows.where(F.col("role") == "test"))
    return scored.select("doc_id", "quality", F.col("prediction").cast("int").alias("predicted"))


def batch_infer(inputs: Column, make_predict_fn: Callable, return_type, batch_size: int = 256,
                input_shape: list | None = None) -> Column:
    """Apply a caller-supplied model to every row, in Arrow batches.

    ``make_predict_fn`` is called once per Python worker to load the model
    (weights are never shipped per row); the function it returns maps a
    numpy batch to a numpy batch of scores or embeddings.
    """
    udf = predict_batch_udf(make_predict_fn, return_type=return_type, batch_size=batch_size,
                            input_tensor_shapes=[input_shape] if input_shape else None)
    return udf(inputs)


# Layers of the text encoder: hashed character trigrams, the embedding, and the two classes it is trained on.
ENCODER_LAYERS = (512, 16, 2)


def trigram_counts(texts: np.ndarray) -> np.ndarray:
    """One unit vector per text: logarithmic counts of its hashed byte trigrams."""
    counts = np.zeros((len(texts), ENCODER_LAYERS[0]))
    for row, text in zip(counts, texts):
        codes = np.frombuffer((text or "").encode(), np.uint8).astype(np.int64)
        row += np.bincount((codes[:-2] * 65599 + codes[1:-1] * 257 + codes[2:]) % len(row), minlength=len(row))
    counts = np.log1p(counts)
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-12)


def train_encoder(docs: DataFrame, labels: DataFrame, output: str, most_rows: int = 20000, seed: int = 3) -> None:
    """Train a small network to tell good texts from bad ones, and save it to ``output``.

    At most ``most_rows`` labelled documents are used, those that come first in a
    random order of ids.
    """
    marked = labels.where("quality IS NOT NULL").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id", F.lit(seed))).limit(most_rows)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(marked, "doc_id")
    vectors = batch_infer(F.col("text"), lambda: trigram_counts, ArrayType(DoubleType()))
    training = stored(rows.select(F.col("quality").cast("double").alias("label"), vectors.alias("v")), "encoder-rows")
    network = MultilayerPerceptronClassifier(layers=list(ENCODER_LAYERS), featuresCol="features", maxIter=60, seed=seed)
    network.fit(training.select("label", array_to_vector("v").alias("features"))).write().save(output)


def saved_encoder(path: str) -> Callable:
    """Load a network of :func:`train_encoder`; the result makes the function that embeds a batch of texts."""
    weights = MultilayerPerceptronClassificationModel.load(path).weights.toArray()
    inputs, width = ENCODER_LAYERS[:2]
    first, shift = weights[:inputs * width].reshape(width, inputs, order="F"), weights[inputs * width:(inputs + 1) * width]

    def embed(texts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(trigram_counts(texts) @ first.T + shift)))
    return lambda: embed


def pretrained_batch_inference(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Embed every whole document text with the saved network in folder ``model``; without one, a network is trained and saved first."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    if model is None:
        model = output_folder(spark, "text-encoder")
        train_encoder(docs, read_table(spark, root, "labels"), model)
    texts = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", batch_infer(texts, saved_encoder(model), ArrayType(FloatType()), batch_size=128).alias("embedding"))
