"""Reports and models over the vector table (64 values and a label per row).

Statistics are single-pass aggregations over the vectors; projections are
array expressions with constant weights; models are Spark ML estimators fit
on a reproducible, id-keyed train/test split.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (LinearSVC, LogisticRegression, MultilayerPerceptronClassifier, OneVsRest)
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import raster
from strata.operators.linalg import moment_matrices, project
from strata.operators.sampling import nested_split, split_by_key
from strata.session import materialize, output_folder, stored
from strata.sources.delimited import write_report
from strata.sources.tables import read_table

DIM = 64
SPLIT_SEED = 2024


def valid_vectors(spark: SparkSession, root: str, need_label: bool = False, table: str = "embeddings") -> DataFrame:
    v = read_table(spark, root, table)
    ok = raster.valid_grid(F.col("embedding"), DIM)
    if need_label:
        ok = ok & F.col("label").isNotNull()
    return v.where(ok).select("vec_id", "label", raster.as_doubles(F.col("embedding")).alias("v"))


def vector_top_positions(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` highest-scoring positions per vector (ties: smaller position first)."""
    keyed = F.transform("v", lambda s, i: F.struct((-s).alias("neg"), i.alias("pos"), s.alias("score")))
    top = F.slice(F.array_sort(keyed), 1, k)
    out = valid_vectors(spark, root).select("vec_id", F.posexplode(top).alias("r", "t"))
    return out.select("vec_id", (F.col("r") + 1).cast("int").alias("rank"),
                      F.col("t.pos").cast("int").alias("class_index"), F.col("t.score").alias("score"))


def embedding_position_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean, sum and count per (label, position) and per position over all rows.

    One grouped aggregation of 64 element sums per label (no explode of the
    vectors); the all-rows scope is derived from the per-label sums.
    """
    v = valid_vectors(spark, root)
    per_label = materialize(v.groupBy("label").agg(F.count(F.lit(1)).alias("rows"),
                                                   *[F.sum(F.col("v")[i]).alias(f"s{i}") for i in range(DIM)]))
    overall = per_label.agg(F.sum("rows").alias("rows"), *[F.sum(f"s{i}").alias(f"s{i}") for i in range(DIM)])

    def long(df: DataFrame, scope: str, label) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(i).alias("position"), F.col(f"s{i}").alias("total")) for i in range(DIM)])
        out = df.select(F.lit(scope).alias("scope"), label.alias("label"), "rows", F.inline(cells))
        return out.select("scope", "label", "position", (F.col("total") / F.col("rows")).alias("mean"), "total",
                          F.col("rows").cast("bigint"))
    return long(per_label, "label", F.col("label")).unionByName(
        long(overall, "all", F.lit(None).cast("int")))


def projection_weights(rows: int = DIM, cols: int = 4) -> np.ndarray:
    """W[i][j] = ((i + 3j) mod 7 - 3) / 10."""
    return np.array([[((i + 3 * j) % 7 - 3) / 10 for j in range(cols)] for i in range(rows)])


def embedding_projection(spark: SparkSession, root: str) -> DataFrame:
    v = valid_vectors(spark, root)
    return v.select("vec_id", project(F.col("v"), projection_weights()).alias("projected"))


def embedding_pca(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Whitened projection onto the ``k`` leading principal components.

    The covariance (divisor n) comes from distributed moment sums; only the
    64 x 64 matrix is decomposed on the driver. Each component is signed so
    its largest-magnitude entry is positive.
    """
    v = valid_vectors(spark, root)
    n, s, g = moment_matrices(v, "v", DIM)
    mean = s / n
    cov = g / n - np.outer(mean, mean)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(k):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    whiten = vecs / np.sqrt(vals)
    return v.select("vec_id", project(F.col("v"), whiten, mean).alias("pc"))


def _split(spark: SparkSession, root: str, table: str, seed: int = SPLIT_SEED) -> DataFrame:
    v = valid_vectors(spark, root, need_label=True, table=table)
    return split_by_key(v, "vec_id", 0.2, seed).withColumn("features", array_to_vector("v"))


def fit_logistic(train: DataFrame, c: float, label: str = "label"):
    """L2-penalised multinomial logistic regression with inverse strength ``c``.

    The penalty C * sum(loss) + |w|^2 / 2 is the same objective as Spark's
    mean loss with regParam = 1 / (C * n).
    """
    n = train.count()
    lr = LogisticRegression(labelCol=label, featuresCol="features", family="multinomial",
                            regParam=1.0 / (c * n), elasticNetParam=0.0, standardization=False, maxIter=200)
    return lr.fit(train)


def embedding_logistic_classifier(spark: SparkSession, root: str, c: float = 1.0, table: str = "labelled_vectors") -> DataFrame:
    rows = stored(_split(spark, root, table), "labelled-vectors")
    model = fit_logistic(rows.where(F.col("role") == "train"), c)
    scored = model.transform(rows.where(F.col("role") == "test"))
    return scored.select("vec_id", "label", F.col("prediction").cast("int").alias("predicted"),
                         F.array_max(vector_to_array("probability")).alias("probability"))


# Grid of inverse penalty strengths searched by the holdout search.
C_GRID = (0.01, 0.1, 1.0, 10.0)


def _accuracy(model, rows: DataFrame) -> float:
    share = model.transform(rows).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    return float(share or 0.0)


def embedding_grid_search(spark: SparkSession, root: str, seed: int = SPLIT_SEED, output: str | None = None) -> DataFrame:
    """Validation accuracy per C; the first best is chosen (ties to grid order).

    The chosen C is then fit again on all training rows, and its accuracy on
    the test rows is reported as a text line in ``output``.
    """
    rows = nested_split(valid_vectors(spark, root, need_label=True), "vec_id", seed).withColumn(
        "features", array_to_vector("v")).cache()
    fit, validation, test = (rows.where(F.col("role") == r) for r in ("fit", "validation", "test"))
    scores = [_accuracy(fit_logistic(fit, c), validation) for c in C_GRID]
    best = scores.index(max(scores))
    final = _accuracy(fit_logistic(rows.where(F.col("role") != "test"), C_GRID[best]), test)
    rows.unpersist()
    found = spark.createDataFrame([(c, a, i == best) for i, (c, a) in enumerate(zip(C_GRID, scores))],
                                  "c double, validation_accuracy double, chosen boolean")
    write_report(found.where("chosen"), output_folder(spark, "grid-search", output), "c %s test_accuracy %.4f",
                 [F.col("c").cast("string"), F.lit(final)])
    return found


def fourier_batches(batches: Iterable[pa.RecordBatch], col: str, w: np.ndarray, b: np.ndarray, chunk: int = 1024) -> Iterator[pa.RecordBatch]:
    """Replace the vectors x in ``col`` by ``rff``, which holds ``sqrt(2/D) cos(W x + b)``.

    Leaves ``chunk`` rows at a time, so a task's memory doesn't follow the size of the batches it gets.
    """
    inputs, dims = w.shape
    for batch in batches:
        kept = [c for c in batch.schema.names if c != col]
        for start in range(0, batch.num_rows, chunk):
            part = batch.slice(start, chunk)
            x = part.column(col).flatten().to_numpy(zero_copy_only=False).reshape(-1, inputs)
            z = np.sqrt(2.0 / dims) * np.cos(x @ w + b)
            rff = pa.ListArray.from_arrays(pa.array(np.arange(0, z.size + 1, dims, dtype=np.int32)), pa.array(z.ravel()))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), rff], [*kept, "rff"])


def random_fourier_features(df: DataFrame, col: str, gamma: float, dims: int, seed: int) -> DataFrame:
    """Map vectors to ``sqrt(2/D) cos(W x + b)``, approximating the RBF kernel exp(-gamma |x - y|^2).

    W ~ N(0, 2 gamma) and b ~ U(0, 2 pi) come from a seeded generator; the
    mapping is a dense matrix product done with numpy inside the tasks.
    """
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, np.sqrt(2 * gamma), size=(DIM, dims))
    b = rng.uniform(0, 2 * np.pi, size=dims)
    schema = ", ".join(f"`{c}` {t}" for c, t in df.dtypes if c != col) + ", rff array<double>"
    return df.mapInArrow(lambda batches: fourier_batches(batches, col, w, b), schema)


def embedding_svm_classifier(spark: SparkSession, root: str, c: float = 1.0, gamma: float | None = None,
                             dims: int = 512, seed: int = 7, table: str = "labelled_vectors") -> DataFrame:
    """One-vs-rest linear SVMs on random Fourier features (kernel approximation)."""
    g = gamma if gamma is not None else 1.0 / DIM
    rows = _split(spark, root, table).select("vec_id", "label", "role", "v")
    feats = stored(random_fourier_features(rows, "v", g, dims, seed).withColumn(
        "features", array_to_vector("rff")).withColumn("label_d", F.col("label").cast("double")), "fourier-features").cache()
    train = feats.where(F.col("role") == "train")
    n = train.count()
    svc = LinearSVC(regParam=1.0 / (c * n), maxIter=30, tol=1e-3, standardization=False)
    model = OneVsRest(classifier=svc, labelCol="label_d", featuresCol="features", parallelism=8).fit(train)
    pred = model.transform(feats.where(F.col("role") == "test"))
    return pred.select("vec_id", "label", F.col("prediction").cast("int").alias("predicted"))


def embedding_mlp_classifier(spark: SparkSession, root: str, hidden: int = 32, seed: int = 11,
                             table: str = "labelled_vectors") -> DataFrame:
    """64 -> hidden (sigmoid) -> softmax over the labels seen in training."""
    rows = stored(_split(spark, root, table), "labelled-vectors")
    train = rows.where(F.col("role") == "train")
    indexer = StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="alphabetAsc").fit(train)
    k = len(indexer.labels)
    mlp = MultilayerPerceptronClassifier(layers=[DIM, hidden, k], labelCol="label_idx", featuresCol="features",
                                         maxIter=300, seed=seed)
    model = mlp.fit(indexer.transform(train))
    scored = model.transform(rows.where(F.col("role") == "test"))
    decoded = IndexToString(inputCol="prediction", outputCol="pred_label", labels=indexer.labels).transform(scored)
    return decoded.select("vec_id", "label", F.col("pred_label").cast("int").alias("predicted"),
                          F.array_max(vector_to_array("probability")).alias("probability"))


_VALID = """
v AS (SELECT vec_id, label, list_transform(embedding, lambda e: e::DOUBLE) AS v FROM embeddings
      WHERE embedding IS NOT NULL AND len(embedding) = 64
        AND len(list_filter(embedding, lambda e: e IS NULL OR isnan(e))) = 0)"""

VECTOR_TOP_POSITIONS_SQL = "WITH" + _VALID + """,
c AS (SELECT vec_id, i - 1 AS pos, v[i] AS score FROM v, range(1, 65) t(i))
SELECT vec_id, rank::INT AS rank, pos::INT AS class_index, score FROM (
  SELECT vec_id, pos, score, row_number() OVER (PARTITION BY vec_id ORDER BY score DESC, pos) AS rank FROM c)
WHERE rank <= 3"""

EMBEDDING_POSITION_MEANS_SQL = "WITH" + _VALID + """,
c AS (SELECT vec_id, label, i - 1 AS position, v[i] AS x FROM v, range(1, 65) t(i))
SELECT 'label' AS scope, label, position::INT AS position, avg(x) AS mean, sum(x) AS total, count(*) AS rows
FROM c GROUP BY label, position
UNION ALL SELECT 'all', NULL, position::INT, avg(x), sum(x), count(*) FROM c GROUP BY position"""

EMBEDDING_PROJECTION_SQL = "WITH" + _VALID + """
SELECT vec_id, [""" + ", ".join(
    f"list_sum(list_transform(range(64), lambda i: v[i + 1] * (((i + {3 * j}) % 7 - 3) / 10.0)))" for j in range(4)
) + """] AS projected FROM v"""
