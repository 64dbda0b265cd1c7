"""Quality classifier: regularised quadratic discriminant analysis over text statistics.

Each class of documents is a normal distribution over a few transformed
statistics of the text. The class covariances are shrunk towards the pooled
one and its diagonal, which keeps them stable for rare classes. The score
compares the two log densities, from Mahalanobis distances under the cached
Cholesky factors. The statistics overlap and are not quite normal, so the plain
posterior would be far too sure of itself. A logistic curve fitted to the
training rows turns the difference of the densities into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.columns import text_words
from strata.llm.quality_rules import duplicate_lines, repeated_words, symbol_count
from strata.operators.raster import let
from strata.session import stored, table_path


def text_statistics(text: Column) -> Column:
    """Array of transformed statistics of a text; shares are taken as logarithms, since they span magnitudes."""
    text = F.coalesce(text, F.lit(""))

    def count(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, ""))

    def log_share(part: Column, whole: Column) -> Column:
        return F.log((part + 0.1) / (whole + 10.0))

    words = let(text_words(text), lambda w: F.struct(
        F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("distinct"), repeated_words(w).alias("repeated")))
    raw = F.struct(words.alias("w"), F.length(text).alias("chars"), symbol_count(text).alias("symbols"),
                   count(r"\P{L}+").alias("letters"), count(r"\P{Lu}+").alias("upper"), count(r"[^.,;:]+").alias("stops"),
                   count(r"[^!?]+").alias("marks"), count(r"[^0-9]+").alias("digits"),
                   count(r"[^\n]+").alias("lines"), duplicate_lines(text).alias("same_lines"))
    return let(raw, lambda r: F.array(
        F.log1p(r["w"]["n"]), log_share(r["w"]["distinct"], r["w"]["n"]), log_share(r["w"]["repeated"], r["w"]["n"]),
        log_share(r["letters"], r["w"]["n"]), log_share(r["symbols"], r["chars"]), log_share(r["upper"], r["letters"]),
        log_share(r["stops"], r["w"]["n"]), log_share(r["marks"], r["w"]["n"]), log_share(r["digits"], r["chars"]),
        log_share(r["same_lines"], r["lines"])))


class QuadraticModel(NamedTuple):
    """Mean and Cholesky factor of the covariance of classes 0 and 1, and the curve from density difference to log odds."""

    means: tuple[np.ndarray, np.ndarray]
    factors: tuple[np.ndarray, np.ndarray]
    slope: float = 1.0
    offset: float = 0.0

    def difference(self, x: np.ndarray) -> np.ndarray:
        """Log density of each row in class 1 less that in class 0."""
        log_density = []
        for mean, factor in zip(self.means, self.factors):
            z = np.linalg.solve(factor, (x - mean).T)
            log_density.append(-0.5 * (z * z).sum(axis=0) - np.log(np.diag(factor)).sum())
        return log_density[1] - log_density[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.difference(x) + self.offset, -35, 35)))


def fit_quadratic(rows: DataFrame, pooled: float = 0.1, diagonal: float = 0.05) -> QuadraticModel | float:
    """Fit on the columns x (array of doubles) and label (0 or 1); only class sums reach the driver.

    ``pooled`` is the weight of the common covariance in each class and
    ``diagonal`` that of the diagonal in the result. Without rows of both
    classes there is nothing to tell apart; then the share of label 1 is
    returned, 0.5 without any row.
    """
    size = rows.select(F.size("x").alias("n")).where("n > 0").first()
    sums = {}
    if size:
        d = size["n"]
        parts = [F.sum(F.col("x")[i]) for i in range(d)] + [F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(d) for j in range(i + 1)]
        for row in rows.groupBy("label").agg(F.count("*"), *parts).collect():
            n, mean = row[1], np.array(row[2:d + 2]) / row[1]
            moments = np.zeros((d, d))
            moments[np.tril_indices(d)] = np.array(row[d + 2:]) / n
            moments += np.tril(moments, -1).T
            sums[row[0]] = n, mean, moments - np.outer(mean, mean)
    if len(sums) < 2:
        return float(next(iter(sums), 0.5))
    (n0, mean0, cov0), (n1, mean1, cov1) = sums[0], sums[1]
    common = (n0 * cov0 + n1 * cov1) / (n0 + n1)
    factors = []
    for cov in (cov0, cov1):
        cov = (1 - pooled) * cov + pooled * common
        cov = (1 - diagonal) * cov + diagonal * np.diag(np.diag(cov)) + 1e-6 * np.eye(len(cov))
        factors.append(np.linalg.cholesky(cov))
    return calibrate(rows, QuadraticModel((mean0, mean1), tuple(factors)))


def calibrate(rows: DataFrame, model: QuadraticModel, penalty: float = 1e-3) -> QuadraticModel:
    """Fit the slope and offset of the model's logistic curve to the labelled ``rows``.

    ``penalty`` keeps the slope finite where the classes don't overlap.
    """
    def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = model.difference(batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1))
                yield pa.RecordBatch.from_arrays([pa.array(found), batch["label"].cast(pa.float64())], ["difference", "label"])

    known = stored(rows.select("x", "label").mapInArrow(differences, "difference double, label double"), "differences")
    curve = LogisticRegression(regParam=penalty).fit(known.select(array_to_vector(F.array("difference")).alias("features"), "label"))
    return model._replace(slope=float(curve.coefficients[0]), offset=float(curve.intercept))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """One row per document: (doc_id, held_out, score, predicted).

    ``docs`` has doc_id and text, ``labels`` has doc_id and quality (0 or 1).
    Rows with crc32(doc_id as text) divisible by 5 are held out and never
    trained on. ``score`` is higher the likelier label 1 is, and ``predicted``
    is 1 from ``threshold`` on. Only the text enters a score. A null text
    counts as empty. Null labels are ignored, as are those of documents with
    contradicting ones. Repeated rows are scored each; other columns are ignored;
    an empty table of documents has no scores.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    rows = stored(docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                              text_statistics(F.col("text")).alias("x")), "statistics")
    known = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(
        F.min("quality").alias("label"), F.max("quality").alias("_most")).where("label = _most").drop("_most")
    model = fit_quadratic(stored(rows.where("NOT held_out").join(known, "doc_id").select("x", "label"), "training"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)
            scores = np.full(len(x), model) if isinstance(model, float) else model.score(x) if len(x) else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"])

    kind = dict(docs.dtypes)["doc_id"]
    return rows.mapInArrow(score, f"doc_id {kind}, held_out boolean, score double, predicted int")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labels that aren't held out."""
    return score_quality(*(spark.read.parquet(table_path(root, t)) for t in ("documents", "labels")))
