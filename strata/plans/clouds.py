"""Cloud measurements: from raw text files to features and a classifier of two cloud types."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import finite_decimal
from strata.operators.metrics import classification_report, confusion_counts, roc_curve
from strata.operators.models import save_model
from strata.operators.sampling import hash_uniform
from strata.operators.tables import derive_features
from strata.session import output_folder, spread, stored
from strata.sources.delimited import write_delimited
from strata.sources.files import section_lines
from strata.sources.tables import read_table

# The ten numbers of a measurement line, in order.
MEASUREMENTS = ("visible_mean", "visible_max", "visible_min", "distribution", "contrast", "entropy", "angular_momentum",
                "ir_mean", "ir_max", "ir_min")
# Features on which the cloud types are told apart.
MODEL_FEATURES = ("log_entropy", "ir_norm_range", "entropy_x_contrast")


def measurements(files: DataFrame, sections: DataFrame) -> DataFrame:
    """(path, label, line_no, ten measurements) for each section line of exactly ten finite decimal numbers."""
    fields = F.transform(F.split(F.trim("line"), " +"), finite_decimal)
    lines = section_lines(files, sections).select("path", "label", "line_no", fields.alias("v"))
    valid = (F.size("v") == len(MEASUREMENTS)) & ~F.exists("v", lambda x: x.isNull())
    return lines.where(valid).select("path", "label", "line_no", *(F.get("v", F.lit(i)).alias(m) for i, m in enumerate(MEASUREMENTS)))


def with_features(rows: DataFrame) -> DataFrame:
    """Measurements with the derived features; a logarithm, root or quotient that isn't defined is null."""
    return derive_features(rows, {
        "log_entropy": ("log", "entropy"), "sqrt_entropy": ("sqrt", "entropy"), "entropy_x_contrast": ("product", "entropy", "contrast"),
        "ir_range": ("range", "ir_max", "ir_min"), "ir_norm_range": ("norm_range", "ir_max", "ir_min", "ir_mean"),
        "visible_norm_range": ("norm_range", "visible_max", "visible_min", "visible_mean")})


def _features(spark: SparkSession, root: str) -> DataFrame:
    return with_features(measurements(spread(read_table(spark, root, "cloud_files")), read_table(spark, root, "cloud_sections")))


def cloud_feature_table(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The feature table of all measurements, also written as CSV with a header to ``output``."""
    table = stored(_features(spark, root), "cloud-features")
    write_delimited(table, output_folder(spark, "cloud-features", output))
    return table


def cloud_type_classifier(spark: SparkSession, root: str, seed: int = 423, output: str | None = None) -> DataFrame:
    """Fit a forest on 60% of the measurements and predict the cloud type of the others.

    The split depends on each row's path, label and line and on ``seed`` only.
    Below ``output`` go the saved model with its feature list, and reports on
    the test rows: AUC and accuracy (``scores``), the confusion matrix, and
    precision, recall and F1 per class. Columns: path, label, line_no,
    predicted, probability (of type 1).
    """
    output = output_folder(spark, "cloud-model", output)
    rows = _features(spark, root).select("path", "label", "line_no", *MODEL_FEATURES).dropna(subset=MODEL_FEATURES)
    rows = stored(rows.withColumn("train", hash_uniform(["path", "label", "line_no"], seed) < 0.6), "cloud-rows")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=10, maxDepth=10, seed=seed)
    model = Pipeline(stages=[VectorAssembler(inputCols=list(MODEL_FEATURES), outputCol="features"), forest]).fit(rows.where("train"))
    save_model(spark, model, output, "cloud_type", MODEL_FEATURES)
    probability = F.get(vector_to_array("probability"), F.lit(1))
    scored = model.transform(rows.where("NOT train")).select("path", "label", "line_no", probability.alias("probability"))
    scored = stored(scored.select("path", "label", "line_no", (F.col("probability") > 0.5).cast("int").alias("predicted"),
                                  "probability"), "cloud-scores")
    scores = scored.agg(F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("accuracy")).select(
        "accuracy", roc_curve(scored, "label", "probability").agg(F.max("auc")).scalar().alias("auc"))
    write_delimited(scores, f"{output}/scores")
    write_delimited(confusion_counts(scored, "label", "predicted"), f"{output}/confusion_matrix")
    write_delimited(classification_report(scored, "label", "predicted"), f"{output}/classes")
    return scored
