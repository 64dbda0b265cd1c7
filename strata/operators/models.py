"""Model storage, loading and scoring with feature lists.

A model set is a folder of saved Spark ML pipelines plus a manifest that
names each model and the features it expects. The manifest is written with
Spark (as JSON), so the folder can live on any store Spark can write to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def save_model(spark: SparkSession, model: PipelineModel, root: str, name: str, features: Sequence[str]) -> None:
    """Save ``model`` under ``root/models/name`` and record its feature list in the manifest.

    An existing model of that name is an error; nothing is replaced.
    """
    model.write().save(f"{root}/models/{name}")
    entry = spark.createDataFrame([(name, list(features))], "name string, features array<string>")
    entry.coalesce(1).write.mode("append").json(f"{root}/manifest")


def load_models(spark: SparkSession, root: str) -> dict[str, tuple[PipelineModel, list[str]]]:
    """All models of a set by name; an empty set is an error."""
    manifest = spark.read.schema("name string, features array<string>").json(f"{root}/manifest")
    entries = manifest.dropDuplicates(["name"]).collect()
    if not entries:
        raise ValueError(f"no models recorded under {root}")
    return {r["name"]: (PipelineModel.load(f"{root}/models/{r['name']}"), list(r["features"])) for r in entries}


def score_table(models: dict[str, tuple[PipelineModel, list[str]]], name: str, df: DataFrame) -> DataFrame:
    """Score every row of ``df`` with model ``name`` after checking its features exist."""
    if name not in models:
        raise KeyError(f"unknown model {name!r}; known: {sorted(models)}")
    model, features = models[name]
    missing = [f for f in features if f not in df.columns]
    if missing:
        raise ValueError(f"table lacks features {missing} needed by model {name!r}")
    return model.transform(df)


def null_if_any_missing(prediction: str, features: Sequence[str]):
    """Prediction column that is NULL when any feature is NULL."""
    any_null = F.lit(False)
    for f in features:
        any_null = any_null | F.col(f).isNull()
    return F.when(~any_null, F.col(prediction))
