"""From raw documents to training batches: filter, deduplicate, mix and pack.

Each stage takes what the stage before it kept. Its result is written as
Parquet and read again, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import mixture, ngram_join, packing, passages, quality_rules
from strata.llm.columns import text_words
from strata.session import stored, table_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that pass all quality rules."""
    return quality_rules.passing_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return ngram_join.keep_first_of_class(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document or part already holds out of the texts."""
    return passages.without_repeats(docs)


def mix_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return mixture.mixed_documents(docs, weights=(5, 2, 1))


def pack_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Assign the documents to batches of similar length."""
    return packing.length_batches(docs.select("doc_id", F.size(text_words(F.col("text"))).alias("length")))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mixing", mix_documents),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
