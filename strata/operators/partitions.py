"""Partition-level tools: per-partition functions, profiles, resizing and hot-key isolation."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
                with_partition: bool = False) -> DataFrame:
    """Run ``fn`` over each Arrow batch of each partition (optionally given the partition id)."""
    if not with_partition:
        return df.mapInPandas(lambda it: (fn(b) for b in it), schema)
    tagged = df.withColumn("_pid", F.spark_partition_id())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield fn(b)
    return tagged.mapInPandas(run, schema)


def partition_profile(df: DataFrame, key: str | None = None) -> DataFrame:
    """Rows (and distinct keys) per partition, to spot skew."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    if key:
        aggs.append(F.count_distinct(key).alias("distinct_keys"))
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(*aggs)


def resize_partitions(df: DataFrame, n: int, keys: Sequence[str] = ()) -> DataFrame:
    """Fewer partitions without a shuffle (coalesce), or a hash repartition on ``keys``."""
    if keys:
        return df.repartition(n, *keys)
    return df.coalesce(n) if n < df.rdd.getNumPartitions() else df.repartition(n)


def isolate_hot_keys(df: DataFrame, key: str, hot: Sequence, n: int = 3, hot_partitions: int = 1) -> DataFrame:
    """Keep the rows of listed hot keys apart from all others.

    They go to the first ``hot_partitions`` of ``n`` partitions, dealt out by
    row, so several tasks share a hot key. The other keys are hashed to the rest.
    """
    dealt = F.pmod(F.monotonically_increasing_id(), F.lit(hot_partitions))
    bucket = F.when(F.col(key).isin(*hot), dealt).otherwise(
        hot_partitions + F.pmod(F.xxhash64(F.col(key)), F.lit(n - hot_partitions))).cast("int")
    return df.repartitionById(n, bucket)
