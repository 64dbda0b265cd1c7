"""Join helpers: group comparison, cogroup, as-of lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_to_group(df: DataFrame, keys: Sequence[str], value: str, out: str = "level",
                     mean_name: str = "group_mean") -> DataFrame:
    """Each row beside its group's mean, labelled 'Higher' if strictly above it, else 'Lower'."""
    means = df.groupBy(*[F.col(k).alias(f"_g_{k}") for k in keys]).agg(F.avg(value).alias(mean_name))
    joined = df.join(means, [F.col(k).eqNullSafe(F.col(f"_g_{k}")) for k in keys], "left")
    joined = joined.drop(*[f"_g_{k}" for k in keys])
    return joined.withColumn(out, F.when(F.col(value) > F.col(mean_name), "Higher").otherwise("Lower"))


def cogroup_lists(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
                  left_name: str, right_name: str) -> DataFrame:
    """For each key on either side, the sorted distinct values of both sides ([] when absent)."""
    lv = left.groupBy(key).agg(F.array_sort(F.collect_set(left_value)).alias(left_name))
    rv = right.groupBy(key).agg(F.array_sort(F.collect_set(right_value)).alias(right_name))
    j = lv.join(rv, key, "full")
    lt = dict(lv.dtypes)[left_name]
    rt = dict(rv.dtypes)[right_name]
    return j.select(key, F.coalesce(left_name, F.array().cast(lt)).alias(left_name),
                    F.coalesce(right_name, F.array().cast(rt)).alias(right_name))
