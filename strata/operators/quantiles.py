"""Exact quantiles from value counts, without gathering a group's values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.running import running_totals
from strata.session import materialize


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float]) -> DataFrame:
    """Quantiles with linear interpolation between closest ranks (one row, ``q<i>`` columns).

    The column is reduced to (value, count) pairs, accumulated in value order
    by ``running_totals`` (range buckets, no single-partition sort), and each
    requested rank is looked up in the cumulative counts. Memory stays
    bounded by the number of distinct values per bucket.
    """
    counts = materialize(df.where(F.col(value).isNotNull()).groupBy(F.col(value).alias("v")).agg(
        F.count(F.lit(1)).alias("c")))
    cum = materialize(running_totals(counts, "v", ["c"]))
    n = counts.agg(F.sum("c")).scalar()
    out = []
    for i, p in enumerate(probs):
        pos = (n - 1) * p
        lo_rank = F.floor(pos)
        hi_rank = F.ceil(pos)
        # value at 0-based rank r: the smallest v whose cumulative count exceeds r
        lo_v = cum.where(F.col("cum_c") > lo_rank).agg(F.min("v")).scalar()
        hi_v = cum.where(F.col("cum_c") > hi_rank).agg(F.min("v")).scalar()
        out.append((lo_v + (hi_v - lo_v) * (pos - lo_rank)).alias(f"q{i}"))
    return df.sparkSession.range(1).select(*out)
