"""Running totals over a whole table in a global order, without one big partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, order: str, cols: Sequence[str], buckets: int | None = None,
                   descending: bool = False) -> DataFrame:
    """Cumulative sums of ``cols`` in ``order`` (ties on ``order`` must be pre-merged).

    Rows are cut into value-range buckets at approximate quantiles of the
    order column (the boundaries are one small array computed in the plan),
    as many as the session has shuffle partitions unless ``buckets`` is given.
    Each bucket is summed by its own window, and the totals of all earlier
    buckets (one row per bucket) are added as an offset. Adds ``cum_<col>``.
    """
    buckets = buckets or max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    key = F.col(order) if not descending else -F.col(order)
    keyed = df.withColumn("_key", key)
    probs = [i / buckets for i in range(1, buckets)]
    bounds = keyed.agg(F.percentile_approx("_key", probs, 1000)).scalar()
    with_bounds = keyed.select("*", bounds.alias("_bounds"))
    bucketed = with_bounds.withColumn(
        "_bucket", F.size(F.filter("_bounds", lambda b: b < F.col("_key")))).drop("_bounds")
    w = Window.partitionBy("_bucket").orderBy("_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = bucketed.select("*", *[F.sum(c).over(w).alias(f"_loc_{c}") for c in cols])
    totals = bucketed.groupBy("_bucket").agg(*[F.sum(c).alias(f"_tot_{c}") for c in cols])
    wb = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", *[F.coalesce(F.sum(f"_tot_{c}").over(wb), F.lit(0)).alias(f"_off_{c}")
                                         for c in cols])
    out = local.join(F.broadcast(offsets), "_bucket")
    return out.select(*df.columns, *[(F.col(f"_loc_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in cols])
