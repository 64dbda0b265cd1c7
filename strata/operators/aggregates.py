"""Grouped and whole-table aggregates.

Every function here plans as Spark's partial + final hash aggregation, so
only one pre-combined row per key and partition crosses the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def seasonal_mean(df: DataFrame, ts: str, out: str = "avg_events", digits: int = 2) -> DataFrame:
    """Rows per (year, month), then their mean per calendar month.

    Months with no rows in a year do not count as zero. The mean is rounded
    half away from zero to ``digits`` places.
    """
    monthly = (df.where(F.col(ts).isNotNull())
               .groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"))
               .agg(F.count(F.lit(1)).alias("n")))
    return (monthly.groupBy("month")
            .agg(F.round(F.avg("n"), digits).alias(out))
            .select(F.col("month").cast("int").alias("month"), out))


def multi_grain_counts(df: DataFrame, grains: dict[str, Column], out: str = "rows") -> DataFrame:
    """Counts per bucket for several groupings in one scan.

    Each row is expanded into one ``(grain, bucket)`` pair per grouping and
    counted once: the same work as ``GROUPING SETS`` with a single shuffle.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("grain"), expr.cast("int").alias("bucket"))
                      for name, expr in grains.items()])
    return (df.select(F.explode(pairs).alias("g"))
            .where(F.col("g.bucket").isNotNull())
            .groupBy(F.col("g.grain").alias("grain"), F.col("g.bucket").alias("bucket"))
            .agg(F.count(F.lit(1)).alias(out)))


def top_keys(df: DataFrame, key: str | Column, k: int = 10, key_name: str = "key",
             count_name: str = "rows") -> DataFrame:
    """The ``k`` most frequent keys, ties by key ascending, with rank 1..k.

    The top-k is taken without a global sort (``TakeOrderedAndProject``);
    only the ``k`` winners are ranked afterwards.
    """
    counts = df.groupBy(F.col(key).alias(key_name) if isinstance(key, str) else key.alias(key_name)) \
        .agg(F.count(F.lit(1)).alias(count_name))
    top = counts.orderBy(F.col(count_name).desc(), F.col(key_name).asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col(count_name).desc(), F.col(key_name).asc())).cast("int"))
    return ranked.select("rank", key_name, count_name)


def top_by(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows in ``order`` with a ``rank`` column (1..k)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def two_level_aggregate(df: DataFrame, keys: Sequence[str], bucket: Column, value: str) -> DataFrame:
    """Per key: sum of bucket maxima, maximum of bucket sums, number of buckets.

    Buckets are an explicit column, so the answer never depends on how the
    rows are partitioned.
    """
    inner = df.groupBy(*keys, bucket.alias("_bucket")).agg(
        F.max(value).alias("_mx"), F.sum(value).alias("_sm"))
    return inner.groupBy(*keys).agg(
        F.sum("_mx").alias("sum_of_max"), F.max("_sm").alias("max_of_sum"),
        F.count(F.lit(1)).alias("buckets"))


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles, max, midpoint.

    One aggregation pass computes every statistic of every column; the wide
    row is then unpivoted to one row per column. NaN counts as missing.
    """
    aggs = []
    for c in cols:
        v = F.when(~F.isnan(F.col(c)), F.col(c))
        aggs += [F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__std"), F.min(v).alias(f"{c}__min"),
                 F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"{c}__q"),
                 F.max(v).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"{c}__count").alias("count"),
        F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__std").alias("std"),
        F.col(f"{c}__min").alias("min"), F.col(f"{c}__q")[0].alias("q25"),
        F.col(f"{c}__q")[1].alias("q50"), F.col(f"{c}__q")[2].alias("q75"),
        F.col(f"{c}__max").alias("max")) for c in cols])
    out = wide.select(F.inline(rows))
    return out.withColumn("midpoint", (F.col("min") + F.col("max")) / 2)


def missing_counts(df: DataFrame, blank_text: bool = True) -> DataFrame:
    """Missing values per column: NULL, NaN for floats, blank text if asked."""
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c, t in types.items():
        cond = F.col(c).isNull()
        if t in ("double", "float"):
            cond = cond | F.isnan(F.col(c))
        if t == "string" and blank_text:
            cond = cond | (F.regexp_replace(F.col(c), r"^\s+|\s+$", "") == "")
        aggs.append(F.count_if(cond).alias(c))
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("missing"))
                     for c in types])
    return wide.select(F.inline(rows), F.col("__rows").alias("rows"))


def equal_width_histogram(df: DataFrame, value: str, bins: int = 10,
                          by: Sequence[str] = ()) -> DataFrame:
    """Counts in ``bins`` equal-width bins shared by every group.

    Bin edges come from the global min and max (a one-row aggregate used as a
    scalar subquery); the last bin is closed. Every bin of every group is
    returned, empty ones with a zero count.
    """
    v = df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    bounds = v.agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    width = (hi - lo) / bins
    idx = F.when(width == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col(value) - lo) / width), F.lit(bins - 1))).cast("int")
    counts = v.groupBy(*by, idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    groups = v.select(*by).distinct() if by else v.limit(1).select()
    grid = groups.select(*by, F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, [*by, "bin"], "left")
    return out.select(*by, "bin", (lo + F.col("bin") * width).alias("lower"),
                      (lo + (F.col("bin") + 1) * width).alias("upper"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
