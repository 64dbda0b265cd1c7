"""Ordered-series operators: lags, fills, differences, convolution, numbering.

Windows are always partitioned by an entity key so each entity's series is
handled by one task without funnelling the table through a single
partition. Whole-table numbering (``global_row_number``) uses a range
partitioning plus per-partition offsets instead of an unpartitioned window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_root


def _window(keys: Sequence[str], order: Sequence[str | Column]) -> Window:
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return w.orderBy(*order)


def lag_features(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                 cols: Sequence[str], offsets: Sequence[int] = (1,), suffix: str = "_lag{n}") -> DataFrame:
    """One column per (column, offset) holding the value ``n`` rows earlier.

    All lags are added in one projection over one window specification, so
    Spark sorts each entity's rows once.
    """
    w = _window(keys, order)
    new = [F.lag(c, n).over(w).alias(c + suffix.format(n=n)) for c in cols for n in offsets]
    return df.select("*", *new)


def percent_change(value: Column, previous: Column) -> Column:
    """``(x - previous) / previous * 100``; 0 with no previous row or a zero previous."""
    return F.coalesce(F.try_divide(value - previous, previous) * 100, F.lit(0.0))


def forward_fill(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                 cols: Sequence[str]) -> DataFrame:
    """Carry each column's last non-NULL value forward within the key."""
    w = _window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def moving_average(value: str, keys: Sequence[str], order: Sequence[str | Column], width: int = 2) -> Column:
    """Mean of this row and the next ``width - 1`` rows; NULL unless the window is full."""
    w = _window(keys, order).rowsBetween(0, width - 1)
    return F.when(F.count(F.col(value)).over(w) == width, F.avg(value).over(w))


def first_difference(value: str, keys: Sequence[str], order: Sequence[str | Column]) -> Column:
    """``x[i] - x[i-1]``; NULL on the first row."""
    return F.col(value) - F.lag(value, 1).over(_window(keys, order))


def convolve_series(df: DataFrame, keys: Sequence[str], index: str, value: str,
                    kernel: Sequence[float], mode: str = "full") -> DataFrame:
    """True convolution of each series with a small kernel: sum_j kernel[j] * x[i - j].

    Each input point is fanned out to the ``len(kernel)`` outputs it feeds and
    summed per output index, so the work is distributed by output position
    instead of sorting whole series. The integer ``index`` must be dense (fill
    gaps with zeros first). Returns ``keys``, ``index``, ``value`` (the
    convolved sum) and ``terms`` (how many inputs fed it).

    ``full`` keeps every output, ``valid`` those that all kernel weights reach.
    ``same`` keeps the length of the series: the kernel's middle (the earlier
    one of two) lies on the point, values outside count as zero, and the column
    ``input`` holds the point itself.
    """
    if mode not in ("full", "valid", "same"):
        raise ValueError(f"unknown convolution mode {mode!r}")
    shift = (len(kernel) - 1) // 2 if mode == "same" else 0
    ker = F.array(*[F.lit(float(k)) for k in kernel])
    fan = df.select(*keys, F.col(index), F.col(value), F.posexplode(ker).alias("_j", "_k"))
    own = F.col("_j") == shift
    out = fan.groupBy(*keys, (F.col(index) + F.col("_j") - shift).alias(index)).agg(
        F.sum(F.col("_k") * F.col(value)).alias(value), F.count(F.lit(1)).alias("terms"),
        *([F.max(F.when(own, F.col(value))).alias("input"), F.max(own).alias("_own")] if mode == "same" else []))
    if mode == "same":
        return out.where("_own").drop("_own")
    return out.where(F.col("terms") == len(kernel)) if mode == "valid" else out


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "seq",
                      partitions: int | None = None) -> DataFrame:
    """Number rows 1..N over the whole table in a total ``order``.

    The table is range-partitioned on the order (a sampled, parallel sort),
    each partition numbers its own rows, and a per-partition offset (one
    small row per partition, broadcast) turns local numbers into global
    ones. The sorted, numbered table is checkpointed to the shared
    checkpoint folder so both passes see the same partitioning and lineage
    is cut.
    """
    checkpoint_root(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ids = sorted_df.select("*", F.spark_partition_id().alias("_pid"),
                           F.monotonically_increasing_id().alias("_mid")).checkpoint(eager=True)
    sizes = ids.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = sizes.select("_pid", "_first", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    out = ids.join(F.broadcast(offsets), "_pid")
    return out.select(*df.columns, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).alias(name))
