"""Keep the newest version of each keyed record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str | Sequence[str], version: str,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    Each row is packed into a struct led by the version; the rows are
    hash-partitioned on the key once, sorted once by key, and a row is kept
    when it equals the largest struct of its key (ties on the version are
    broken by the remaining fields, so the choice is deterministic). Exact
    copies of the winner are then dropped, reusing that same partitioning
    and order. This is one shuffle and one sort; a grouped ``max`` of the
    struct would add a second, map-side sort, because a struct aggregation
    buffer cannot live in Spark's hash aggregation map. Only ``columns`` are
    carried, so the scan below reads nothing else.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = list(columns) if columns is not None else [c for c in df.columns]
    payload = [c for c in cols if c not in keys and c != version]
    packed = df.select(*keys, F.struct(F.col(version).alias(version), *[F.col(c) for c in payload]).alias("_r"))
    best = packed.withColumn("_m", F.max("_r").over(Window.partitionBy(*keys))).where(
        F.col("_r").eqNullSafe(F.col("_m")))
    single = best.dropDuplicates(keys)
    return single.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in [version] + payload])
