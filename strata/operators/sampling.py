"""Reproducible, key-driven sampling, splitting and shuffling.

Every random decision is a pure function of a key and a seed (a 64-bit hash
mapped to [0, 1)), so reruns, partition counts and row order never change
which rows are drawn, and a lost task recomputes exactly the same draws.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MANTISSA = 2 ** 53


def hash_uniform(cols: Sequence[str | Column], seed: int, stream: int = 0) -> Column:
    """A uniform draw in [0, 1) determined by ``cols``, ``seed`` and ``stream``."""
    h = F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols], F.lit(seed), F.lit(stream))
    return (F.pmod(h, F.lit(_MANTISSA)).cast("double") / float(_MANTISSA))


def keyed_bernoulli(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row whose key's draw falls below ``fraction``."""
    return df.where(hash_uniform([key], seed) < fraction)


def poisson_count(rate: Column, u: Column) -> Column:
    """Inverse-CDF Poisson draw for uniform ``u`` and mean ``rate``.

    ``k`` is the number of cumulative probabilities P(X <= j), j < k, that
    ``u`` exceeds, evaluated with a bounded higher-order ``aggregate`` so it
    stays a JVM expression. The loop's bound lies twelve standard deviations
    above the mean, beyond the resolution of ``u``. Rates over 700, whose
    smallest probability no double holds, raise an error.
    """
    rate = F.when(rate > 700, F.raise_error(F.lit("the sampling rate exceeds 700 copies a row"))).otherwise(rate)
    most = F.ceil(rate + 12 * F.sqrt(rate)).cast("int") + 20
    init = F.struct(F.exp(-rate).alias("p"), F.exp(-rate).alias("cdf"), F.lit(0).alias("k"))

    def step(acc, j):
        nxt_p = acc["p"] * rate / (j + 1)
        k = acc["k"] + F.when(u >= acc["cdf"], 1).otherwise(0)
        return F.struct(nxt_p.alias("p"), (acc["cdf"] + nxt_p).alias("cdf"), k.alias("k"))

    return F.aggregate(F.sequence(F.lit(0), most), init, step)["k"]


def sample_with_replacement(df: DataFrame, key: str, rate: Column, seed: int) -> DataFrame:
    """Attach ``copies`` ~ Poisson(rate) per row and drop rows with none."""
    copies = poisson_count(rate, hash_uniform([key], seed))
    return df.withColumn("copies", copies.cast("int")).where(F.col("copies") >= 1)


def split_by_key(df: DataFrame, key: str, test_fraction: float, seed: int,
                 role: str = "role") -> DataFrame:
    """Label each row 'test' with probability ``test_fraction`` by its key, else 'train'."""
    return df.withColumn(role, F.when(hash_uniform([key], seed) < test_fraction, F.lit("test"))
                         .otherwise(F.lit("train")))


def nested_split(df: DataFrame, key: str, seed: int, test_fraction: float = 0.2,
                 validation_fraction: float = 0.25) -> DataFrame:
    """'test' / 'fit' / 'validation' roles: test first, then a split of the rest."""
    u1 = hash_uniform([key], seed, 0)
    u2 = hash_uniform([key], seed, 1)
    return df.withColumn("role", F.when(u1 < test_fraction, "test")
                         .when(u2 < validation_fraction, "validation").otherwise("fit"))
