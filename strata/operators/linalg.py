"""Distributed moments of vector columns and small dense projections."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def moment_matrices(df: DataFrame, col: str, dim: int) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, column sums, X^T X) of an array column, computed where the data is.

    Each partition reduces its rows to one (n, sum, X^T X) record with numpy
    (Arrow batches in, one small record out), and the records are summed
    across partitions. Only ``dim`` x ``dim`` numbers reach the driver,
    however many rows there are.
    """
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, s, g = 0, np.zeros(dim), np.zeros((dim, dim))
        for b in batches:
            if len(b):
                x = np.stack(b[col].to_numpy()).astype(np.float64)
                n += len(x)
                s += x.sum(axis=0)
                g += x.T @ x
        yield pd.DataFrame({"n": [n], "s": [s.tolist()], "g": [g.ravel().tolist()]})

    parts = df.select(col).mapInPandas(partial, "n long, s array<double>, g array<double>")
    # all numbers of a partition as one list, so a single pass over the vectors gives every sum
    numbers = F.concat(F.array(F.col("n").cast("double")), "s", "g")
    sums = np.array([r["total"] for r in sorted(parts.select(F.posexplode(numbers).alias("i", "x")).groupBy("i").agg(
        F.sum("x").alias("total")).collect())] or [0.0] * (1 + dim + dim * dim))
    return int(sums[0]), sums[1:dim + 1], sums[dim + 1:].reshape(dim, dim)


def project(col: Column, matrix: np.ndarray, offset: Sequence[float] | None = None) -> Column:
    """Array column times a small ``dim x k`` matrix: a ``k``-long array (JVM expressions)."""
    dim, k = matrix.shape
    off = list(offset) if offset is not None else [0.0] * dim
    outs = []
    for j in range(k):
        w = F.array(*[F.lit(float(matrix[i, j])) for i in range(dim)])
        o = F.array(*[F.lit(float(v)) for v in off])
        outs.append(F.aggregate(F.zip_with(F.zip_with(col, o, lambda x, m: x - m), w, lambda x, y: x * y),
                                F.lit(0.0), lambda acc, v: acc + v))
    return F.array(*outs)
