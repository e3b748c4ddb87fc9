"""Fit a small non-negative ridge regression per key.

Each key's observations are partially aggregated into fixed-size sums before the shuffle, so even a
hot key with a third of all rows causes no task skew. The sums are additive across batches.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starblend.functions.kernels import as_lists, as_matrix, solve_ridge


def _array_of_sums(terms: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(f'sum({term})' for term in terms)})")


def normal_equations(
    observations: DataFrame,
    key_cols: Sequence[str],
    features: str,
    target: str,
    rank: int,
) -> DataFrame:
    """Compute each key's ``observations`` count, ``gram`` upper triangle and ``moment`` vector."""
    indices = zip(*np.triu_indices(rank))
    return observations.groupBy(*key_cols).agg(
        F.count("*").alias("observations"),
        _array_of_sums(f"{features}[{i}] * {features}[{j}]" for i, j in indices).alias(
            "gram"
        ),
        _array_of_sums(f"{features}[{i}] * {target}" for i in range(rank)).alias(
            "moment"
        ),
    )


def sum_normal_equations(
    equations: DataFrame, key_cols: Sequence[str], rank: int
) -> DataFrame:
    """Sum partial normal equations by key."""
    return equations.groupBy(*key_cols).agg(
        F.sum("observations").alias("observations"),
        _array_of_sums(f"gram[{i}]" for i in range(rank * (rank + 1) // 2)).alias(
            "gram"
        ),
        _array_of_sums(f"moment[{i}]" for i in range(rank)).alias("moment"),
    )


def solve_nnls(reg_param: float) -> Column:
    """Solve each row for the vector ``x >= 0`` that minimizes squared error plus an L2 penalty.

    The penalty is the squared norm of ``x`` times ``reg_param`` times the number of observations.
    """

    @F.arrow_udf("array<double>")
    def solve(observations: pa.Array, gram: pa.Array, moment: pa.Array) -> pa.Array:
        coeffs = solve_ridge(
            observations.to_numpy(), as_matrix(gram), as_matrix(moment), reg_param
        )
        return as_lists(np.full(*coeffs.shape), coeffs.ravel())

    return solve("observations", "gram", "moment")
