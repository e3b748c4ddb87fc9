"""Column expressions for arithmetic on scalars and on short vectors stored as arrays."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compare scores at this precision so floating-point summation order cannot affect rankings.
RANKING_DECIMALS = 9


def share(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def is_finite(value: Column) -> Column:
    """Return whether the value is neither NaN nor infinite."""
    return F.abs(value) < float("inf")


def floor_log2(value: Column) -> Column:
    """Return ``floor(log2(value))`` for a positive integer, without floating-point error."""
    return F.length(F.bin(value)) - 1


def score_sort_key(score: str) -> Column:
    """Return a sort key at ``RANKING_DECIMALS`` precision, avoiding slow decimal rounding."""
    return F.rint(F.col(score) * 10.0**RANKING_DECIMALS)


def root_mean_square(value: Column) -> Column:
    """Return an aggregate expression for the root mean square of the non-null values."""
    return F.sqrt(F.avg(value * value))


def array_sum(values: Column) -> Column:
    """Sum a numeric array from left to right."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two vectors, or null if either is null."""
    return array_sum(F.zip_with(left, right, lambda x, y: x * y))


def norm(vector: Column | str) -> Column:
    """Return the Euclidean norm of a vector."""
    return F.sqrt(dot(vector, vector))


def distance(left: Column | str, right: Column | str) -> Column:
    """Return the Euclidean distance between two vectors."""
    return F.sqrt(array_sum(F.zip_with(left, right, lambda x, y: (x - y) * (x - y))))


def array_literal(values: Sequence, element_type: str = "double") -> Column:
    """Build an array literal from a single JSON string, avoiding one JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
