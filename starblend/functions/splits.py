"""Deterministic, hash-based dataset splits.

Each row is assigned by a hash of its key, so assignments are stable across clusters, file layouts
and task retries, and adding rows never reassigns existing ones. Different salts produce
independent splits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starblend.settings import SEED, TRAIN_RATIO

TRAIN = "train"
TEST = "test"

_DRAW_STEPS = 2**53


def uniform_draw(salt: str, *key_cols: str, seed: int = SEED) -> Column:
    """Return a uniform value in [0, 1) determined only by the salt, seed and key columns."""
    return (
        F.pmod(F.xxhash64(F.lit(f"{salt}/{seed}"), *key_cols), F.lit(_DRAW_STEPS))
        / _DRAW_STEPS
    )


def train_or_test(
    salt: str, train_ratio: float = TRAIN_RATIO, seed: int = SEED
) -> Column:
    """Assign about ``train_ratio`` of the review ids to 'train' and the rest to 'test'."""
    draw = uniform_draw(salt, "review_id", seed=seed)
    return F.when(draw < train_ratio, TRAIN).otherwise(TEST)


def in_split(name: str) -> Column:
    """Return true for rows whose ``split`` column equals ``name``."""
    return F.col("split") == name
