"""Brute-force reference implementations and helpers for comparing results against them."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable
from functools import cached_property

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

from starblend import Run
from starblend.queries.sql_parts import ARRIVALS_CTE, COMPLETE_CTE
from starblend.sources.schemas import TABLE_SCHEMAS


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(expected, (list, tuple)) and isinstance(actual, (list, tuple)):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in pairs
        )
    if isinstance(expected, float) and actual is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(
    actual: Iterable, expected: Iterable, tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""

    def sort_key(row: tuple) -> str:
        exact_values = [value for value in row if not isinstance(value, (float, list))]
        return repr(
            (
                exact_values,
                [f"{value:.6f}" for value in row if isinstance(value, float)],
            )
        )

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def clean(text: str | None) -> str:
    valid_chars = (
        c for c in text or "" if c.isspace() or (c.isascii() and c.isalpha())
    )
    return "".join(valid_chars).lower().strip()


def tokens(text: str | None, stop_words: Iterable[str] = ()) -> list[str]:
    raw_tokens = clean(text).translate(dict.fromkeys(range(9, 14), " ")).split(" ")
    stop_word_set = {word.lower() for word in stop_words}
    return [token for token in raw_tokens if token not in stop_word_set]


def bucket(token: str, buckets: int = 1000) -> int:
    """Return the token's signed 32-bit MurmurHash3 (seed 42) modulo ``buckets``."""
    mask = 0xFFFFFFFF

    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value >> (32 - bits)) & mask

    data, state = token.encode(), 42
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51 & mask, 15)
            * 0x1B873593
            & mask
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) & mask
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & mask
    return (state - (state >> 31 << 32)) % buckets


def auc(ratings: pd.Series, scores: pd.Series) -> float | None:
    """Compute ROC AUC over all positive-negative review pairs, counting ties as 0.5."""
    positive = scores[ratings >= 4].to_numpy()
    negative = scores[ratings <= 2].to_numpy()
    if not len(positive) or not len(negative):
        return None
    return float((np.sign(positive[:, None] - negative).mean() + 1) / 2)


def rmse(errors: pd.Series) -> float | None:
    errors = errors.dropna()
    return math.sqrt((errors**2).mean()) if len(errors) else None


def clip(prediction: float) -> float:
    return min(5.0, max(1.0, prediction))


def dot(left: Iterable[float], right: Iterable[float]) -> float:
    total = 0.0
    for x, y in zip(left, right):
        total += x * y
    return total


def top_k(
    vector: list, items: dict[str, list], excluded: Iterable[str], k: int
) -> list[tuple]:
    """Score every non-excluded item by dot product and return the top ``k`` (id, score) pairs."""
    scored = [
        (key, dot(vector, item)) for key, item in items.items() if key not in excluded
    ]
    return sorted(scored, key=lambda match: (-match[1], match[0]))[:k]


def ridge_non_negative(
    features: np.ndarray, targets: np.ndarray, reg_param: float
) -> np.ndarray:
    """Solve non-negative ridge regression by enumerating every subset of non-zero coefficients."""
    rank = features.shape[1]
    lhs = features.T @ features + reg_param * len(targets) * np.eye(rank)
    rhs = features.T @ targets
    candidates = [np.zeros(rank)]
    for mask in range(1, 2**rank):
        support = [i for i in range(rank) if mask >> i & 1]
        x = np.zeros(rank)
        x[support] = np.linalg.solve(lhs[np.ix_(support, support)], rhs[support])
        if (x >= 0).all():
            candidates.append(x)
    return min(candidates, key=lambda x: x @ lhs @ x - 2 * rhs @ x)


def components(edges: Iterable[tuple]) -> set[frozenset]:
    groups: dict = {}
    for src, dst in edges:
        smaller, larger = sorted(
            (groups.setdefault(n, {n}) for n in (src, dst)), key=len
        )
        if smaller is not larger:
            larger |= smaller
            groups.update(dict.fromkeys(smaller, larger))
    return {frozenset(group) for group in {id(g): g for g in groups.values()}.values()}


class ShopFixture:
    """A test dataset with DuckDB views of its tables and one trained run shared across tests."""

    def __init__(self, spark: SparkSession, folder: str, run_dir: str):
        self.spark = spark
        self.folder = folder
        self.run_dir = run_dir
        self._database = duckdb.connect()
        for name in TABLE_SCHEMAS:
            self._database.execute(
                f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'"
            )

    def sql(self, statement: str) -> list[tuple]:
        return self._database.execute(statement).fetchall()

    def rows(self, job, **options) -> list:
        return job(self.spark, self.folder, **options).collect()

    def trained_rows(self, job, **options) -> list:
        return self.rows(job, run_dir=self.run_dir, **options)

    def trained_frame(self, job, **options) -> pd.DataFrame:
        return job(self.spark, self.folder, run_dir=self.run_dir, **options).toPandas()

    def run(self) -> Run:
        return Run(self.spark, self.folder, self.run_dir)

    def _reviews(self, cte: str, cte_name: str) -> pd.DataFrame:
        columns = [
            "review_id",
            "user_id",
            "parent_asin",
            "rating",
            "text",
            "reviewed_at",
        ]
        rows = self.sql(
            f"WITH {cte} SELECT {', '.join(columns)} FROM {cte_name} ORDER BY 1"
        )
        return pd.DataFrame(rows, columns=columns).astype(
            {"review_id": int, "rating": float}
        )

    @cached_property
    def reviews(self) -> pd.DataFrame:
        return self._reviews(COMPLETE_CTE, "complete")

    @cached_property
    def new_reviews(self) -> pd.DataFrame:
        return self._reviews(ARRIVALS_CTE, "arrivals")

    @cached_property
    def stop_words(self) -> list[str]:
        return [word for (word,) in self.sql("FROM stop_words")]

    @cached_property
    def titles(self) -> dict[str, str]:
        min_titles = self.sql(
            "SELECT parent_asin, min(title) FROM product_meta GROUP BY 1"
        )
        return defaultdict(
            lambda: "Unknown Product", {key: t for key, t in min_titles if t}
        )

    @cached_property
    def reviewed(self) -> dict[str, set[str]]:
        return {
            user: set(rows)
            for user, rows in self.reviews.groupby("user_id").parent_asin
        }

    @cached_property
    def active(self) -> dict[str, int]:
        return {
            user: n for user, n in self.reviews.user_id.value_counts().items() if n >= 3
        }

    @cached_property
    def by_popularity(self) -> list[str]:
        counts = self.reviews.parent_asin.value_counts()
        return sorted(counts.index, key=lambda product: (-counts[product], product))

    @cached_property
    def scored(self) -> pd.DataFrame:
        scores = (
            self.run().scored.select("review_id", "split", "sentiment_score").toPandas()
        )
        scored = self.reviews.merge(
            scores.astype({"review_id": int, "sentiment_score": float})
        )
        return scored.assign(
            enhanced_rating=scored.rating * 0.7 + scored.sentiment_score * 1.5
        )

    @cached_property
    def product_sentiment(self) -> dict[str, float]:
        return self.scored.groupby("parent_asin").sentiment_score.mean().to_dict()

    @cached_property
    def user_factors(self) -> dict[str, list]:
        return dict(self.run().model.users.collect())

    @cached_property
    def product_factors(self) -> dict[str, list]:
        return dict(self.run().model.products.collect())

    @cached_property
    def lists(self) -> dict[str, list[tuple]]:
        """The top 10 unreviewed products and their predicted ratings for each user in the model."""
        return {
            user: top_k(vector, self.product_factors, self.reviewed[user], 10)
            for user, vector in self.user_factors.items()
        }

    def ranked(self, user: str, limit: int = 5) -> list[tuple]:
        """Return a user's (rank, product, clipped prediction) rows; empty for cold-start users."""
        matches = self.lists.get(user, [])[:limit]
        return [
            (rank, key, clip(score))
            for rank, (key, score) in enumerate(matches, start=1)
        ]

    def popular(self, user: str) -> list[str]:
        seen = self.reviewed.get(user, ())
        return [product for product in self.by_popularity if product not in seen][:5]

    def prediction(self, user: str, product: str) -> float | None:
        if user in self.user_factors and product in self.product_factors:
            return dot(self.user_factors[user], self.product_factors[product])
        return None
