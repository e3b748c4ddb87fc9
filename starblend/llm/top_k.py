"""Exact maximum inner product search (MIPS) using columnar branch and bound.

Based on de Vries et al., "Efficient k-NN search on vertically decomposed data" (2002).
Each candidate block is stored with one row per dimension. Scores are accumulated a few dimensions
at a time, starting with the query's largest-magnitude components. The remaining dimensions can add
at most the product of the two vectors' residual norms (Cauchy-Schwarz), so after each step the
candidates that can no longer reach the k-th best score are pruned and the rest are compacted.

Queries and candidates are hash-partitioned by id into bounded blocks, and each pair of blocks is
one unit of work. Nothing is broadcast, and duplicate vectors do not cause skew.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starblend.functions.numeric import is_finite
from starblend.llm.arrays import list_lengths
from starblend.operators.ranking import top_per_group
from starblend.settings import require_count

BLOCK_ROWS = 8192

_DIMENSIONS_PER_STEP = 8
# Tolerance for rounding error in the bounds, relative to the largest possible score.
_BOUND_TOLERANCE = 1e-9


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to floor(scale * x); return null if any is null or non-finite."""
    is_valid = F.forall(vector, lambda x: F.coalesce(is_finite(x), F.lit(False)))
    return F.when(
        is_valid, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, or all if there are fewer.

    Both inputs have a ``vec_id`` and an integer ``vector``. A candidate with the query's id is
    skipped, and ties go to the smaller id. Shorter vectors are zero-padded. Rows with a null id,
    vector or component are excluded, as are vectors with a squared norm of 2**63 or more, whose
    scores could overflow. Rows with the same id are deduplicated, keeping the highest score.
    The result is empty if either input is empty.

    Returns:
        A DataFrame with ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
    """
    require_count("k", k)
    require_count("block_rows", block_rows)
    block_counts = {
        "query_block": max(1, math.ceil(queries.count() / block_rows)),
        "candidate_block": max(1, math.ceil(candidates.count() / block_rows)),
    }

    def assign_blocks(df: DataFrame, block_col: str, other_col: str) -> DataFrame:
        valid_df = df.where(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))
        return valid_df.select(
            F.col("vec_id").cast("bigint").alias("vec_id"),
            F.col("vector").cast("array<bigint>").alias("vector"),
            F.pmod(F.hash("vec_id"), F.lit(block_counts[block_col])).alias(block_col),
            F.explode(F.sequence(F.lit(0), F.lit(block_counts[other_col] - 1))).alias(
                other_col
            ),
        )

    def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _search_block(query_rows, candidate_rows, k)

    query_groups = assign_blocks(queries, "query_block", "candidate_block").groupBy(
        *block_counts
    )
    candidate_groups = assign_blocks(
        candidates, "candidate_block", "query_block"
    ).groupBy(*block_counts)
    scored = query_groups.cogroup(candidate_groups).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    top_k = top_per_group(scored, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", "rank", "vec_id", "score")


class VerticalBlock:
    """Candidate vectors stored with one contiguous row per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.columns = np.ascontiguousarray(vectors.T)
        self.mass = np.einsum("ij,ij->i", vectors, vectors)
        self.repeated_ids = len(ids) - len(np.unique(ids))

    def survivors(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the candidates left after top-``k`` pruning."""
        active = np.flatnonzero(self.ids != query_id)
        scores = np.zeros(len(active), np.int64)
        sq_norms = self.mass[active]
        query_sq_norm = query @ query
        tolerance = _BOUND_TOLERANCE * math.sqrt(
            float(query_sq_norm) * float(sq_norms.max(initial=0))
        )
        effective_k = k + self.repeated_ids
        threshold = -np.inf
        dimension_order = np.argsort(-np.abs(query))[: np.count_nonzero(query)]

        for start in range(0, len(dimension_order), _DIMENSIONS_PER_STEP):
            dimensions = dimension_order[start : start + _DIMENSIONS_PER_STEP]
            weights = query[dimensions]
            values = np.stack(
                [self.columns[dimension][active] for dimension in dimensions]
            )
            scores += np.einsum("i,ij->j", weights, values)
            sq_norms -= np.einsum("ij,ij->j", values, values)
            query_sq_norm -= weights @ weights
            if len(active) > effective_k:
                # The current top candidates' full scores give a lower bound on the k-th best score.
                top_indices = active[
                    np.argpartition(scores, -effective_k)[-effective_k:]
                ]
                threshold = max(threshold, (query @ self.columns[:, top_indices]).min())
                keep = (
                    scores + np.sqrt(sq_norms * float(query_sq_norm)) + tolerance
                    >= threshold
                )
                active, scores, sq_norms = active[keep], scores[keep], sq_norms[keep]
        return self.ids[active], scores


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    n_dims = max(
        list_lengths(table["vector"]).max(initial=0) for table in (queries, candidates)
    )
    block = VerticalBlock(*_as_matrix(candidates, n_dims))
    empty = np.empty((3, 0), np.int64)
    results: dict[int, np.ndarray] = {}
    for query_id, query in zip(*_as_matrix(queries, n_dims)):
        ids, scores = block.survivors(query_id, query, k)
        rows = np.hstack(
            [results.get(query_id, empty), [np.full_like(ids, query_id), ids, scores]]
        )
        rows = rows[:, np.lexsort((rows[1], -rows[2]))]
        results[query_id] = rows[
            :, np.sort(np.unique(rows[1], return_index=True)[1])[:k]
        ]
    columns = np.ascontiguousarray(np.hstack([empty, *results.values()]))
    return pa.table(list(columns), ["query_id", "vec_id", "score"])


def _as_matrix(table: pa.Table, n_dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and zero-padded vectors, excluding rows whose scores could overflow int64."""
    lists = table["vector"].combine_chunks()
    vectors = np.zeros((len(table), n_dims), np.int64)
    vectors[np.arange(n_dims) < list_lengths(lists)[:, None]] = (
        lists.flatten().to_numpy()
    )
    fits_int64 = (
        np.square(vectors, dtype=np.float64).sum(axis=1) * (1 + _BOUND_TOLERANCE)
        < 2.0**63
    )
    return table["vec_id"].to_numpy()[fits_int64], vectors[fits_int64]
