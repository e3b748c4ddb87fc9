"""NumPy routines over one bounded batch of rows, for use inside Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows and columns of the largest score matrix held in memory.
TILE_SIZE = 1024
# Maximum items per leaf; each leaf is scored against a query in one step.
LEAF_SIZE = 256
# Relative floating-point tolerance for pruning and bound checks.
BOUND_TOLERANCE = 1e-9


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix, one row per list."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(vectors), -1)


def as_lists(lengths: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def tiles(
    batches: Iterable[pa.RecordBatch], width: int = TILE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices small enough to score against ``width`` vectors."""
    height = max(1, TILE_SIZE * TILE_SIZE // width)
    for batch in batches:
        for start in range(0, batch.num_rows, height):
            yield batch.slice(start, height)


def chunks(batches: Iterable[pa.RecordBatch], target_rows: int) -> Iterator[pa.Table]:
    """Combine batches into non-empty tables of roughly ``target_rows`` rows."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def norms_and_directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2 norm and unit vector of each row. Zero rows stay zero."""
    norms = np.linalg.norm(vectors, axis=1)
    return norms, vectors / np.where(norms > 0, norms, 1.0)[:, None]


def cone_cosine_bound(cosines: np.ndarray, cone_cosines: np.ndarray) -> np.ndarray:
    """Return an upper bound on the cosine between a query and any vector in a cone.

    ``cosines`` are between query and cone axis; ``cone_cosines`` are those of the cone half-angles.
    """
    cosines = np.clip(cosines, -1.0, 1.0)
    cone_cosines = np.clip(cone_cosines - BOUND_TOLERANCE, -1.0, 1.0)
    boundary_cosines = cosines * cone_cosines + np.sqrt(1.0 - cosines**2) * np.sqrt(
        1.0 - cone_cosines**2
    )
    # Clamp at 0: in a cone facing away from the query, the shortest vector scores best, at most 0.
    return (
        np.where(cosines >= cone_cosines, 1.0, np.maximum(boundary_cosines, 0.0))
        + BOUND_TOLERANCE
    )


def _leaves(vectors: np.ndarray, indices: np.ndarray) -> Iterator[np.ndarray]:
    """Bisect ``indices`` along the highest-variance dimension until each part fits in a leaf."""
    if len(indices) <= LEAF_SIZE:
        yield indices
    else:
        subset = vectors[indices]
        for half in np.array_split(
            indices[np.argsort(subset[:, subset.var(axis=0).argmax()])], 2
        ):
            yield from _leaves(vectors, half)


class ItemBlock:
    """A search index over a bounded set of item vectors (columns ``id`` and ``vector``).

    Items are partitioned into leaves, each with a bounding cone used for pruning.
    ``scored_pairs`` counts the query-item pairs scored so far, that is, those not pruned.
    """

    def __init__(self, items: pa.Table):
        items = items.sort_by("id")
        self.ids = items["id"].combine_chunks()
        self.vectors = as_matrix(items["vector"])
        self.scored_pairs = 0
        norms, directions = norms_and_directions(self.vectors)
        self._leaves = list(_leaves(self.vectors, np.arange(len(items))))
        centroids = np.array([self.vectors[leaf].mean(axis=0) for leaf in self._leaves])
        self._centre_lengths, self._axes = norms_and_directions(centroids)
        self._longest = np.array([norms[leaf].max() for leaf in self._leaves])
        self._rims = np.array(
            [
                (directions[leaf] @ axis).min()
                for leaf, axis in zip(self._leaves, self._axes)
            ]
        )
        self._slots = np.empty(len(items), np.int64)
        for leaf_idx, leaf in enumerate(self._leaves):
            self._slots[leaf] = leaf_idx * LEAF_SIZE + np.arange(len(leaf))

    def search(self, queries: pa.RecordBatch, k: int) -> pa.ListArray:
        """Return each query's top ``k`` items by dot product as a list of (id, score).

        A query has a ``vector``, a list of ``excluded`` ids and a ``floor``; items scoring below
        the floor may be omitted. Ties are broken by smallest id.
        """
        vectors = as_matrix(queries["vector"])
        query_norms, directions = norms_and_directions(vectors)
        cosines = self._axes @ directions.T
        tolerance = BOUND_TOLERANCE * query_norms * self._longest.max()
        threshold = queries["floor"].to_numpy() - tolerance
        excluded_query, excluded_slot = self._excluded_slots(queries["excluded"])
        best_score = np.full((len(vectors), k), -np.inf)
        best_item = np.full((len(vectors), k), -1)

        def search_leaf(leaf_idx: int, active: np.ndarray) -> None:
            leaf = self._leaves[leaf_idx]
            scores = vectors[active] @ self.vectors[leaf].T
            self.scored_pairs += scores.size
            leaf_slice = slice(
                *np.searchsorted(
                    excluded_slot, [leaf_idx * LEAF_SIZE, (leaf_idx + 1) * LEAF_SIZE]
                )
            )
            rows = np.minimum(
                np.searchsorted(active, excluded_query[leaf_slice]), len(active) - 1
            )
            is_active = active[rows] == excluded_query[leaf_slice]
            scores[
                rows[is_active], excluded_slot[leaf_slice][is_active] % LEAF_SIZE
            ] = -np.inf
            if len(leaf) > k:
                unfilled = np.flatnonzero(best_item[active, -1] < 0)
                kth_score = (
                    np.partition(scores[unfilled], -k, axis=1)[:, -k]
                    - tolerance[active[unfilled]]
                )
                threshold[active[unfilled]] = np.maximum(
                    threshold[active[unfilled]], kth_score
                )
            is_candidate = scores >= np.maximum(
                threshold[active, None], np.finfo(float).min
            )
            rows, columns = np.divmod(np.flatnonzero(is_candidate), len(leaf))
            self._admit(vectors, active[rows], leaf[columns], best_score, best_item)
            threshold[active] = np.maximum(
                threshold[active], best_score[active, -1] - tolerance[active]
            )

        first_leaf = (cosines * self._centre_lengths[:, None]).argmax(axis=0)
        for leaf_idx in np.unique(first_leaf):
            search_leaf(leaf_idx, np.flatnonzero(first_leaf == leaf_idx))
        for leaf_idx in np.argsort(-self._longest):
            upper_bound = query_norms * self._longest[leaf_idx]
            if not (upper_bound >= threshold).any():
                break
            may_match = (
                upper_bound * cone_cosine_bound(cosines[leaf_idx], self._rims[leaf_idx])
                >= threshold
            )
            if len(active := np.flatnonzero(may_match & (first_leaf != leaf_idx))):
                search_leaf(leaf_idx, active)

        found = best_item >= 0
        matches = pa.StructArray.from_arrays(
            [self.ids.take(best_item[found]), pa.array(best_score[found])],
            ["id", "score"],
        )
        return as_lists(found.sum(axis=1), matches)

    def _excluded_slots(self, excluded: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query rows and item slots of exclusions in this block, sorted by slot."""
        items = (
            pc.index_in(pc.list_flatten(excluded), value_set=self.ids)
            .fill_null(-1)
            .to_numpy()
        )
        lengths = pc.list_value_length(excluded).fill_null(0).to_numpy()
        queries = np.repeat(np.arange(len(excluded)), lengths)[items >= 0]
        slots = self._slots[items[items >= 0]]
        order = np.argsort(slots)
        return queries[order], slots[order]

    def _admit(
        self,
        vectors: np.ndarray,
        queries: np.ndarray,
        items: np.ndarray,
        best_score: np.ndarray,
        best_item: np.ndarray,
    ) -> None:
        """Merge candidate (query, item) pairs into the running top-k results in place."""
        # Summed in a fixed order, unlike a matrix product, so that equal vectors tie exactly.
        scores = sum((vectors[queries] * self.vectors[items]).T)
        k = best_score.shape[1]
        affected = np.unique(queries)
        queries = np.concatenate([np.repeat(affected, k), queries])
        scores = np.concatenate([best_score[affected].ravel(), scores])
        items = np.concatenate([best_item[affected].ravel(), items])
        order = np.lexsort((items, -scores, queries))
        top_k = order[np.searchsorted(queries[order], affected)[:, None] + np.arange(k)]
        best_score[affected], best_item[affected] = scores[top_k], items[top_k]


def lowest_connected(edges: np.ndarray, node_count: int) -> np.ndarray:
    """Label each node with the smallest node id in its connected component.

    Nodes are numbered from 0, and ``edges`` is a two-row array of endpoints.
    """
    labels = np.arange(node_count)
    while (labels[edges[0]] != labels[edges[1]]).any():
        np.minimum.at(labels, labels[edges].max(axis=0), labels[edges].min(axis=0))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def solve_ridge(
    observations: np.ndarray, gram: np.ndarray, moment: np.ndarray, reg_param: float
) -> np.ndarray:
    """Solve a non-negative ridge regression for each row of normal equations.

    Each row of ``gram`` holds the upper triangle of a Gram matrix.
    """
    count, rank = moment.shape
    rows, columns = np.triu_indices(rank)
    systems = np.empty((count, rank, rank))
    systems[:, rows, columns] = systems[:, columns, rows] = gram
    systems += reg_param * observations[:, None, None] * np.eye(rank)
    return solve_non_negative(systems, moment)


def solve_non_negative(systems: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Minimize ``x'Ax - 2b'x`` over ``x >= 0`` for a batch of positive definite systems.

    Uses Murty's principal pivoting: solve for the free variables, then pivot on the first variable
    that violates the optimality conditions. No free set repeats, so the method terminates with an
    exact solution.
    """
    count, rank = targets.shape
    free = np.ones((count, rank), dtype=bool)
    solution = np.zeros((count, rank))
    pending = np.arange(count)
    while len(pending):
        matrix = systems[pending]
        target = targets[pending]
        mask = free[pending]
        restricted = np.where(mask[:, :, None] & mask[:, None, :], matrix, np.eye(rank))
        x = np.linalg.solve(restricted, (target * mask)[:, :, None])[:, :, 0]
        gradient = np.einsum("nij,nj->ni", matrix, x) - target
        violations = np.where(
            mask,
            x < -BOUND_TOLERANCE * np.abs(x).max(axis=1, keepdims=True),
            gradient < -BOUND_TOLERANCE * np.abs(target).max(axis=1, keepdims=True),
        )
        solution[pending] = np.maximum(x, 0.0)
        unsolved = violations.any(axis=1)
        pending = pending[unsolved]
        free[pending, violations[unsolved].argmax(axis=1)] ^= True
    return solution
