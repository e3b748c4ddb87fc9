"""Task-level Jaccard join kernels for size-bounded posting lists and set groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from starblend.functions.kernels import lowest_connected
from starblend.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    find,
    list_lengths,
    batch_slices,
    concat_ranges,
    run_bounds,
)

_GROUP_FIELDS = ("set_ids", "sizes", "copies", "centre", "change_counts", "changes")
GROUP_SCHEMA = f"group bigint, sets struct<{', '.join(f'{name} array<bigint>' for name in _GROUP_FIELDS)}>"

# Batch sizes that limit the posting pairs and delta matrix columns in memory at once.
_PAIRS_PER_BATCH = 1_000_000
_COLUMNS_PER_BATCH = 2048


def probe_posting_lists(
    posting_lists: pa.ListArray, min_percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield candidate group pairs from posting lists sorted by ``size`` and ``position``.

    Two sets can only overlap from their first common shingle onwards. Each posting therefore
    probes only the size blocks that can still meet the threshold, and skips the rest of a block
    from the first posting whose position leaves too few shingles for the required overlap.
    """
    postings = posting_lists.flatten()
    sizes, positions, groups = (
        postings.field(f).to_numpy() for f in ("size", "position", "group")
    )
    by_list = RaggedArray(sizes, lengths_to_offsets(list_lengths(posting_lists)))
    list_keys = by_list.rows() << 32
    blocks = RaggedArray(positions, run_bounds(list_keys, sizes))
    block_starts = blocks.bounds[:-1]
    block_keys = (list_keys + sizes)[block_starts]
    posting_keys = (blocks.rows() << 32) + positions

    min_size = -(-min_percent * sizes // 100)
    max_size = np.clip(
        (100 + min_percent) * (sizes - positions) // min_percent - sizes, 0, sizes
    )
    first_block = np.searchsorted(block_keys, list_keys + min_size)
    end_block = np.searchsorted(block_keys, list_keys + max_size, "right")
    n_blocks = np.maximum(end_block - first_block, 0)

    for chunk in batch_slices(by_list.per_value(by_list.lengths()), _PAIRS_PER_BATCH):
        probe = np.repeat(np.arange(chunk.start, chunk.stop), n_blocks[chunk])
        block = concat_ranges(first_block[chunk], n_blocks[chunk])
        start = block_starts[block]
        min_overlap = -(
            -min_percent * (sizes[probe] + sizes[start]) // (100 + min_percent)
        )
        last_key = (block << 32) + sizes[start] - min_overlap
        n_pairs = np.searchsorted(posting_keys, last_key, "right") - start
        endpoints = (
            np.repeat(groups[probe], n_pairs),
            groups[concat_ranges(start, n_pairs)],
        )
        pairs = pa.table(
            {"low": np.minimum(*endpoints), "high": np.maximum(*endpoints)}
        )
        yield from pairs.group_by(["low", "high"], use_threads=False).aggregate(
            []
        ).to_batches()


def encode_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Delta-encode each group's ``sets`` against its most central set."""
    struct_type = pa.struct({name: pa.list_(pa.int64()) for name in _GROUP_FIELDS})
    for batch in batches:
        encoded = pa.array(
            [_encode_group(sets.values) for sets in batch["sets"]], struct_type
        )
        yield pa.record_batch({"group": batch["group"], "sets": encoded})


def _encode_group(members: pa.StructArray) -> dict[str, np.ndarray]:
    shared = members.field("shared")
    sets = RaggedArray(
        shared.flatten().to_numpy(), lengths_to_offsets(list_lengths(shared))
    )
    _, inverse, counts = np.unique(sets.values, return_inverse=True, return_counts=True)
    centre = np.sort(sets[sets.sum(2 * counts[inverse] - len(sets)).argmax()])
    changes = [
        np.setxor1d(sets[row], centre, assume_unique=True) for row in range(len(sets))
    ]
    metadata = (members.field(name).to_numpy() for name in ("set_id", "size", "copies"))
    change_counts = np.array([len(delta) for delta in changes])
    return dict(
        zip(_GROUP_FIELDS, (*metadata, centre, change_counts, np.concatenate(changes)))
    )


class SetGroup:
    """Similar sets, delta-encoded as shingles added to (+1) or removed from (-1) a centre set."""

    def __init__(self, encoded: pa.StructScalar):
        fields = (encoded[name].values.to_numpy() for name in _GROUP_FIELDS)
        self.set_ids, self.sizes, self.copies, self.centre, change_counts, changes = (
            fields
        )
        self.changes = RaggedArray(changes, lengths_to_offsets(change_counts))
        self.signs = np.where(find(self.centre, changes) >= 0, -1, 1)

    def overlaps(self, other: SetGroup) -> np.ndarray:
        """Return the pairwise intersection sizes between the sets of this group and ``other``."""
        centre_overlap = np.count_nonzero(find(other.centre, self.centre) >= 0)
        base_overlaps = centre_overlap + other._gains(self.centre)
        overlaps = base_overlaps + self._gains(other.centre)[:, None]
        common_changes = np.intersect1d(self.changes.values, other.changes.values)
        for start in range(0, len(common_changes), _COLUMNS_PER_BATCH):
            shingles = common_changes[start : start + _COLUMNS_PER_BATCH]
            overlaps += (self._matrix(shingles) @ other._matrix(shingles).T).astype(
                np.int64
            )
        return overlaps

    def _gains(self, shingles: np.ndarray) -> np.ndarray:
        """Return each set's overlap with the sorted ``shingles``, minus the centre's overlap."""
        return self.changes.sum(self.signs * (find(shingles, self.changes.values) >= 0))

    def _matrix(self, shingles: np.ndarray) -> np.ndarray:
        columns = find(shingles, self.changes.values)
        is_present = columns >= 0
        matrix = np.zeros((len(self.changes), len(shingles)), np.float32)
        matrix[self.changes.rows()[is_present], columns[is_present]] = self.signs[
            is_present
        ]
        return matrix


def compare_groups(
    batches: Iterator[pa.RecordBatch], min_percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield each matched set's component ``root`` and linked document count, per group pair."""
    for batch in batches:
        results = [np.empty((3, 0), np.int64)]
        for pair in batch.to_struct_array():
            low = SetGroup(pair["low_sets"])
            high = low if pair["low"] == pair["high"] else SetGroup(pair["high_sets"])
            results.append(_find_linked_sets(low, high, min_percent))
        columns = np.ascontiguousarray(np.hstack(results))
        yield pa.record_batch(list(columns), ["set_id", "root", "links"])


def _find_linked_sets(low: SetGroup, high: SetGroup, min_percent: int) -> np.ndarray:
    overlaps = low.overlaps(high)
    adjacency = (100 + min_percent) * overlaps >= min_percent * (
        low.sizes[:, None] + high.sizes
    )
    if high is low:
        np.fill_diagonal(adjacency, False)
    edges = np.array(np.nonzero(adjacency))
    set_ids = low.set_ids
    n_links = adjacency @ high.copies
    if high is not low:
        edges[1] += len(low.set_ids)
        set_ids = np.concatenate([set_ids, high.set_ids])
        n_links = np.concatenate([n_links, low.copies @ adjacency])
    roots = set_ids[lowest_connected(edges, len(set_ids))]
    return np.array([set_ids, roots, n_links])[:, n_links > 0]
