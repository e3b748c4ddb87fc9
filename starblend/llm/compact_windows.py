"""What a task of the passage search does with a bounded batch of stretches of shingles.

A *span* is a fixed number of consecutive shingles. Under one hash function, each node of the
Cartesian tree of a stretch is the minimum of every span that holds it and lies within its subtree.
That interval of spans is a *compact window*; see Feng and Deng, "Allign" (SIGMOD 2021).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from starblend.llm.arrays import (
    HASH_BASE,
    RaggedArray,
    lengths_to_offsets,
    find,
    mix64,
    concat_ranges,
    run_bounds,
)

# Sort keys hold a hash, then a scrambled place that breaks ties evenly, then the place itself.
_POSITION_BITS = 13
MAX_SEGMENT_LENGTH = 2**_POSITION_BITS
_POSITION_MASK = np.uint64(MAX_SEGMENT_LENGTH - 1)
_HASH_MASK = np.uint64(2**64 - MAX_SEGMENT_LENGTH**2)

_INVERSE_BASE = np.uint64(pow(int(HASH_BASE), -1, 2**64))
_NO_OFFSET = np.iinfo(np.int32).max
_SPANS_PER_BATCH = 8192


@dataclass(frozen=True)
class Windows:
    """The intervals of spans that share a signature in some stretches, in text order.

    Attributes:
        rows: The stretch of each window.
        centres: A place that all its spans hold, counted over the values of all stretches.
        n_spans: How many consecutive spans it stands for. Together these are all spans.
        signatures: The hash that those spans share.
    """

    rows: np.ndarray
    centres: np.ndarray
    n_spans: np.ndarray
    signatures: np.ndarray


def compact_windows(stretches: RaggedArray, span: int, n_hashes: int) -> list[Windows]:
    """For each hash function, split every stretch at its minima while a part still holds a span."""
    places = stretches.positions().astype(np.uint64)
    ties = (mix64(places) & _POSITION_MASK) << np.uint64(_POSITION_BITS) | places
    multipliers = mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)) | np.uint64(1)
    keys = np.zeros(len(ties) + 1, np.uint64)
    windows = []
    for factor in multipliers:
        np.multiply(stretches.values, factor, out=keys[:-1])
        keys &= _HASH_MASK
        keys[:-1] |= ties
        rows, centres, n_spans = _build_cartesian_trees(stretches.bounds, keys, span)
        windows.append(
            Windows(rows, centres, n_spans, stretches.values[centres] * factor)
        )
    return windows


def _build_cartesian_trees(
    bounds: np.ndarray, keys: np.ndarray, span: int
) -> tuple[np.ndarray, ...]:
    """Build the Cartesian trees of all stretches together, one level at a time.

    Gives the row, the centre and the number of spans of each node, in text order.
    """
    rows = np.arange(len(bounds) - 1)
    left = bounds[:-1]
    right = bounds[1:]
    nodes, owners = [rows[:0]], [rows[:0]]
    while len(wide := np.flatnonzero(right - left >= span)):
        rows = rows[wide]
        left = left[wide]
        right = right[wide]
        minima = np.minimum.reduceat(keys, _interleave(left, right))[::2]
        centres = bounds[rows] + (minima & _POSITION_MASK).view(np.int64)
        n_spans = (
            np.minimum(centres, right - span) - np.maximum(left, centres - span + 1) + 1
        )
        nodes.append(centres << 32 | n_spans)
        owners.append(rows)
        rows = rows.repeat(2)
        left = _interleave(left, centres + 1)
        right = _interleave(centres, right)
    nodes = np.sort(np.concatenate(nodes))
    sizes = np.bincount(np.concatenate(owners))
    return np.repeat(np.arange(len(sizes)), sizes), nodes >> 32, nodes & 0xFFFFFFFF


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    both = np.empty(2 * len(even), even.dtype)
    both[::2], both[1::2] = even, odd
    return both


def span_starts(stretches: RaggedArray, span: int) -> RaggedArray:
    """For each stretch, where its spans begin among the values of all stretches."""
    n_spans = np.maximum(stretches.lengths() - span + 1, 0)
    return RaggedArray(
        concat_ranges(stretches.bounds[:-1], n_spans), lengths_to_offsets(n_spans)
    )


def exact_span_windows(stretches: RaggedArray, span: int) -> Windows:
    """Each span as a window of its own, whose signature only equal spans share."""
    starts = span_starts(stretches, span)
    size = len(stretches.values)
    # A polynomial hash, as the difference of two prefix sums divided by the power at its start.
    powers, inverses = (
        np.cumprod(np.full(size, base)) for base in (HASH_BASE, _INVERSE_BASE)
    )
    sums = np.append(np.uint64(0), np.cumsum(mix64(stretches.values) * powers))
    hashes = (sums[starts.values + span] - sums[starts.values]) * inverses[
        starts.values
    ]
    return Windows(starts.rows(), starts.values, np.ones_like(starts.values), hashes)


def find_matching_runs(
    copies: RaggedArray,
    sources: RaggedArray,
    span: int,
    n_hashes: int,
    min_hashes: int,
    min_percent: int,
) -> dict[str, np.ndarray]:
    """Compare each stretch with the source in the same row, and give the runs of similar spans.

    The windows of both are joined on their signatures. A span whose windows find a partner under
    ``min_hashes`` functions is verified against an equal span of the source, or else against the
    one at their median offset. A stretch that equals its source is one run as it stands.

    Returns:
        Per run: its ``row``, the places of its ``first`` and ``last`` span, of the ``first_source``
        and ``last_source`` span, and its lowest Jaccard ``similarity``.
    """
    equal = _equal_rows(copies, sources)
    lengths = copies.lengths()
    others = (_clear_rows(side, equal) for side in (copies, sources))
    runs = _join_window_runs(*others, span, n_hashes, min_hashes, min_percent)
    rows = np.flatnonzero(equal & (lengths >= span))
    first = np.zeros_like(rows)
    last = lengths[rows] - span
    whole = (rows, first, last, first, last, np.ones(len(rows)))
    return {name: np.append(runs[name], column) for name, column in zip(runs, whole)}


def _equal_rows(own: RaggedArray, theirs: RaggedArray) -> np.ndarray:
    alike = own.lengths() == theirs.lengths()
    own = _clear_rows(own, ~alike)
    theirs = _clear_rows(theirs, ~alike)
    return alike & (own.sum(own.values != theirs.values) == 0)


def _clear_rows(stretches: RaggedArray, rows: np.ndarray) -> RaggedArray:
    kept = stretches.values[stretches.per_value(~rows)]
    return RaggedArray(kept, lengths_to_offsets(stretches.lengths() * ~rows))


def _join_window_runs(
    copies: RaggedArray,
    sources: RaggedArray,
    span: int,
    n_hashes: int,
    min_hashes: int,
    min_percent: int,
) -> dict[str, np.ndarray]:
    spans = span_starts(copies, span)
    offsets = np.empty((n_hashes, len(spans.values)), np.int32)
    sides = (compact_windows(side, span, n_hashes) for side in (copies, sources))
    for function, (own, theirs) in enumerate(zip(*sides)):
        partners = _match_windows(own.rows, own.signatures, theirs)
        offset = np.where(
            partners >= 0, theirs.centres[partners] - own.centres, _NO_OFFSET
        )
        offsets[function] = np.repeat(offset, own.n_spans)

    votes = np.count_nonzero(offsets != _NO_OFFSET, axis=0)
    chosen = np.flatnonzero(votes >= min_hashes)
    median = np.sort(offsets.T[chosen], axis=1)[
        np.arange(len(chosen)), votes[chosen] // 2
    ]
    rows = spans.rows()[chosen]
    starts = spans.values[chosen]
    facing = np.clip(
        starts + median, sources.bounds[rows], sources.bounds[rows + 1] - span
    )

    hashes = exact_span_windows(copies, span).signatures[chosen]
    offered = exact_span_windows(sources, span)
    unequal = hashes != offered.signatures[np.searchsorted(offered.centres, facing)]
    # Where shingles repeat, the median can point past an equal span.
    astray = np.flatnonzero(unequal & (votes[chosen] == n_hashes))
    twins = _match_windows(rows[astray], hashes[astray], offered)
    facing[astray] = np.where(twins >= 0, offered.centres[twins], facing[astray])

    common, union = sizes = np.ones((2, len(starts)), np.int64)
    codes = encode_shingles(np.append(copies.values, sources.values))
    sizes[:, unequal] = overlaps(
        codes, starts[unequal], len(copies.values) + facing[unequal], span
    )
    similar = 100 * common >= min_percent * union
    rows = rows[similar]
    starts = starts[similar]
    facing = facing[similar]
    runs = RaggedArray(rows, run_bounds(rows, starts - np.arange(len(starts))))
    starts = starts - copies.bounds[rows]
    facing = facing - sources.bounds[rows]
    return {
        "row": rows[runs.bounds[:-1]],
        "first": runs.reduce(np.minimum, starts),
        "last": runs.reduce(np.maximum, starts),
        "first_source": runs.reduce(np.minimum, facing),
        "last_source": runs.reduce(np.maximum, facing),
        "similarity": runs.reduce(np.minimum, (common / union)[similar]),
    }


def _match_windows(
    rows: np.ndarray, signatures: np.ndarray, theirs: Windows
) -> np.ndarray:
    """The window of equal row and signature, or -1. The n-th of several takes the n-th or last."""
    wanted = signatures + rows.view(np.uint64) * HASH_BASE
    asks = np.bincount(rows, minlength=theirs.rows.max(initial=0) + 1) > 0
    asked = np.flatnonzero(asks[theirs.rows])
    offered = theirs.signatures[asked] + theirs.rows[asked].view(np.uint64) * HASH_BASE
    own_order = np.argsort(wanted, kind="stable")
    their_order = np.argsort(offered, kind="stable")
    wanted = wanted[own_order]
    offered = offered[their_order]
    first = find(offered, wanted)
    repeat = RaggedArray(wanted, run_bounds(wanted)).positions()
    chosen = np.minimum(first + repeat, np.searchsorted(offered, wanted, "right") - 1)
    partners = np.empty(len(wanted), np.int64)
    partners[own_order] = np.append(asked[their_order], -1)[
        np.where(first >= 0, chosen, -1)
    ]
    return partners


def encode_shingles(shingles: np.ndarray) -> np.ndarray:
    """32-bit numbers from 0 that are equal where the shingles are, and sort much faster."""
    return pa.array(shingles).dictionary_encode().indices.to_numpy()


def overlaps(
    codes: np.ndarray, starts: np.ndarray, facing: np.ndarray, span: int
) -> np.ndarray:
    """The sizes of the intersection and the union of pairs of spans of ``shingle_codes``."""
    common, union = sizes = np.empty((2, len(starts)), np.int64)
    pairs = np.stack([starts, facing], axis=1)
    for first in range(0, len(starts), _SPANS_PER_BATCH):
        part = slice(first, first + _SPANS_PER_BATCH)
        both = sliding_window_view(codes, span)[pairs[part]].reshape(-1, 2 * span)
        # The lowest bit tells the side, so neighbours that differ only there are a shared shingle.
        both <<= 1
        both[:, span:] |= 1
        both.sort(axis=1)
        steps = both[:, 1:] ^ both[:, :-1]
        common[part] = (steps == 1).sum(axis=1, dtype=np.int16)
        union[part] = 1 + (steps > 1).sum(axis=1, dtype=np.int16)
    return sizes
