"""Executor-side matrix factorization routines for one bounded block of a sparse matrix.

A block holds entries for a set of *targets* (the rows or columns being solved) and their
*partners* (the indices on the opposite side).

Blocks exchange messages. A message contains factor vectors for targets held entirely in one block,
and partial normal-equation sums for targets split across blocks. The receiver aggregates those
sums and solves for the vectors.

Each block reads from an *inbox*, which may be shared, and keeps only the vectors it needs. Inboxes
form groups of size ``width``, and a message *address* encodes a subset of the inboxes in one group.
With a width of 1, the address equals the inbox index.
"""

from __future__ import annotations

import io
import math
import sys
from collections.abc import Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from starblend.functions.kernels import as_lists, as_matrix, chunks, solve_ridge

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Numbers = TypeVar("Numbers")

MESSAGE_SCHEMA = (
    "address int, sender int, ids binary, vectors binary, split_ids binary, sums binary"
)
_STARTS_PER_MESSAGE = 200_000


def encode_address(group: Numbers, inbox_mask: Numbers, width: int) -> Numbers:
    """Encode a group and a bitmask of its destination inboxes as a message address."""
    return group * (2**width - 1) + inbox_mask - 1


def addresses_for_inbox(inbox: int, width: int) -> list[int]:
    """Return every address that includes the given inbox."""
    group, bit = divmod(inbox, width)
    return [
        encode_address(group, mask, width)
        for mask in range(2**width)
        if mask >> bit & 1
    ]


def pack_block(entries: pa.Table, width: int) -> pa.Table:
    """Serialize a block's entries as arrays, with each target's routes to opposite-side inboxes."""
    entries = entries.sort_by([("target", "ascending"), ("partner", "ascending")])
    columns = {name: entries[name].to_numpy() for name in entries.column_names}
    targets, first_idx, target_idx = np.unique(
        columns["target"], return_index=True, return_inverse=True
    )
    partners, partner_idx = np.unique(columns["partner"], return_inverse=True)
    is_complete = ~columns["split"]
    routes = _build_routes(
        target_idx[is_complete], columns["their_inbox"][is_complete], width
    )
    buffer = io.BytesIO()
    np.savez(
        buffer,
        targets=targets,
        split=columns["split"][first_idx],
        partners=partners,
        places=np.array([target_idx, partner_idx], np.int32),
        amounts=np.array([columns["count"], columns["total"]]),
        routes=routes,
    )
    return pa.table({"block": entries["block"][:1], "packed": [buffer.getvalue()]})


def _build_routes(targets: np.ndarray, inboxes: np.ndarray, width: int) -> np.ndarray:
    """Return sorted ``address << 32 | target`` routes, one per target and destination group."""
    groups, bits = np.divmod(inboxes.astype(np.int64), width)
    keys, key_idx = np.unique(groups << 32 | targets, return_inverse=True)
    inbox_masks = np.zeros_like(keys)
    np.bitwise_or.at(inbox_masks, key_idx, 1 << bits)
    return np.sort(
        encode_address(keys >> 32, inbox_masks, width) << 32 | keys & 0xFFFFFFFF
    )


def first_messages(starts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build the initial messages from rows of ``address``, ``partner`` and ``start`` vector."""
    names = [field.split()[0] for field in MESSAGE_SCHEMA.split(",")]
    schema = pa.schema(zip(names, [pa.int32()] * 2 + [pa.binary()] * 4))
    for chunk in chunks(starts, _STARTS_PER_MESSAGE):
        chunk = chunk.sort_by([("address", "ascending"), ("partner", "ascending")])
        addresses, offsets = np.unique(chunk["address"].to_numpy(), return_index=True)
        ids = np.split(chunk["partner"].to_numpy(), offsets[1:])
        vectors = np.split(as_matrix(chunk["start"]), offsets[1:])
        messages = [
            _encode_message(address, 0, *payload, np.empty(0), np.empty(0))
            for address, *payload in zip(addresses, ids, vectors)
        ]
        yield pa.record_batch(list(zip(*messages)), schema=schema)


def solve_block(
    block: tuple[int, bytes],
    messages: Iterable[tuple],
    rank: int,
    reg_param: float,
    num_inboxes: int,
    width: int,
    is_last: bool,
) -> Iterator[tuple]:
    """Solve for a block's target factors and yield messages to the inboxes that need them.

    If ``is_last`` is set, each target is routed to a single inbox instead.
    """
    block_id = block[0]
    arrays = np.load(io.BytesIO(block[1]))
    targets = arrays["targets"]
    is_split = arrays["split"]
    partners = arrays["partners"]
    (target_idx, partner_idx), (counts, totals) = arrays["places"], arrays["amounts"]
    partner_factors = np.full((len(partners), rank), np.nan)
    for ids, vectors in _decode_messages(messages, rank, reg_param):
        positions = np.minimum(np.searchsorted(partners, ids), len(partners) - 1)
        matched = np.flatnonzero(partners[positions] == ids)
        partner_factors[positions[matched]] = vectors.take(matched, axis=0)
    features = partner_factors.T.take(partner_idx, axis=1)

    gram = (counts * features[i] * features[j] for i, j in zip(*np.triu_indices(rank)))
    terms = (
        term
        for part in ([counts], gram, (totals * f for f in features))
        for term in part
    )
    sums = np.stack([np.bincount(target_idx, term) for term in terms], axis=1)
    factors = _solve_from_sums(sums, rank, reg_param)

    def build_message(dest: int, complete: np.ndarray, partial: np.ndarray) -> tuple:
        return _encode_message(
            dest,
            block_id,
            targets[complete],
            factors[complete],
            targets[partial],
            sums[partial],
        )

    if is_last:
        inboxes = targets % num_inboxes
        for inbox in np.unique(inboxes):
            yield build_message(
                inbox, ~is_split & (inboxes == inbox), is_split & (inboxes == inbox)
            )
    else:
        routes = arrays["routes"]
        addresses_per_group = 2**width - 1
        boundaries = np.arange(1, math.ceil(num_inboxes / width) * addresses_per_group)
        targets_by_address = np.split(
            routes & 0xFFFFFFFF, np.searchsorted(routes >> 32, boundaries)
        )
        for address, complete in enumerate(targets_by_address):
            # Send partial sums to the last address of each group, which covers all its inboxes.
            partial = np.flatnonzero(
                is_split & ((address + 1) % addresses_per_group == 0)
            )
            if len(complete) or len(partial):
                yield build_message(address, complete, partial)


def read_vectors(inbox: pa.Table, rank: int, reg_param: float, side: str) -> pa.Table:
    """Decode messages from one ``side`` into each target's ``index`` and ``factors``."""
    decoded = _decode_messages(zip(*inbox.to_pydict().values()), rank, reg_param)
    ids, vectors = map(np.concatenate, zip(*decoded))
    factors = as_lists(np.full(len(ids), rank), vectors.ravel())
    return pa.table(
        {"index": ids, "factors": factors, "side": pa.repeat(side, len(ids))}
    )


def _encode_message(
    address: int,
    sender: int,
    ids: np.ndarray,
    vectors: np.ndarray,
    split_ids: np.ndarray,
    sums: np.ndarray,
) -> tuple:
    compressed = _compress_array(np.diff(ids, prepend=np.int32(0))), _compress_array(
        vectors
    )
    return int(address), sender, *compressed, split_ids.tobytes(), sums.tobytes()


def _decode_messages(
    messages: Iterable[tuple], rank: int, reg_param: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(ids, vectors)`` for each message, then for all split targets.

    Partial sums are added in sender order, so results do not depend on arrival order.
    """
    partial_sums = []
    for _, sender, id_deltas, vectors, split_ids, sums in messages:
        ids = _decompress_array(id_deltas, np.int32).cumsum(dtype=np.int32)
        yield ids, _decompress_array(vectors, np.float64).reshape(-1, rank)
        partial_sums.append((sender, split_ids, sums))
    _, split_ids, sums = zip(*sorted(partial_sums))
    split_ids, split_idx = np.unique(
        np.frombuffer(b"".join(split_ids), np.int32), return_inverse=True
    )
    totals = np.zeros((len(split_ids), (rank + 1) * (rank + 2) // 2))
    np.add.at(
        totals, split_idx, np.frombuffer(b"".join(sums)).reshape(-1, totals.shape[1])
    )
    yield split_ids, _solve_from_sums(totals, rank, reg_param)


def _compress_array(values: np.ndarray) -> bytes:
    """Compress a numeric array losslessly with a byte shuffle and zstd.

    High-order bytes tend to be similar, so grouping bytes by position improves compression.
    """
    planes = values.ravel().view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "big") + pa.compress(planes, "zstd", asbytes=True)


def _decompress_array(compressed: bytes, dtype: type) -> np.ndarray:
    planes = pa.decompress(
        compressed[8:], int.from_bytes(compressed[:8], "big"), "zstd"
    )
    planes = np.frombuffer(planes, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.stack(planes, axis=1).ravel().view(dtype)


def _solve_from_sums(sums: np.ndarray, rank: int, reg_param: float) -> np.ndarray:
    return solve_ridge(sums[:, 0], sums[:, 1:-rank], sums[:, -rank:], reg_param)
