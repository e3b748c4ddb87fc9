"""Compute exact corpus-wide word n-gram counts and join them back to each occurrence.

The corpus is materialized once as blocks of hashed words. Each block is exploded into its distinct
n-grams, which are hash-partitioned into shards as one packed array per block and shard. Even the
most frequent n-gram contributes only one entry per block, which avoids skew. Each shard returns
counts in request order, so responses do not need to include keys or positions.

N-grams are identified by 64-bit hashes. With 10**13 distinct n-grams, about one in two million
shares its count with another because of a hash collision.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starblend.llm.arrays import RaggedArray, lengths_to_offsets, find, run_bounds
from starblend.llm.corpus import map_texts, select_texts
from starblend.llm.words import word_hashes
from starblend.sources.scratch import Scratch

# Upper bound on the average number of n-grams per shard. The shard count scales with corpus size.
SHARD_ENTRIES = 500_000

_BLOCK_SCHEMA = (
    "n_words bigint, doc_ids binary, lengths binary, vocabulary binary, words binary"
)
_RESPONSE_SCHEMA = "block_id bigint, shard int, counts binary"


@dataclass(frozen=True)
class CountedNgrams:
    """The n-grams of a block's documents in text order, with their occurrence counts.

    Attributes:
        grams: N-gram hashes, one row per document.
        total: Number of occurrences in the corpus.
        own: Number of occurrences in the same document.
        is_first: Whether this is the n-gram's first occurrence in the document.
    """

    grams: RaggedArray
    total: np.ndarray
    own: np.ndarray
    is_first: np.ndarray

    @classmethod
    def match(cls, grams: RaggedArray, counts: np.ndarray) -> CountedNgrams:
        """Map ``counts``, one per distinct n-gram in ascending hash order, to every occurrence."""
        size = len(grams.values)
        ranks = np.unique(grams.values, return_inverse=True)[1]
        order = np.sort(ranks << 32 | np.arange(size)) & 0xFFFFFFFF
        occurrences = RaggedArray(order, run_bounds(ranks[order], grams.rows()[order]))
        in_doc_counts = np.empty(size, np.int64)
        is_first = np.zeros(size, bool)
        in_doc_counts[order] = occurrences.per_value(occurrences.lengths())
        is_first[order[occurrences.bounds[:-1]]] = True
        return cls(grams, counts[ranks], in_doc_counts, is_first)


@dataclass(frozen=True)
class NgramSpec:
    """N-gram settings. With ``short_whole``, a text under ``n`` words is treated as one n-gram."""

    n: int
    short_whole: bool = False

    def of(self, words: RaggedArray) -> RaggedArray:
        """Return the n-gram hashes for each text."""
        return words.ngrams(self.n, self.short_whole)


class WordBlocks:
    """Documents materialized as a table of blocks, each holding a few megabytes of complete texts.

    Words are split on ASCII whitespace, and A-Z are lowercased.
    """

    def __init__(self, documents: DataFrame, scratch: Scratch):
        blocks = map_texts(select_texts(documents), _encode_block, _BLOCK_SCHEMA)
        blocks_with_ids = blocks.withColumn("block_id", F.monotonically_increasing_id())
        self._scratch = scratch
        self._blocks = scratch.store(blocks_with_ids, "word-blocks")
        self.n_words = self._blocks.agg(F.sum("n_words")).first()[0] or 0
        parallelism = scratch.spark.sparkContext.defaultParallelism
        self.shards = max(parallelism, math.ceil(self.n_words / SHARD_ENTRIES))

    def count_table(self, spec: NgramSpec, min_count: int = 1) -> DataFrame:
        """Return ``shard``, ``gram`` (hash) and ``count`` for n-grams meeting ``min_count``."""

        def aggregate_counts(partial_counts: pa.Table) -> pa.Table:
            keys, totals, _ = _merge_counts(partial_counts)
            is_frequent = totals >= min_count
            shard = pa.repeat(partial_counts["shard"][0], int(is_frequent.sum()))
            grams = keys[is_frequent].view(np.int64)
            return pa.table(
                {"shard": shard, "gram": grams, "count": totals[is_frequent]}
            )

        by_shard = self._explode(spec, self.shards).groupBy("shard")
        return by_shard.applyInArrow(
            aggregate_counts, "shard int, gram bigint, count bigint"
        )

    def join_counts(
        self, spec: NgramSpec, count_table: DataFrame, n_shards: int
    ) -> DataFrame:
        """Join the n-grams to a count table with ``n_shards`` shards. Unmatched n-grams get 0."""

        def lookup_counts(requests: pa.Table, shard_counts: pa.Table) -> pa.Table:
            keys = shard_counts["gram"].to_numpy().view(np.uint64)
            order = np.argsort(keys)
            keys, counts = keys[order], np.append(
                shard_counts["count"].to_numpy()[order], 0
            )
            requested_keys = (
                _unpack(packed).view(np.uint64) for packed in requests["keys"]
            )
            return _build_responses(
                requests,
                [counts[find(keys, block_keys)] for block_keys in requested_keys],
            )

        cogrouped = (
            self._explode(spec, n_shards)
            .groupBy("shard")
            .cogroup(count_table.groupBy("shard"))
        )
        return self._scratch.store(
            cogrouped.applyInArrow(lookup_counts, _RESPONSE_SCHEMA), "joined-counts"
        )

    def own_counts(self, spec: NgramSpec) -> DataFrame:
        """Join the n-grams to their corpus counts in one shuffle, without storing a count table."""

        def aggregate_and_join(requests: pa.Table) -> pa.Table:
            _, totals, key_indices = _merge_counts(requests)
            return _build_responses(
                requests, [totals[key_indices[i]] for i in range(len(key_indices))]
            )

        by_shard = self._explode(spec, self.shards).groupBy("shard")
        return self._scratch.store(
            by_shard.applyInArrow(aggregate_and_join, _RESPONSE_SCHEMA), "counts"
        )

    def map_counted(
        self,
        counts_by_spec: dict[NgramSpec, DataFrame],
        transform: Callable[..., pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Call ``transform`` with each block's document IDs and one ``CountedNgrams`` per spec."""
        specs_by_column = {f"counts_{i}": spec for i, spec in enumerate(counts_by_spec)}
        blocks = self._blocks
        for column, spec in specs_by_column.items():
            ordered_counts = F.sort_array(F.collect_list(F.struct("shard", "counts")))[
                "counts"
            ]
            block_counts = (
                counts_by_spec[spec]
                .groupBy("block_id")
                .agg(ordered_counts.alias(column))
            )
            blocks = blocks.join(block_counts, "block_id", "left")

        def transform_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_blocks(batches):
                words = _decode_words(block)
                counted_ngrams = [
                    CountedNgrams.match(
                        spec.of(words), _unpack_all(block[column].values).values
                    )
                    for column, spec in specs_by_column.items()
                ]
                yield transform(_unpack(block["doc_ids"]), *counted_ngrams)

        return blocks.mapInArrow(transform_blocks, schema)

    def _explode(self, spec: NgramSpec, n_shards: int) -> DataFrame:
        """Return sorted n-gram ``keys`` and their partial ``counts`` for each block and shard."""

        def explode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_blocks(batches):
                keys, counts = np.unique(
                    spec.of(_decode_words(block)).values, return_counts=True
                )
                shard_ids = (
                    (keys >> np.uint64(32)).astype(np.int64) * n_shards >> 32
                ).astype(np.int32)
                bounds = run_bounds(shard_ids)
                shard_slices = [
                    slice(start, end) for start, end in zip(bounds, bounds[1:])
                ]
                yield pa.record_batch(
                    {
                        "block_id": pa.repeat(block["block_id"], len(shard_slices)),
                        "shard": shard_ids[bounds[:-1]],
                        "keys": _pack_all(
                            [keys[shard_slice] for shard_slice in shard_slices]
                        ),
                        "counts": _pack_all(
                            [counts[shard_slice] for shard_slice in shard_slices]
                        ),
                    }
                )

        schema = "block_id bigint, shard int, keys binary, counts binary"
        return self._blocks.drop("doc_ids").mapInArrow(explode_blocks, schema)


def _encode_block(documents: pa.RecordBatch) -> pa.RecordBatch:
    words = word_hashes(documents["text"])
    encoded = pa.array(words.values).dictionary_encode()
    columns = {
        "doc_ids": documents["doc_id"].to_numpy(),
        "lengths": words.lengths(),
        "vocabulary": encoded.dictionary.to_numpy(),
        "words": encoded.indices.to_numpy(),
    }
    packed = {name: _pack_all([values]) for name, values in columns.items()}
    return pa.record_batch({"n_words": [len(words.values)], **packed})


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _decode_words(block: pa.StructScalar) -> RaggedArray:
    vocabulary = _unpack(block["vocabulary"]).view(np.uint64)
    return RaggedArray(
        vocabulary[_unpack(block["words"])],
        lengths_to_offsets(_unpack(block["lengths"])),
    )


def _merge_counts(
    partial_counts: pa.Table,
) -> tuple[np.ndarray, np.ndarray, RaggedArray]:
    """Return a shard's distinct keys, their totals, and each input row's indices into the keys."""
    block_keys = _unpack_all(partial_counts["keys"])
    keys, key_indices = np.unique(
        block_keys.values.view(np.uint64), return_inverse=True
    )
    totals = np.bincount(
        key_indices, _unpack_all(partial_counts["counts"]).values
    ).astype(np.int64)
    return keys, totals, RaggedArray(key_indices, block_keys.bounds)


def _build_responses(requests: pa.Table, counts: Sequence[np.ndarray]) -> pa.Table:
    return requests.select(["block_id", "shard"]).append_column(
        "counts", _pack_all(counts)
    )


def _pack_all(arrays: Sequence[np.ndarray]) -> pa.Array:
    """Compress integer arrays by byte plane, which works well for small or sorted values."""
    compressor = zstandard.ZstdCompressor(level=1)
    packed = []
    for values in arrays:
        stream = compressor.compressobj(size=8 * len(values))
        planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T.copy()
        flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
        chunks = [stream.compress(plane) + stream.flush(flush_mode) for plane in planes]
        packed.append(b"".join([*chunks, stream.flush()]))
    return pa.array(packed, pa.binary())


def _unpack_all(packed: Sequence[pa.BinaryScalar] | None) -> RaggedArray:
    decompressor = zstandard.ZstdDecompressor()
    planes = [
        np.frombuffer(decompressor.decompress(blob.as_buffer()), np.uint8).reshape(
            8, -1
        )
        for blob in packed or ()
    ]
    values = (
        np.hstack([np.empty((8, 0), np.uint8), *planes]).T.copy().view("<i8").ravel()
    )
    return RaggedArray(
        values,
        lengths_to_offsets(np.array([array.shape[1] for array in planes], np.int64)),
    )


def _unpack(packed: pa.BinaryScalar) -> np.ndarray:
    return _unpack_all([packed]).values
