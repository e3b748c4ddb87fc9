"""Exact similarity join that finds spans matching any span of an earlier document.

Shingles are ordered by corpus frequency. The rarest shingle shared by two similar spans is among
the few rarest of each, their *prefix*; see Xiao et al., "PPJoin" (WWW 2008). A *fragment* is the
text covered by neighbouring spans that share one prefix shingle, the fragment's signature.

Query fragments are compared with all earlier source fragments that have the same signature.
Identical source fragments are deduplicated, keeping the earliest. Long posting lists are tiled
across tasks, and within a tile the search for a span stops at its first match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starblend.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    find,
    argsort_hashes,
    batch_slices,
    concat_ranges,
    run_bounds,
)
from starblend.llm.compact_windows import overlaps, encode_shingles, span_starts
from starblend.sources.scratch import Scratch

# Average number of fragments per side of a tile, and in a task's memory at once.
TILE_PIECES = 2048
_FRAGMENTS_PER_BUCKET = 10_000
_SHINGLES_PER_BATCH = 100_000
_CELLS_PER_BATCH = 1_000_000
_POSTING_SCHEMA = (
    "stretch_id bigint, doc_id bigint, signature bigint, place int, first int, end int, "
    "size int, reach int"
)
_RUN_SCHEMA = (
    "doc_id bigint, first bigint, last bigint, source_doc_id bigint, source_stretch bigint, "
    "first_source bigint, last_source bigint, similarity double"
)


def join_spans(
    query_df: DataFrame,
    source_df: DataFrame,
    span: int,
    min_percent: int,
    scratch: Scratch,
) -> DataFrame:
    """Find runs of ``query_df`` spans that match a ``source_df`` span with a smaller ``doc_id``.

    Both inputs are materialized text segments with a unique ``stretch_id``, ``doc_id``, ``start``,
    ``shingles`` (packed 64-bit values) and their corpus ``counts`` (packed 32-bit values).

    Returns:
        One row per run: ``doc_id``, the start offsets of its ``first`` and ``last`` spans,
        ``source_doc_id``, ``first_source``, ``last_source`` and its minimum Jaccard ``similarity``.
    """
    sources = scratch.store(
        _build_postings(source_df, span, min_percent), "held-prefixes"
    )
    queries = _filter_postings_by_size(
        _build_postings(query_df, span, min_percent), sources, scratch
    )
    queries = scratch.store(
        _extract_fragments(queries.where("doc_id > first_doc"), query_df),
        "asking-pieces",
    )
    sources = _extract_fragments(
        _filter_postings_by_size(sources, queries, scratch).where("doc_id < last_doc"),
        source_df,
    )
    sources = sources.groupBy("signature", "shingles", "place", "size", "reach").agg(
        F.min(F.struct("doc_id", "start", "stretch")).alias("earliest")
    )
    sources = sources.select("*", "earliest.*", F.lit(True).alias("holds")).drop(
        "earliest"
    )
    fragments = queries.withColumn("holds", F.lit(False))
    tiled = _replicate_to_tiles(
        fragments.unionByName(scratch.store(sources, "held-pieces")), scratch
    )

    def match_bucket(rows: pa.Table) -> pa.Table:
        return _TileBatch(rows, span, min_percent).runs()

    parallelism = scratch.spark.sparkContext.defaultParallelism
    n_buckets = max(parallelism, math.ceil(tiled.count() / _FRAGMENTS_PER_BUCKET))
    grouped = tiled.withColumn("bucket", F.pmod("tile", F.lit(n_buckets))).groupBy(
        "bucket"
    )
    return _merge_adjacent_runs(grouped.applyInArrow(match_bucket, _RUN_SCHEMA))


def slice_shingles(packed_col: str, start: Column, end: Column) -> Column:
    """Slice packed shingles to positions ``[start, end)``, truncating at the end of the data."""
    return F.substring(
        packed_col, (8 * start + 1).cast("int"), (8 * (end - start)).cast("int")
    )


def _build_postings(segments: DataFrame, span: int, min_percent: int) -> DataFrame:
    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = RaggedArray.of_packed(batch["shingles"]).lengths()
            for chunk in batch_slices(lengths * span, _CELLS_PER_BATCH):
                yield _prefixes(batch[chunk], span, min_percent)

    return segments.mapInArrow(generate_postings, _POSTING_SCHEMA)


def _prefixes(segments: pa.RecordBatch, span: int, min_percent: int) -> pa.RecordBatch:
    """Build a posting for each prefix position (``place``), whose spans cover ``[first, end)``.

    ``size`` is the minimum distinct shingle count among those spans. ``reach`` is the maximum
    distinct shingle count of a matching span, assuming this is the rarest shingle the two share.
    """
    shingles = RaggedArray.of_packed(segments["shingles"])
    values = shingles.values
    starts = span_starts(shingles, span).values
    counts = RaggedArray.of_packed(segments["counts"], np.int32).values
    order = argsort_hashes(values, counts)
    dtype = np.int16 if len(order) < 2**15 else np.int32
    ranks, previous = np.full((2, len(order)), -1, dtype)
    ranks[order] = np.arange(len(order))
    previous[order[1:]] = np.where(
        values[order[1:]] == values[order[:-1]], order[:-1], -1
    )

    is_duplicate = (
        sliding_window_view(previous, span)[starts] >= starts.astype(dtype)[:, None]
    )
    ranked = sliding_window_view(ranks, span)[starts]
    ranked[is_duplicate] = np.iinfo(dtype).max
    ranked.sort(axis=1)
    sizes = span - np.count_nonzero(is_duplicate, axis=1)
    lengths = sizes * (100 - min_percent) // 100 + 1
    n_rarer = concat_ranges(0, lengths)
    positions = order.take(
        ranked.take(np.arange(0, ranked.size, span).repeat(lengths) + n_rarer)
    )
    starts = starts.repeat(lengths)
    sizes = sizes.repeat(lengths)
    max_match_sizes = (sizes - n_rarer) * (100 + min_percent) // min_percent - sizes
    posting_positions = np.flatnonzero(np.bincount(positions))
    # A shingle that occurs only once counts towards the prefix length but can never match.
    posting_positions = posting_positions[counts[posting_positions] > 1]
    rows = shingles.rows()[posting_positions]

    def reduce_by_position(ufunc: np.ufunc, per_entry: np.ndarray) -> np.ndarray:
        per_position = np.empty(len(values), np.int64)
        per_position[positions] = per_entry
        ufunc.at(per_position, positions, per_entry)
        return per_position[posting_positions]

    int_columns = {
        "place": posting_positions - shingles.bounds[rows],
        "first": reduce_by_position(np.minimum, starts) - shingles.bounds[rows],
        "end": reduce_by_position(np.maximum, starts) + span - shingles.bounds[rows],
        "size": reduce_by_position(np.minimum, sizes),
        "reach": reduce_by_position(np.maximum, max_match_sizes),
    }
    return pa.record_batch(
        {
            **{name: segments[name].take(rows) for name in ("stretch_id", "doc_id")},
            "signature": values[posting_positions].view(np.int64),
            **{name: column.astype(np.int32) for name, column in int_columns.items()},
        }
    )


def _filter_postings_by_size(
    postings: DataFrame, other_side: DataFrame, scratch: Scratch
) -> DataFrame:
    """Filter postings by the other side's per-signature size bounds and add its doc_id range."""
    bounds = other_side.groupBy("signature").agg(
        F.min("doc_id").alias("first_doc"),
        F.max("doc_id").alias("last_doc"),
        F.min("size").alias("their_size"),
        F.max("reach").alias("their_reach"),
    )
    joined = postings.join(scratch.store(bounds, "partner-limits"), "signature")
    return joined.where("their_size <= reach AND size <= their_reach")


def _extract_fragments(postings: DataFrame, segments: DataFrame) -> DataFrame:
    """Extract each posting's ``shingles``, their ``start`` and the segment start (``stretch``)."""
    segment_shingles = segments.select(
        "stretch_id", F.col("start").alias("stretch"), "shingles"
    )
    return postings.join(segment_shingles, "stretch_id").select(
        *("signature", "doc_id", "stretch", "size", "reach"),
        (F.col("stretch") + F.col("first")).alias("start"),
        (F.col("place") - F.col("first")).alias("place"),
        slice_shingles("shingles", F.col("first"), F.col("end")).alias("shingles"),
    )


def _replicate_to_tiles(fragments: DataFrame, scratch: Scratch) -> DataFrame:
    """Replicate fragments so that each query/source pair of a signature shares one ``tile``."""
    is_source = F.col("holds")
    sides = {"asking": ~is_source, "holding": is_source}
    salt_counts = (
        F.ceil(F.count_if(cond) / TILE_PIECES).alias(side)
        for side, cond in sides.items()
    )
    skewed_keys = (
        fragments.groupBy("signature").agg(*salt_counts).where("asking * holding > 1")
    )
    tiled = fragments.join(
        scratch.store(skewed_keys, "crowded-signatures"), "signature", "left"
    )
    for side, cond in sides.items():
        n_salts = F.coalesce(side, F.lit(1))
        hashed_salt = F.array(F.pmod(F.xxhash64("doc_id", "start"), n_salts))
        salts = F.when(cond, hashed_salt).otherwise(F.sequence(F.lit(0), n_salts - 1))
        tiled = tiled.withColumn(side, F.explode(salts))
    return tiled.withColumn("tile", F.xxhash64("signature", *sides)).drop(
        "signature", *sides
    )


class _TileBatch:
    """Search state for a batch of complete tiles: their fragments and each query span's match."""

    def __init__(self, fragments: pa.Table, span: int, min_percent: int):
        sort_keys = ("tile", "doc_id", "holds", "start", "place")
        fragments = fragments.sort_by([(name, "ascending") for name in sort_keys])
        self.span, self.min_percent = span, min_percent
        self.texts = RaggedArray.of_packed(fragments["shingles"].combine_chunks())
        self.of = {
            name: fragments[name].to_numpy()
            for name in (*sort_keys, "stretch", "size", "reach")
        }
        self.rows, self.lengths = self.texts.rows(), self.texts.lengths()
        self.codes = encode_shingles(self.texts.values)
        self.held = np.sort((self.rows << 32 | self.codes)[self.of["holds"][self.rows]])
        self.source, self.similarity = np.full(len(self.rows), -1), np.zeros(
            len(self.rows)
        )

    def runs(self) -> pa.Table:
        """Search for matches and return runs of consecutive spans with the same source fragment."""
        self._search()
        starts = np.flatnonzero(self.source >= 0)
        source_starts = self.source[starts]
        queries = self.rows[starts]
        sources = self.rows[source_starts]
        runs = RaggedArray(
            starts, run_bounds(queries, sources, starts - np.arange(len(starts)))
        )
        queries = queries[runs.bounds[:-1]]
        sources = sources[runs.bounds[:-1]]
        offsets = self.of["start"] - self.texts.bounds[:-1]
        return pa.table(
            {
                "doc_id": self.of["doc_id"][queries],
                "first": runs.reduce(np.minimum, starts) + offsets[queries],
                "last": runs.reduce(np.maximum, starts) + offsets[queries],
                "source_doc_id": self.of["doc_id"][sources],
                "source_stretch": self.of["stretch"][sources],
                "first_source": runs.reduce(np.minimum, source_starts)
                + offsets[sources],
                "last_source": runs.reduce(np.maximum, source_starts)
                + offsets[sources],
                "similarity": runs.reduce(np.minimum, self.similarity[starts]),
            }
        )

    def _search(self) -> None:
        """Scan each query's earlier sources in doubling batches, until all its spans match."""
        is_source = self.of["holds"]
        queries = np.flatnonzero(~is_source)
        sources = np.flatnonzero(is_source)
        source_offsets = lengths_to_offsets(is_source)
        cursor = source_offsets[
            np.searchsorted(self.of["tile"], self.of["tile"][queries])
        ]
        step = 1
        while len(queries):
            n_candidates = np.minimum(source_offsets[queries] - cursor, step)
            for chunk in batch_slices(
                n_candidates * self.lengths[queries], _SHINGLES_PER_BATCH
            ):
                candidates = sources[concat_ranges(cursor[chunk], n_candidates[chunk])]
                self._compare(
                    np.repeat(queries[chunk], n_candidates[chunk]), candidates
                )
            spans = self._spans(queries)
            cursor = cursor + n_candidates
            is_active = (cursor < source_offsets[queries]) & (
                spans.sum(self.source[spans.values] < 0) > 0
            )
            queries = queries[is_active]
            cursor = cursor[is_active]
            step = 2 * step

    def _spans(self, fragments: np.ndarray) -> RaggedArray:
        n_spans = self.lengths[fragments] - self.span + 1
        return RaggedArray(
            concat_ranges(self.texts.bounds[fragments], n_spans),
            lengths_to_offsets(n_spans),
        )

    def _compare(self, queries: np.ndarray, sources: np.ndarray) -> None:
        """Compare each query fragment's unmatched spans with the spans of its paired source."""
        size = self.of["size"]
        max_match_size = self.of["reach"]
        bounds = self.texts.bounds
        size_ok = (size[queries] <= max_match_size[sources]) & (
            size[sources] <= max_match_size[queries]
        )
        queries = queries[size_ok]
        sources = sources[size_ok]
        positions = RaggedArray(
            concat_ranges(bounds[queries], self.lengths[queries]),
            lengths_to_offsets(self.lengths[queries]),
        )
        lookup_keys = positions.per_value(sources) << 32 | self.codes[positions.values]
        cum_shared = lengths_to_offsets(find(self.held, lookup_keys) >= 0)
        spans = span_starts(positions, self.span)
        # Overlap with the whole source fragment is an upper bound on overlap with any of its spans.
        max_overlap = cum_shared[spans.values + self.span] - cum_shared[spans.values]
        threshold = self.min_percent * spans.per_value(size[queries] + size[sources])
        starts = positions.values[spans.values]
        is_candidate = ((100 + self.min_percent) * max_overlap >= threshold) & (
            self.source[starts] < 0
        )
        starts = starts[is_candidate]
        sources = spans.per_value(sources)[is_candidate]

        # Most matches have the signature at the same offset, so verify the aligned span first.
        queries = self.rows[starts]
        signature_pos = self.of["place"]
        aligned = (
            starts
            - bounds[queries]
            - signature_pos[queries]
            + bounds[sources]
            + signature_pos[sources]
        )
        self._verify(
            starts, np.clip(aligned, bounds[sources], bounds[sources + 1] - self.span)
        )
        is_unmatched = self.source[starts] < 0
        starts = starts[is_unmatched]
        sources = sources[is_unmatched]
        for chunk in batch_slices(self.lengths[sources], _SHINGLES_PER_BATCH):
            source_spans = self._spans(sources[chunk])
            self._verify(source_spans.per_value(starts[chunk]), source_spans.values)

    def _verify(self, starts: np.ndarray, source_starts: np.ndarray) -> None:
        intersection, union = overlaps(self.codes, starts, source_starts, self.span)
        matches = np.flatnonzero(100 * intersection >= self.min_percent * union)
        first_matches = matches[np.unique(starts[matches], return_index=True)[1]]
        self.source[starts[first_matches]] = source_starts[first_matches]
        self.similarity[starts[first_matches]] = (
            intersection[first_matches] / union[first_matches]
        )


def _merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent runs per source, as a passage can match several signatures."""
    keys = ("doc_id", "source_doc_id", "source_stretch")
    window = Window.partitionBy(*keys).orderBy("first", "last")
    prev_max_last = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = runs.withColumn("gap", F.col("first") > prev_max_last + 1)
    numbered = gaps.withColumn("run", F.count_if("gap").over(window))
    min_aggs = (
        F.min(name).alias(name) for name in ("first", "first_source", "similarity")
    )
    max_aggs = (F.max(name).alias(name) for name in ("last", "last_source"))
    return (
        numbered.groupBy(*keys, "run")
        .agg(*min_aggs, *max_aggs)
        .drop("source_stretch", "run")
    )
