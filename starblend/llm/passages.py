"""Find and remove passages that are near-duplicates of text in an earlier document.

1. Exact shingle counts prune text in which no span overlaps enough with another document, with no
   false negatives. The rest is split into *segments* of bounded length (called ``stretch`` in
   column and table names).
2. Each segment emits the MinHash signatures of its compact windows (see ``compact_windows``) and
   is paired with the first segment containing each signature. The pair count is therefore linear:
   a passage with a million copies produces a million pairs.
3. For each candidate pair, an interval join on the windows finds spans that collide under enough
   hash functions, and their Jaccard similarity is verified.
4. This resolves most duplicates cheaply, but a signature's first occurrence may be in a fragment
   or another variant, masking the true source. All remaining unmatched spans go through an exact
   join against all earlier spans, including matched ones (see ``span_join``).

As a result, a span is reported if and only if it matches a span in an earlier document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starblend.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    list_lengths,
    batch_slices,
    concat_ranges,
    run_bounds,
)
from starblend.llm.compact_windows import (
    MAX_SEGMENT_LENGTH,
    compact_windows,
    find_matching_runs,
    span_starts,
)
from starblend.llm.corpus import map_texts, stored_steps, select_texts
from starblend.llm.ngram_counts import CountedNgrams, NgramSpec, WordBlocks
from starblend.llm.span_join import join_spans, slice_shingles
from starblend.llm.words import Words, text_bytes
from starblend.settings import require_count
from starblend.sources.scratch import Scratch, materialize

_SPANS_PER_SEGMENT = 1024
_SHINGLES_PER_BATCH = 100_000
_SEGMENT_KEY = ("doc_id", "start")
_SEGMENT_SCHEMA = "doc_id bigint, start bigint, shingles binary, counts binary"
_SOURCE_KEY = ("source_doc_id", "source_start")
_PASSAGE_FIELDS = (
    "start bigint, end bigint, source_doc_id bigint, source_start bigint, source_end bigint, "
    "similarity double"
)


@dataclass(frozen=True)
class PassageSettings:
    """Near-duplicate thresholds and settings for the MinHash search that precedes the exact join.

    Attributes:
        min_words: Span length in words. A passage is a run of overlapping matched spans.
        shingle_words: Words per shingle.
        min_percent: Minimum Jaccard similarity of two spans' shingle sets for a match, in percent.
        n_hashes: Number of MinHash functions.
        min_hashes: Minimum number of hash functions on which two spans must collide to be verified.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_percent: int = 80
    n_hashes: int = 12
    min_hashes: int = 6

    def __post_init__(self) -> None:
        require_count(
            "min_words", self.min_words, high=MAX_SEGMENT_LENGTH - _SPANS_PER_SEGMENT
        )
        require_count("shingle_words", self.shingle_words, high=self.min_words)
        require_count("min_percent", self.min_percent, high=100)
        require_count("n_hashes", self.n_hashes)
        require_count("min_hashes", self.min_hashes, high=self.n_hashes)

    @property
    def span(self) -> int:
        """The number of shingles in a span."""
        return self.min_words - self.shingle_words + 1


def find_duplicate_passages(
    documents: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Find passages that match a passage in a document with a smaller ID.

    Words are split on ASCII whitespace, and A-Z are lowercased. Rows with a null ID, null text or
    text shorter than a span never match. Rows with the same ID are treated as one document, and
    matches within a document are ignored. Empty input returns no rows.

    Returns:
        ``doc_id``, the zero-based word offsets ``start`` and ``end`` (exclusive), the same three
        columns for the source, and the minimum span ``similarity``. Passages from different
        sources may overlap.
    """
    with stored_steps(documents.sparkSession) as scratch:
        segments = _assign_segment_ids(
            _find_candidate_segments(documents, settings, scratch), scratch
        )
        scratch.release(keep=1)
        minhash_matches = _search(
            segments.select(*_SEGMENT_KEY, "shingles"), settings, scratch
        )
        unmatched = _assign_segment_ids(
            _trim_to_unmatched_spans(segments, minhash_matches, settings), scratch
        )
        fallback_matches = join_spans(
            unmatched, segments, settings.span, settings.min_percent, scratch
        ).select(
            *("doc_id", "source_doc_id", "similarity"),
            F.col("first").alias("start"),
            (F.col("last") + settings.min_words).alias("end"),
            F.col("first_source").alias("source_start"),
            (F.col("last_source") + settings.min_words).alias("source_end"),
        )
        return materialize(
            minhash_matches.drop("stretch").unionByName(fallback_matches),
            "repeated-passages",
        )


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the given passages and their trailing whitespace from each text.

    Returns:
        For each row with a non-null ``doc_id``: ``n_words``, ``n_removed_words``, ``passages`` in
        text order and ``kept_text``, which is empty for null text.
    """
    passage_struct = F.struct(*(name for name in passages.columns if name != "doc_id"))
    passages_by_doc = passages.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(passage_struct)).alias("passages")
    )
    rows = select_texts(documents).join(passages_by_doc, "doc_id", "left")
    schema = (
        "doc_id bigint, n_words bigint, n_removed_words bigint, "
        f"passages array<struct<{_PASSAGE_FIELDS}>>, kept_text string"
    )
    return map_texts(
        rows.withColumn("passages", F.coalesce("passages", F.array())),
        _remove_passages_from_batch,
        schema,
    )


def _remove_passages_from_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
    data = text_bytes(rows["text"])
    word_starts = Words.split(data).starts
    passages = rows["passages"].flatten()
    row_indices = np.repeat(np.arange(len(rows)), list_lengths(rows["passages"]))
    word_counts = word_starts.lengths()
    start, end = (
        word_starts.bounds[row_indices]
        + np.minimum(passages.field(name).to_numpy(), word_counts[row_indices])
        for name in ("start", "end")
    )
    is_removed = np.zeros(len(word_starts.values), bool)
    is_removed[concat_ranges(start, end - start)] = True
    next_starts = np.append(word_starts.values[1:], len(data.values))[: len(is_removed)]
    byte_lengths = (
        np.minimum(next_starts, word_starts.per_value(data.bounds[1:]))
        - word_starts.values
    )
    keep_mask = np.ones(len(data.values), bool)
    keep_mask[
        concat_ranges(word_starts.values[is_removed], byte_lengths[is_removed])
    ] = False
    offsets = (
        data.bounds - lengths_to_offsets(word_starts.sum(byte_lengths * is_removed))
    ).astype(np.int32)
    buffers = pa.py_buffer(offsets), pa.py_buffer(data.values[keep_mask])
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "n_words": word_counts,
            "n_removed_words": word_starts.sum(is_removed).astype(np.int64),
            "passages": rows["passages"],
            "kept_text": pa.StringArray.from_buffers(len(rows), *buffers),
        }
    )


def _find_candidate_segments(
    documents: DataFrame, settings: PassageSettings, scratch: Scratch
) -> DataFrame:
    """Return segments whose spans share enough shingles with other documents to possibly match."""
    span_length = settings.span

    def extract_segments(doc_ids: np.ndarray, ngrams: CountedNgrams) -> pa.RecordBatch:
        shingles = ngrams.grams
        starts = span_starts(shingles, span_length).values
        cumulative_unshared = lengths_to_offsets(
            ngrams.is_first & (ngrams.total == ngrams.own)
        )
        n_unshared = (
            cumulative_unshared[starts + span_length] - cumulative_unshared[starts]
        )
        starts = starts[
            100 * (span_length - n_unshared) >= settings.min_percent * span_length
        ]
        return _build_segments(
            doc_ids, np.zeros_like(doc_ids), shingles, ngrams.total, starts, span_length
        )

    blocks = WordBlocks(documents, scratch)
    spec = NgramSpec(settings.shingle_words)
    return blocks.map_counted(
        {spec: blocks.own_counts(spec)}, extract_segments, _SEGMENT_SCHEMA
    )


def _assign_segment_ids(segments: DataFrame, scratch: Scratch) -> DataFrame:
    """Store segments with a surrogate ``stretch_id``, as (doc_id, start) may not be unique."""
    segments_with_ids = segments.withColumn(
        "stretch_id", F.monotonically_increasing_id()
    )
    return scratch.store(segments_with_ids, "stretches")


def _trim_to_unmatched_spans(
    segments: DataFrame, matches: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Trim segments to the spans that have not been matched yet."""

    def trim_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _split_batches(batches, "shingles"):
            shingles, passages = (
                RaggedArray.of_packed(rows["shingles"]),
                rows["passages"].flatten(),
            )
            doc_ids, offsets = (rows[name].to_numpy() for name in _SEGMENT_KEY)
            row_indices = np.repeat(
                np.arange(len(rows)), list_lengths(rows["passages"])
            )
            match_starts, match_ends = (
                np.minimum(
                    positions.to_numpy() - offsets[row_indices],
                    shingles.lengths()[row_indices],
                )
                for positions in passages.flatten()
            )
            is_matched = np.zeros(len(shingles.values), bool)
            is_matched[
                concat_ranges(
                    shingles.bounds[row_indices] + match_starts,
                    match_ends - match_starts,
                )
            ] = True
            starts = span_starts(shingles, settings.span).values
            starts = starts[~is_matched[starts]]
            counts = RaggedArray.of_packed(rows["counts"], np.int32).values
            yield _build_segments(
                doc_ids, offsets, shingles, counts, starts, settings.span
            )

    spans = F.struct(
        "start", (F.col("end") - settings.min_words + 1).alias("end")
    ).alias("spans")
    matches_by_segment = (
        matches.select("doc_id", F.col("stretch").alias("start"), spans)
        .groupBy(*_SEGMENT_KEY)
        .agg(F.collect_list("spans").alias("passages"))
    )
    return segments.join(matches_by_segment, list(_SEGMENT_KEY), "left").mapInArrow(
        trim_segments, _SEGMENT_SCHEMA
    )


def _build_segments(
    doc_ids: np.ndarray,
    offsets: np.ndarray,
    shingles: RaggedArray,
    counts: np.ndarray,
    starts: np.ndarray,
    span_length: int,
) -> pa.RecordBatch:
    """Build segments covering the spans at ``starts``. ``offsets`` holds each row's word offset."""
    row_indices = np.searchsorted(shingles.bounds, starts, "right") - 1
    runs = RaggedArray(starts, run_bounds(row_indices, starts - np.arange(len(starts))))
    splits = run_bounds(runs.rows(), runs.positions() // _SPANS_PER_SEGMENT)
    row_indices = row_indices[splits[:-1]]
    segment_starts = starts[splits[:-1]]
    lengths = np.diff(splits) + span_length - 1
    indices = concat_ranges(segment_starts, lengths)
    bounds = lengths_to_offsets(lengths)
    # Clipping is safe: counts only order the shingles, and any consistent order finds all matches.
    counts = np.minimum(counts[indices], np.iinfo(np.int32).max).astype(np.int32)
    packed = (
        RaggedArray(values, bounds).packed()
        for values in (shingles.values[indices], counts)
    )
    columns = [
        doc_ids[row_indices],
        offsets[row_indices] + segment_starts - shingles.bounds[row_indices],
        *packed,
    ]
    return pa.record_batch(columns, [*_SEGMENT_KEY, "shingles", "counts"])


def _split_batches(
    batches: Iterator[pa.RecordBatch], *columns: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_sizes = sum(
            RaggedArray.of_packed(batch[column]).lengths() for column in columns
        )
        yield from (
            batch[row_slice]
            for row_slice in batch_slices(row_sizes, _SHINGLES_PER_BATCH)
        )


def _search(
    segments: DataFrame, settings: PassageSettings, scratch: Scratch
) -> DataFrame:
    """Find passages that match the first segment containing one of their MinHash signatures.

    The ``stretch`` column holds the start offset of each passage's own segment.
    """
    with Scratch(scratch.spark) as index_scratch:
        pairs = scratch.store(
            _pairs(segments, settings, index_scratch), "stretch-pairs"
        )
    candidates = pairs.where("source_doc_id < doc_id").withColumn(
        "stretch", F.col("start")
    )
    for prefix in ("source_", ""):
        candidates = _with_shingles(candidates, segments, prefix, settings.span)
    return scratch.store(
        _verify_candidate_pairs(candidates, settings).distinct(), "verified-passages"
    )


def _pairs(
    segments: DataFrame, settings: PassageSettings, scratch: Scratch
) -> DataFrame:
    """Pair each segment with the first segment containing each of its signatures.

    Each pair includes the minimum and maximum collision positions on both sides.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _split_batches(batches, "shingles"):
            shingles = RaggedArray.of_packed(rows["shingles"])
            windows_by_hash = compact_windows(
                shingles, settings.span, settings.n_hashes
            )
            centres = np.concatenate([windows.centres for windows in windows_by_hash])
            signatures = np.concatenate(
                [windows.signatures for windows in windows_by_hash]
            )
            order = np.argsort(centres)
            bounds = np.searchsorted(centres[order], shingles.bounds)
            arrays = (signatures[order], shingles.positions()[centres[order]])
            columns = [
                *rows.select(_SEGMENT_KEY),
                *(RaggedArray(values, bounds).to_arrow() for values in arrays),
            ]
            yield pa.record_batch(columns, [*_SEGMENT_KEY, "signature", "place"])

    schema = "doc_id bigint, start bigint, signature array<bigint>, place array<bigint>"
    postings = scratch.store(
        segments.mapInArrow(compute_signatures, schema), "signatures"
    )
    postings = postings.select(
        *_SEGMENT_KEY, F.inline(F.arrays_zip("signature", "place"))
    )
    signature_stats = postings.groupBy("signature").agg(
        F.min(F.struct(*_SEGMENT_KEY, "place")).alias("first"),
        F.max("doc_id").alias("last_doc"),
    )
    first_postings = signature_stats.where("first.doc_id < last_doc").select(
        "signature", "first.*"
    )
    first_postings = scratch.store(
        first_postings.toDF("signature", *_SOURCE_KEY, "source_place"), "first-holders"
    )
    position_bounds = (
        agg_func(f"{prefix}place").alias(prefix + name)
        for prefix in ("", "source_")
        for name, agg_func in (("low", F.min), ("high", F.max))
    )
    is_later = F.array(*_SOURCE_KEY, "source_place") < F.array(*_SEGMENT_KEY, "place")
    collisions = postings.join(first_postings, "signature").where(is_later)
    return collisions.groupBy(*_SEGMENT_KEY, *_SOURCE_KEY).agg(*position_bounds)


def _with_shingles(
    pairs: DataFrame, segments: DataFrame, prefix: str, span_length: int
) -> DataFrame:
    """Join one side's shingles, slice them around the collisions and update its start offset.

    The slice includes every span with a collision. Its margin grows with the collision range to
    capture the edges of a long duplicate whose MinHash signatures first occur elsewhere.
    """
    doc_id_col, start_col, shingles_col = (prefix + name for name in segments.columns)
    margin = span_length + F.col("high") - F.col("low")
    first = F.greatest(F.col(f"{prefix}low") - margin, F.lit(0))
    last = F.col(f"{prefix}high") + margin
    shingle_slice = slice_shingles(shingles_col, first, last + 1)
    joined = pairs.join(
        segments.toDF(doc_id_col, start_col, shingles_col), [doc_id_col, start_col]
    )
    return joined.withColumns(
        {start_col: F.col(start_col) + first, shingles_col: shingle_slice}
    )


def _verify_candidate_pairs(pairs: DataFrame, settings: PassageSettings) -> DataFrame:
    match_params = (
        settings.span,
        settings.n_hashes,
        settings.min_hashes,
        settings.min_percent,
    )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _split_batches(batches, "shingles", "source_shingles"):
            shingle_arrays = (
                RaggedArray.of_packed(rows[name])
                for name in ("shingles", "source_shingles")
            )
            runs = find_matching_runs(*shingle_arrays, *match_params)
            doc_id, start, source_id, source_start = (
                rows[name].to_numpy()[runs["row"]]
                for name in (*_SEGMENT_KEY, *_SOURCE_KEY)
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_id,
                    "stretch": rows["stretch"].take(runs["row"]),
                    "start": start + runs["first"],
                    "end": start + runs["last"] + settings.min_words,
                    "source_doc_id": source_id,
                    "source_start": source_start + runs["first_source"],
                    "source_end": source_start
                    + runs["last_source"]
                    + settings.min_words,
                    "similarity": runs["similarity"],
                }
            )

    return pairs.mapInArrow(
        verify_pairs, f"doc_id bigint, stretch bigint, {_PASSAGE_FIELDS}"
    )
