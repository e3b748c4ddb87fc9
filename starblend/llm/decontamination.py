"""Benchmark contamination detection using greedy string tiling, which also finds reordered text.

A *seed* is a word n-gram of the minimum match length. Documents and benchmark items are joined on
their seeds. Pairs whose shared seeds could reach the coverage threshold are tiled as in Wise,
"String similarity via greedy string tiling and running Karp-Rabin matching" (1993): the longest
matches are marked first, no word is used twice, and the order of the tiles does not matter.

Full texts are never shuffled. Each task uses a fixed-size Bloom filter of the benchmark's seeds to
keep only the document excerpts that may match. False positives only cost time, and there are no
false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starblend.llm.arrays import RaggedArray, lengths_to_offsets, mix64
from starblend.llm.corpus import map_texts, stored_steps, select_texts
from starblend.llm.tiling import greedy_tiles
from starblend.llm.words import WHITESPACE_AND_PUNCTUATION, word_hashes
from starblend.settings import require_count
from starblend.sources.scratch import Scratch, materialize

# The Bloom filter has 2**20 64-bit words (8 MB). Each seed sets three bits in one word.
_FILTER_WORD_BITS = 20
_FILTER_SHIFTS = (0, 6, 12)
# A seed in more items than this is a common phrase, which would cause a large join fan-out.
_COMMON_PHRASE_ITEM_THRESHOLD = 4

_TILE = pa.struct(
    {"item_start": pa.int32(), "doc_start": pa.int32(), "n_words": pa.int32()}
)


@dataclass(frozen=True)
class TilingSettings:
    """Minimum tile length in words (``min_match``) and minimum item coverage (``min_percent``)."""

    min_match: int = 5
    min_percent: int = 50

    def __post_init__(self) -> None:
        require_count("min_match", self.min_match)
        require_count("min_percent", self.min_percent, high=100)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: TilingSettings = TilingSettings(),
) -> DataFrame:
    """Find document and benchmark item (``item_id``, ``text``) pairs that meet minimum coverage.

    Text is split into words on ASCII whitespace and punctuation, and A-Z is lowercased. Null texts,
    texts shorter than one seed and rows with a null id never match. Duplicate rows count once;
    rows with the same id but different text are matched independently. If either input is empty,
    the result is empty.

    Returns:
        ``doc_id``, ``item_id``, ``coverage`` (from 0 to 1) and ``tiles``, each with ``item_start``,
        ``doc_start`` and ``n_words``. Ties in match length are broken by earliest position.
    """
    with stored_steps(documents.sparkSession) as scratch:
        items = scratch.store(
            _prepare_benchmark_items(benchmark, settings.min_match).distinct(), "items"
        )
        seeds = scratch.store(
            _select_join_seeds(items, settings, scratch), "item-seeds"
        )
        excerpts = _extract_excerpts(
            documents, _build_bloom_filter(items), settings.min_match, scratch
        )

        seed_hits = excerpts.select("excerpt", F.explode("seeds").alias("seed")).join(
            seeds, "seed"
        )
        pairs = seed_hits.groupBy("excerpt", "item", "n_words", "stock_words").agg(
            _covered_word_count(F.collect_list("start"), settings.min_match).alias(
                "seeded_words"
            )
        )
        is_candidate = _meets_min_coverage(
            F.col("seeded_words") + F.col("stock_words"), settings
        )
        candidates = (
            pairs.where(is_candidate)
            .select("excerpt", "item")
            .join(excerpts.drop("seeds"), "excerpt")
            .join(
                items.select("item", "item_id", F.col("words").alias("item_words")),
                "item",
            )
        )
        tiled = _tile_candidates(candidates, settings.min_match)
        n_covered = F.aggregate("tiles.n_words", F.lit(0), lambda acc, x: acc + x)
        coverage = (n_covered / F.col("n_words")).alias("coverage")
        matches = tiled.where(_meets_min_coverage(n_covered, settings))
        return materialize(
            matches.select("doc_id", "item_id", coverage, "tiles").distinct(), "leaks"
        )


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: TilingSettings = TilingSettings(),
) -> DataFrame:
    """Return a ``contaminated`` flag and matched item count for each row with a ``doc_id``.

    ``coverage`` and ``item_id`` describe the item with the highest coverage, with ties broken by
    smallest id. They are 0 and null for uncontaminated documents.
    """
    per_doc = find_contamination(documents, benchmark, settings).groupBy("doc_id")
    per_doc = per_doc.agg(
        F.count("*").alias("n_items"),
        F.max("coverage").alias("coverage"),
        F.min(F.struct(-F.col("coverage"), "item_id"))["item_id"].alias("item_id"),
    )
    flagged = documents.select("doc_id").dropna().join(per_doc, "doc_id", "left")
    flagged = flagged.fillna(0, ["n_items", "coverage"])
    contaminated = (F.col("n_items") > 0).alias("contaminated")
    return flagged.select("doc_id", contaminated, "n_items", "coverage", "item_id")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: TilingSettings = TilingSettings(),
) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or found by ``find_contamination``. Keeps all columns."""
    matches = find_contamination(documents, benchmark, settings)
    valid_docs = documents.where(F.isnotnull("doc_id"))
    return valid_docs.join(
        matches, valid_docs["doc_id"] == matches["doc_id"], "left_anti"
    )


def _hash_seeds(words: RaggedArray, min_match: int) -> RaggedArray:
    ngrams = words.ngrams(min_match)
    return RaggedArray(mix64(ngrams.values), ngrams.bounds)


def _covered_word_count(starts: Column, min_match: int) -> Column:
    """Count the distinct word positions covered by the seeds beginning at ``starts``."""
    spans = F.transform(starts, lambda start: F.sequence(start, start + min_match - 1))
    return F.size(F.array_distinct(F.flatten(spans)))


def _meets_min_coverage(n_covered: Column, settings: TilingSettings) -> Column:
    return n_covered * 100.0 >= F.col("n_words") * float(settings.min_percent)


def _prepare_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = word_hashes(batch["text"], WHITESPACE_AND_PUNCTUATION)
        columns = [
            batch["item_id"],
            words.to_arrow(),
            _hash_seeds(words, min_match).to_arrow(),
        ]
        return pa.record_batch(columns, ["item_id", "words", "seeds"])

    schema = "item_id bigint, words array<bigint>, seeds array<bigint>"
    items = map_texts(select_texts(benchmark, "item_id"), tokenize_batch, schema)
    return items.withColumn("item", F.xxhash64("item_id", "words"))


def _select_join_seeds(
    items: DataFrame, settings: TilingSettings, scratch: Scratch
) -> DataFrame:
    """Select the seeds to use as join keys.

    An item's common phrases are omitted if they cannot reach minimum coverage alone. A matching
    document must then share one of its other seeds, so no match is lost. ``stock_words`` is the
    maximum number of words the omitted seeds could add.
    """
    n_words = F.size("words").alias("n_words")
    seeds = items.select("item", n_words, F.posexplode("seeds").alias("start", "seed"))
    common_seeds = (
        seeds.groupBy("seed")
        .count()
        .where(F.col("count") > _COMMON_PHRASE_ITEM_THRESHOLD)
    )
    is_common = F.isnotnull("count").alias("is_stock")
    by_item = seeds.join(scratch.store(common_seeds, "stock-phrases"), "seed", "left")
    by_item = by_item.groupBy("item", "n_words").agg(
        F.collect_list(F.struct("seed", "start", is_common)).alias("seeds"),
        F.collect_list(F.when(is_common, F.col("start"))).alias("stock_starts"),
    )
    n_common_words = _covered_word_count(F.col("stock_starts"), settings.min_match)
    n_omitted = F.when(_meets_min_coverage(n_common_words, settings), 0).otherwise(
        n_common_words
    )
    item_seeds = by_item.withColumn("stock_words", n_omitted)
    item_seeds = item_seeds.select("item", "n_words", "stock_words", F.inline("seeds"))
    return item_seeds.where("NOT is_stock OR stock_words = 0").drop("is_stock")


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a Bloom filter of all benchmark seeds as an array of 64-bit words."""
    word_index = F.shiftrightunsigned("seed", 64 - _FILTER_WORD_BITS).alias("word")
    bits = " | ".join(
        f"shiftleft(1L, int(seed >> {shift} & 63))" for shift in _FILTER_SHIFTS
    )
    seeds = items.select(F.explode("seeds").alias("seed"))
    nonzero_words = (
        seeds.groupBy(word_index).agg(F.bit_or(F.expr(bits)).alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(2**_FILTER_WORD_BITS, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _might_contain(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    words = bloom_filter[(seeds >> np.uint64(64 - _FILTER_WORD_BITS)).view(np.int64)]
    bits = [
        words >> (seeds >> np.uint64(shift) & np.uint64(63)) for shift in _FILTER_SHIFTS
    ]
    return np.bitwise_and.reduce(bits) & np.uint64(1) > 0


def _extract_excerpts(
    documents: DataFrame, bloom_filter: np.ndarray, min_match: int, scratch: Scratch
) -> DataFrame:
    """Extract each document's ``seeds`` that pass the Bloom filter.

    Also returns the ``words`` those seeds cover and their positions in the document (``places``).
    """
    broadcast_filter = documents.sparkSession.sparkContext.broadcast(bloom_filter)

    def extract_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = word_hashes(batch["text"], WHITESPACE_AND_PUNCTUATION)
        seeds = _hash_seeds(words, min_match)
        positions = words.positions()
        is_hit = _might_contain(broadcast_filter.value, seeds.values)
        is_seed_end = np.zeros(len(positions) + min_match - 1, bool)
        is_seed_end[np.flatnonzero(positions >= min_match - 1)[is_hit]] = True
        cumulative_hits = lengths_to_offsets(is_seed_end)
        is_covered = cumulative_hits[min_match:] > cumulative_hits[:-min_match]
        excerpt = words.where(is_covered)
        arrays = (
            seeds.where(is_hit),
            excerpt,
            RaggedArray(positions[is_covered], excerpt.bounds),
        )
        columns = [batch["doc_id"], *(array.to_arrow() for array in arrays)]
        excerpts = pa.record_batch(columns, ["doc_id", "seeds", "words", "places"])
        return excerpts.filter(pa.array(arrays[0].lengths() > 0))

    schema = (
        "doc_id bigint, seeds array<bigint>, words array<bigint>, places array<bigint>"
    )
    excerpts = map_texts(select_texts(documents), extract_batch, schema).withColumns(
        {"seeds": F.array_distinct("seeds"), "excerpt": F.monotonically_increasing_id()}
    )
    try:
        return scratch.store(excerpts, "excerpts")
    finally:
        broadcast_filter.destroy()


def _tile_candidates(candidates: DataFrame, min_match: int) -> DataFrame:
    def tile_pair(pair: pa.StructScalar) -> list[tuple[int, int, int]]:
        words, positions, item = (
            pair[c].values.to_numpy() for c in ("words", "places", "item_words")
        )
        # Insert a sentinel that matches no item word at each excerpt gap, so that no tile spans it.
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        words, positions = np.insert(words, gaps, 0), np.insert(positions, gaps, -1)
        tiles = greedy_tiles(item.tolist(), words.tolist(), min_match)
        return [
            (item_start, int(positions[start]), length)
            for item_start, start, length in tiles
        ]

    def tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = pa.array(map(tile_pair, batch.to_struct_array()), pa.list_(_TILE))
            result = batch.select(["doc_id", "item_id"]).append_column("tiles", tiles)
            yield result.append_column("n_words", batch["item_words"].value_lengths())

    tiles_type = "array<struct<item_start int, doc_start int, n_words int>>"
    return candidates.mapInArrow(
        tile_batches, f"doc_id bigint, item_id bigint, tiles {tiles_type}, n_words int"
    )
