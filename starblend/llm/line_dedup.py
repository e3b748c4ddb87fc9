"""Deduplicate lines across documents using only built-in Spark functions.

Line hashes are range-partitioned and sorted by document and position, so a single pass over each
partition sees every line's first document before the others. The output is a compressed bitmap per
document rather than text, which can be stored and applied the next time the text is read.

A line's deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. Keys are
compared by 128-bit hash.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starblend.llm.corpus import stored_steps, select_texts
from starblend.llm.words import WHITESPACE
from starblend.operators.layout import with_pushdown_barrier
from starblend.session import task_count
from starblend.settings import require_count
from starblend.sources.scratch import materialize

MIN_KEY_LENGTH = 10

_WORD_BITS = 64
_ALL_KEPT = -1
_HASH_COLUMNS = ("hash_high", "hash_low")
_DOCUMENT_KEY = ("doc_id", "text_hash")


def keep_bitmaps(documents: DataFrame, min_length: int = MIN_KEY_LENGTH) -> DataFrame:
    """Build a bitmap of lines to keep for each document that has lines to drop.

    A line is dropped if its key has at least ``min_length`` code points and occurs in a document
    with a smaller id. The first document therefore keeps all its copies of a line, and duplicate
    rows are not deduplicated against each other. A null or empty text counts as one empty line.
    Rows with a null id are ignored.

    Returns:
        ``doc_id``, ``text_hash`` (which ties the bitmap to its text) and ``keep``. Line ``i`` maps
        to bit ``i % 64`` of word ``i // 64``, which is set if the line is kept. ``keep`` is
        run-length encoded: it lists the words that drop a line, each with a ``fill`` count of
        preceding all-ones words. Lines past the last word are kept.
    """
    require_count("min_length", min_length)
    with stored_steps(documents.sparkSession) as scratch:
        lines = scratch.store(_hash_lines(documents, min_length), "line-hashes")
        return materialize(
            _encode_bitmaps(_find_duplicate_lines(lines)), "keep-bitmaps"
        )


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each row with an id as a ``document`` struct, plus ``n_lines`` and ``kept_lines``."""
    rows = documents.where(F.col("doc_id").isNotNull()).select(
        F.struct("*").alias("document")
    )
    text = F.coalesce("document.text", F.lit(""))

    def decode_run(entry: Column) -> Column:
        return F.array_append(
            F.array_repeat(F.lit(_ALL_KEPT).cast("long"), entry.fill), entry.word
        )

    def should_keep(_: Column, position: Column) -> Column:
        word = F.coalesce(
            F.get("words", _bitmap_word_index(position)), F.lit(_ALL_KEPT)
        )
        return F.bit_get(word, position % _WORD_BITS) == 1

    decoded = bitmaps.select(
        *_DOCUMENT_KEY, F.flatten(F.transform("keep", decode_run)).alias("words")
    )
    join_condition = (F.col("document.doc_id") == decoded.doc_id) & (
        F.xxhash64(text) == decoded.text_hash
    )
    lines = F.split(text, "\n")
    return rows.join(decoded, join_condition, "left").select(
        "document",
        F.size(lines).cast("bigint").alias("n_lines"),
        F.filter(lines, should_keep).alias("kept_lines"),
    )


def drop_duplicate_lines(
    documents: DataFrame, min_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Remove the duplicate lines identified by ``keep_bitmaps``, preserving all columns.

    A null text stays null, and a text whose lines are all dropped becomes an empty string.
    """
    deduplicated = apply_bitmaps(documents, keep_bitmaps(documents, min_length))
    text = F.when(F.isnotnull("document.text"), F.array_join("kept_lines", "\n"))
    return deduplicated.select(
        F.col("document").withField("text", text).alias("row")
    ).select("row.*")


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    """Return the document key, position and key hash of each line that meets ``min_length``."""
    texts = select_texts(documents).withColumn("text_hash", F.xxhash64("text"))
    lines = texts.select(
        *_DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    line = F.btrim("line", F.lit(WHITESPACE))
    # lower() is much faster than translate(), but would also lowercase non-ASCII letters.
    key = F.when(F.octet_length(line) == F.length(line), F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )
    keys = lines.where(F.length(line) >= min_length).withColumn(
        "key", with_pushdown_barrier(key)
    )
    hashes = (
        F.xxhash64(F.lit(seed), "key").alias(name)
        for seed, name in enumerate(_HASH_COLUMNS)
    )
    return keys.select(*hashes, *_DOCUMENT_KEY, "position")


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the lines whose key occurs in a document with a smaller id.

    Hot keys that would exceed one partition are salted, and each salted slice carries the key's
    smallest document id. There are fewer hot keys than partitions, so they can be broadcast.
    """
    n_partitions = task_count(lines.sparkSession)
    rows_per_partition = lines.count() // n_partitions + 1
    key_stats = lines.groupBy(*_HASH_COLUMNS).agg(
        F.ceil(F.count("*") / rows_per_partition).alias("slices"),
        F.min("doc_id").alias("hot_first"),
    )
    salted = lines.join(
        F.broadcast(key_stats.where("slices > 1")), list(_HASH_COLUMNS), "left"
    ).withColumn(
        "slice",
        F.pmod(F.xxhash64("doc_id", "position"), F.coalesce("slices", F.lit(1))),
    )
    partition_key = (*_HASH_COLUMNS, "slice")
    sorted_lines = salted.repartitionByRange(
        n_partitions, *partition_key
    ).sortWithinPartitions(*partition_key, "doc_id", "position")
    window = Window.partitionBy(*partition_key).orderBy("doc_id", "position")
    first_doc_id = F.first("doc_id").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return sorted_lines.withColumn(
        "first", F.coalesce("hot_first", first_doc_id)
    ).where("doc_id > first")


def _encode_bitmaps(duplicate_lines: DataFrame) -> DataFrame:
    """Encode the positions of duplicate lines as one run-length encoded bitmap per document."""
    bit = F.expr(f"shiftleft(1L, position % {_WORD_BITS})")
    bitmap_words = (
        duplicate_lines.select(*_DOCUMENT_KEY, "position")
        .repartition("doc_id")
        .groupBy(*_DOCUMENT_KEY, _bitmap_word_index(F.col("position")).alias("number"))
        .agg(F.bitwise_not(F.bit_or(bit)).alias("word"))
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("number", "word"))).alias("words"))
    )

    def encode_run(entry: Column, index: Column) -> Column:
        prev_number = F.coalesce(F.get("words", index - 1).number, F.lit(-1))
        return F.struct(
            (entry.number - prev_number - 1).alias("fill"), entry.word.alias("word")
        )

    return bitmap_words.select(
        *_DOCUMENT_KEY, F.transform("words", encode_run).alias("keep")
    )


def _bitmap_word_index(position: Column) -> Column:
    return (position / _WORD_BITS).cast("int")
