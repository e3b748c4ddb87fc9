"""Stupid Backoff scoring from n-gram count tables.

Implements Brants et al., "Large language models in machine translation" (2007): a word's score is
the relative frequency of the longest observed n-gram ending in it, multiplied by a fixed factor
for each backoff step. Fitting runs one grouped count per n-gram order. Scoring joins each
hash-partitioned count table to the exploded n-grams and sums the log scores per document.
No table is broadcast or collected.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starblend.llm.arrays import RaggedArray
from starblend.llm.corpus import stored_steps
from starblend.llm.ngram_counts import CountedNgrams, NgramSpec, WordBlocks
from starblend.settings import require_count
from starblend.sources.scratch import materialize

ORDER = 3
BACKOFF = 0.4


@dataclass(frozen=True)
class BackoffModel:
    """A Stupid Backoff language model backed by corpus n-gram counts.

    Attributes:
        tables: One table per order n = 1, 2, ... with ``shard``, ``gram`` (the hash) and ``count``.
        shards: Number of hash ranges the tables are partitioned into.
        n_words: Total number of words in the corpus.
    """

    tables: tuple[DataFrame, ...]
    shards: int
    n_words: int

    @classmethod
    def fit(cls, documents: DataFrame, order: int = ORDER) -> BackoffModel:
        """Count all n-grams of up to ``order`` words in the ``text`` column."""
        with stored_steps(documents.sparkSession) as scratch:
            return _count_ngrams(
                WordBlocks(documents, scratch), order, materialize, min_count=1
            )

    def score(self, documents: DataFrame) -> DataFrame:
        """Score documents outside the training corpus. See ``score_corpus`` for the output schema."""
        with stored_steps(documents.sparkSession) as scratch:
            return _score_blocks(
                WordBlocks(documents, scratch), self, leave_own_out=False
            )


def score_corpus(documents: DataFrame, order: int = ORDER) -> DataFrame:
    """Score each document against the n-gram counts of all other documents (leave-one-out).

    Including a document's own counts would make all its n-grams known, so gibberish would score
    highly. Text is tokenized on ASCII whitespace and only A-Z is lowercased. Unigram scores are
    smoothed as (count + 1) / (words + 1) so that out-of-vocabulary words also get a score.

    Returns:
        For each row with a non-null ``doc_id``: ``n_words``, ``log10_score`` (summed over words),
        ``matches`` (the number of words matched at order 1, 2, ...) and ``perplexity``. A text that
        is null or has no words gets score 0 and null perplexity. Duplicate rows count as separate
        documents. Empty input returns no rows.
    """
    with stored_steps(documents.sparkSession) as scratch:
        blocks = WordBlocks(documents, scratch)
        # An n-gram seen once occurs in no other document, so pruning it does not affect scores.
        model = _count_ngrams(blocks, order, scratch.store, min_count=2)
        return _score_blocks(blocks, model, leave_own_out=True)


def _count_ngrams(
    blocks: WordBlocks,
    order: int,
    store: Callable[[DataFrame, str], DataFrame],
    min_count: int,
) -> BackoffModel:
    require_count("order", order)
    tables = (blocks.count_table(NgramSpec(n), min_count) for n in range(1, order + 1))
    stored_tables = tuple(store(table, "ngram-counts") for table in tables)
    return BackoffModel(stored_tables, blocks.shards, blocks.n_words)


def _score_blocks(
    blocks: WordBlocks, model: BackoffModel, leave_own_out: bool
) -> DataFrame:
    # The longest n-grams need the most disk space, so join them first while usage is lowest.
    longest_first = [NgramSpec(n) for n in range(len(model.tables), 0, -1)]
    joined_counts = {
        spec: blocks.join_counts(spec, model.tables[spec.n - 1], model.shards)
        for spec in longest_first
    }
    scores = blocks.map_counted(
        joined_counts,
        partial(_sum_scores, corpus_words=model.n_words, leave_own_out=leave_own_out),
        "doc_id bigint, n_words bigint, log10_score double, matches array<bigint>",
    )
    perplexity = F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    return materialize(
        scores.withColumn("perplexity", perplexity), "language-model-scores"
    )


def _sum_scores(
    doc_ids: np.ndarray,
    *longest_first: CountedNgrams,
    corpus_words: int,
    leave_own_out: bool,
) -> pa.RecordBatch:
    """Compute the backoff score of each word in a block and sum the log scores per document."""
    order = len(longest_first)
    words = longest_first[-1].grams
    positions = words.positions()
    lengths = words.lengths()

    def get_counts_by_end_position(n: int) -> np.ndarray:
        counted = longest_first[-n]
        counts = np.zeros(len(positions))
        counts[positions >= n - 1] = np.maximum(
            counted.total - leave_own_out * counted.own, 0
        )
        return counts

    lower_order_counts = get_counts_by_end_position(1)
    frequency = (lower_order_counts + 1) / words.per_value(
        corpus_words - leave_own_out * lengths + 1
    )
    matched_order = np.ones(len(positions), np.int64)
    for n in range(2, order + 1):
        counts = get_counts_by_end_position(n)
        known = np.flatnonzero(counts)
        frequency[known] = counts[known] / np.maximum(
            lower_order_counts[known - 1], counts[known]
        )
        matched_order[known], lower_order_counts = n, counts

    backoff_steps = np.minimum(positions + 1, order) - matched_order
    matches = np.bincount(
        words.rows() * order + matched_order - 1, minlength=len(words) * order
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_words": lengths,
            "log10_score": words.sum(
                np.log10(frequency) + backoff_steps * np.log10(BACKOFF)
            ),
            "matches": RaggedArray(
                matches, np.arange(len(words) + 1) * order
            ).to_arrow(),
        }
    )
