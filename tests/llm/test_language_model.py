import math
import random
from collections import Counter

import pytest

from starblend.llm.language_model import BackoffModel, score_corpus
from tests.brute_force import assert_same_rows
from tests.llm.made_up_corpus import (
    documents,
    rows_with_id,
    ngrams,
    edge_case_rows,
    words_of,
)


def count_ngrams(texts, order):
    counts = Counter()
    for words in map(words_of, texts):
        counts.update(ngram for n in range(1, order + 1) for ngram in ngrams(words, n))
        counts[()] += len(words)
    return counts


def by_hand(doc_id, text, corpus_counts, held_out_counts, order):
    def get_count(ngram):
        return corpus_counts[ngram] - held_out_counts[ngram]

    words = words_of(text)
    log_score = 0.0
    match_counts = [0] * order
    for end in range(1, len(words) + 1):
        ngram, backoff = tuple(words[max(0, end - order) : end]), 1.0
        while len(ngram) > 1 and not get_count(ngram):
            ngram, backoff = ngram[1:], backoff * 0.4
        smoothing = len(ngram) == 1
        log_score += math.log10(
            backoff
            * (get_count(ngram) + smoothing)
            / (get_count(ngram[:-1]) + smoothing)
        )
        match_counts[len(ngram) - 1] += 1
    return (
        doc_id,
        len(words),
        log_score,
        match_counts,
        10 ** (-log_score / len(words)) if words else None,
    )


def make_small_vocabulary_corpus(seed):
    rng = random.Random(seed)
    texts = (
        " ".join(rng.choices("aaaabbcDdefghijk", k=rng.randrange(30)))
        for _ in range(40)
    )
    return list(enumerate(texts))


@pytest.mark.parametrize("order", [1, 3, 4])
def test_score_corpus_uses_leave_one_out_counts(spark, without_broadcasts, order):
    rows = make_small_vocabulary_corpus(order) + edge_case_rows()
    counts = count_ngrams([text for _, text in rows_with_id(rows)], order)
    expected = [
        by_hand(*row, counts, count_ngrams(row[1:], order), order)
        for row in rows_with_id(rows)
    ]
    assert_same_rows(score_corpus(documents(spark, rows), order).collect(), expected)


@pytest.mark.parametrize(
    "training", [make_small_vocabulary_corpus(1), []], ids=["some", "none"]
)
def test_fitted_model_scores_unseen_documents(spark, training):
    rows = make_small_vocabulary_corpus(2)
    counts = count_ngrams([text for _, text in training], 3)
    actual = BackoffModel.fit(documents(spark, training)).score(documents(spark, rows))
    assert_same_rows(
        actual.collect(), [by_hand(*row, counts, Counter(), 3) for row in rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert score_corpus(documents(spark, [])).collect() == []
