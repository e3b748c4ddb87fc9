import random

import numpy as np
import pytest

from starblend.llm import queries
from starblend.llm.quality import GOOD, LABELLING_FUNCTIONS, LabelModel, QualityModel
from tests.llm.made_up_corpus import (
    CONFLICTING_COLUMNS,
    documents,
    rows_with_id,
    edge_case_rows,
    random_prose,
)


def test_em_identifies_unreliable_labelling_function():
    rng = np.random.default_rng(0)
    is_good = rng.random(50_000) < 0.7
    is_correct = is_good[:, None] == [
        labeller.vote == GOOD for labeller in LABELLING_FUNCTIONS
    ]
    false_positive_rates = np.array([0.15] + [0.01] * (len(LABELLING_FUNCTIONS) - 1))
    votes = rng.random(is_correct.shape) < np.where(
        is_correct, 0.6, false_positive_rates
    )
    patterns = votes @ (1 << np.arange(len(LABELLING_FUNCTIONS)))
    model = LabelModel.fit(*np.unique(patterns, return_counts=True))
    true_accuracies = (votes & is_correct).sum(axis=0) / votes.sum(axis=0)
    assert list(model.accuracies.values()) == pytest.approx(true_accuracies, abs=0.04)
    assert model.good_share == pytest.approx(0.7, abs=0.03)


def test_predictions_match_unseen_labels(spark, data_dir, sql):
    keep = {
        row.doc_id: row.keep
        for row in queries.quality_scores(spark, data_dir).collect()
    }
    for quality in (0, 1):
        labelled = sql(f"SELECT doc_id FROM labels WHERE quality = {quality}")
        assert np.mean([keep[doc_id] == quality for (doc_id,) in labelled]) >= 0.97


def test_filter_drops_corrupted_and_blank_texts_and_keeps_prose(spark):
    rng = random.Random(4)
    clean = [(n, random_prose(rng, rng.randint(1, 12))) for n in range(150)]
    # Deliberately corrupted for the test.
    corruptions = (
        lambda w: f"{w.upper()}!!",
        "{} |".format,
        "{}$$$".format,
        "{0} {0} {0}".format,
    )
    corrupted = [
        (n, " ".join(map(corruptions[n % 4], random_prose(rng, 5).split())))
        for n in range(200, 240)
    ]
    docs_df = documents(spark, clean + corrupted + edge_case_rows())
    model = QualityModel.fit(docs_df)
    scores = model.score(docs_df).collect()
    assert len(scores) == len(rows_with_id(clean + corrupted + edge_case_rows()))
    assert all(0 <= row.score <= 1 for row in scores)
    assert {row.doc_id for row in scores if row.score == 0} == {9000, 9001, 9002}

    filtered_df = model.filter(docs_df)
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    ids = sorted(row.doc_id for row in filtered_df.collect())
    assert ids == sorted(row.doc_id for row in scores if row.keep)
    assert [n for n in ids if n not in (9003, 9004, 9005)] == [
        *range(150),
        9006,
        9007,
        9007,
    ]


@pytest.mark.parametrize("count", [0, 1, 30])
def test_filter_keeps_all_documents_in_clean_corpus(spark, count):
    rng = random.Random(count)
    docs_df = documents(spark, [(n, random_prose(rng, 4)) for n in range(count)])
    assert QualityModel.fit(docs_df).filter(docs_df).count() == count
