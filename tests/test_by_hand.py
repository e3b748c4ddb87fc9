"""Check job output against hand-calculated results for eleven synthetic reviews."""

import math
from datetime import date, datetime

import pytest

from starblend.analytics import vocabulary
from starblend.queries import dataset, ingestion, recommendations, similarity, text
from starblend.sources.scratch import materialize
from tests.brute_force import assert_same_rows
from tests.made_up_shop import write_tables

JAN, FEB = date(2023, 1, 1), date(2023, 2, 1)
IN_JAN = datetime(2023, 1, 31, 23, 59)
IN_FEB = datetime(2023, 2, 1)
UNKNOWN_TITLE = "Unknown Product"

EXPECTED = {
    ingestion.input_quality_audit: [
        ("null_user_id", 1, 11),
        ("null_parent_asin", 0, 11),
        ("null_text", 1, 11),
        ("missing_rating", 1, 11),
        ("incomplete", 2, 11),
        ("rating_out_of_range", 1, 9),
        ("letterless_text", 2, 9),
        ("repeated_pair", 1, 9),
        ("no_title", 3, 9),
        ("meta_incomplete", 2, 6),
        ("meta_repeated_key", 1, 6),
    ],
    ingestion.catalog_join_audit: [
        ("V", 0, 1, 1, "ok"),
        ("W", 1, 0, 0, "missing"),
        ("X", 3, 2, 2, "conflicting"),
        ("Y", 3, 1, 1, "ok"),
        ("Z", 2, 1, 0, "untitled"),
    ],
    ingestion.cold_start_report: [
        (True, True, 1, 1, 1, 0.25),
        (True, False, 1, 1, 1, 0.25),
        (False, True, 2, 2, 1, 0.5),
        (False, False, 0, 0, 0, 0.0),
    ],
    dataset.category_sentiment_rollup: [
        ("store", "Home", "Acme", 3, 3, 1, 14 / 3, 1.0),
        ("store", "Home", "Bolt", 3, 2, 1, 10 / 3, 2 / 3),
        ("store", "Unknown", "Unknown", 3, 3, 2, 1.0, 0.0),
        ("category", "Home", "All", 6, 3, 2, 4.0, 5 / 6),
        ("category", "Unknown", "All", 3, 3, 2, 1.0, 0.0),
        ("total", "All", "All", 9, 4, 4, 3.0, 5 / 9),
    ],
    dataset.product_rating_trend: [
        ("W", JAN, 1, 0.0, 0.0, 1, 0.0),
        ("X", JAN, 1, 5.0, 1.0, 1, 5.0),
        ("X", FEB, 1, 4.0, 1.0, 2, 4.5),
        ("Y", JAN, 1, 4.0, 1.0, 1, 4.0),
        ("Y", FEB, 2, 3.0, 0.5, 3, 10 / 3),
        ("Z", JAN, 1, 1.0, 0.0, 1, 1.0),
        ("Z", FEB, 1, 2.0, 0.0, 2, 1.5),
    ],
    dataset.top_reviewed_products: [
        (1, "X", "Big fan", 3),
        (2, "Y", "Vent", 3),
        (3, "Z", UNKNOWN_TITLE, 2),
        (4, "W", UNKNOWN_TITLE, 1),
    ],
    text.term_idf: [
        ("good", 4, 3, math.log(10 / 4)),
        ("fan", 6, 6, math.log(10 / 7)),
        ("loud", 3, 3, math.log(10 / 4)),
        ("bad", 1, 1, math.log(10 / 2)),
    ],
    text.term_polarity: [("fan", 3, 3, (4 / 3) / (4 / 2))],
    text.product_complaint_terms: [
        ("Z", 1, "fan", 2, 2 * math.log(4 / 3)),
        ("Z", 2, "loud", 2, 2 * math.log(4 / 3)),
    ],
    similarity.similar_products_by_ratings: [
        ("X", 1, "Y", 2, 28 / math.sqrt(66 * 20)),
        ("X", 2, "Z", 2, 14 / math.sqrt(66 * 5)),
        ("Y", 1, "X", 2, 28 / math.sqrt(66 * 20)),
        ("Z", 1, "X", 2, 14 / math.sqrt(66 * 5)),
    ],
    similarity.neighbor_recommendations: [("a", 1, "Z", 14 / math.sqrt(66 * 5), "X")],
    recommendations.popular_unrated_recommendations: [
        ("a", 1, "Z", UNKNOWN_TITLE, 33 / 12),
        ("a", 2, "W", UNKNOWN_TITLE, 30 / 11),
        ("b", 1, "W", UNKNOWN_TITLE, 30 / 11),
        ("c", 1, "Y", "Vent", 40 / 13),
        ("c", 2, "W", UNKNOWN_TITLE, 30 / 11),
        ("d", 1, "X", "Big fan", 44 / 13),
        ("d", 2, "Y", "Vent", 40 / 13),
        ("d", 3, "Z", UNKNOWN_TITLE, 33 / 12),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    new_reviews = [
        (20, "a", "X"),
        (20, "a", "X"),
        (21, "a", "V"),
        (22, "e", "X"),
        (23, "f", "X"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("by-hand"),
        reviews=[
            (1, "a", "X", 5.0, "Good fan", IN_JAN),
            (2, "a", "Y", 4.0, "good good fan", IN_JAN),
            (3, "a", "Y", 4.0, "The fan", IN_FEB),
            (4, "b", "X", 4.0, "good", IN_FEB),
            (5, "b", "Y", 2.0, "loud fan", IN_FEB),
            (6, "b", "Z", 1.0, "loud fan", IN_JAN),
            (7, "c", "X", 5.0, "123", None),
            (8, "c", "Z", 2.0, "Loud, bad fan", IN_FEB),
            (9, "d", "W", 0.0, "", IN_JAN),
            (10, None, "X", 5.0, "good", IN_JAN),
            (11, "e", "X", math.nan, None, IN_JAN),
        ],
        product_meta=[
            ("X", "Fan", "Home", "Acme"),
            ("X", "Big fan", "Home", None),
            ("Y", "Vent", "Home", "Bolt"),
            ("Z", None, None, None),
            ("V", "Unsold", "Home", "Acme"),
            (None, "No id", None, None),
        ],
        new_reviews=[
            (*row, 5.0, "good", IN_FEB, IN_FEB)
            for row in [*new_reviews, (24, "f", None)]
        ],
        stop_words=[("the",)],
    )


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_matches_hand_calculated_results(spark, folder, job):
    assert_same_rows(job(spark, folder).collect(), EXPECTED[job])


@pytest.mark.parametrize(
    "job", [text.term_idf, text.term_polarity, text.product_complaint_terms]
)
def test_vocabulary_jobs_scan_text_column_once(spark, folder, job, monkeypatch, capsys):
    def explain_and_materialize(df, label):
        df.explain("formatted")
        return materialize(df, label)

    monkeypatch.setattr(vocabulary, "materialize", explain_and_materialize)
    job(spark, folder).explain("formatted")
    assert capsys.readouterr().out.count("text:string") == 1


def test_top_products_filter_is_pushed_down_to_title_scan(spark, folder, capsys):
    dataset.top_reviewed_products(spark, folder).explain("formatted")
    assert "In(parent_asin, [W,X,Y,Z])" in capsys.readouterr().out
