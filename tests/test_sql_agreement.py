"""Check that every job with a SQL equivalent returns the same rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starblend.queries import (
    dataset,
    ingestion,
    maintenance,
    matrix,
    recommendations,
    sentiment,
    similarity,
    streams,
    text,
)
from tests.brute_force import assert_same_rows

SQL_BY_QUERY = {
    ingestion.stage_review_files: ingestion.STAGED_REVIEW_LINES_SQL,
    ingestion.stage_product_files: ingestion.STAGED_PRODUCT_LINES_SQL,
    ingestion.load_base_reviews: ingestion.BASE_REVIEWS_SQL,
    ingestion.first_n_reviews: ingestion.FIRST_REVIEWS_SQL,
    ingestion.input_quality_audit: ingestion.INPUT_QUALITY_SQL,
    ingestion.catalog_join_audit: ingestion.CATALOG_COVERAGE_SQL,
    ingestion.cold_start_report: ingestion.COLD_START_SQL,
    dataset.dataset_stats: dataset.DATASET_STATS_SQL,
    dataset.rating_distribution: dataset.RATING_DISTRIBUTION_SQL,
    dataset.text_length_histogram: dataset.TEXT_LENGTH_HISTOGRAM_SQL,
    dataset.top_reviewers: dataset.TOP_USERS_SQL,
    dataset.top_reviewed_products: dataset.TOP_PRODUCTS_SQL,
    dataset.active_users: dataset.ACTIVE_USERS_SQL,
    dataset.category_sentiment_rollup: dataset.CATEGORY_ROLLUP_SQL,
    dataset.product_rating_trend: dataset.PRODUCT_MONTHS_SQL,
    text.clean_review_text: text.CLEANED_TEXT_SQL,
    text.review_tokens: text.REVIEW_TOKENS_SQL,
    text.term_idf: text.TERM_FREQUENCIES_SQL,
    text.term_polarity: text.TERM_POLARITY_SQL,
    text.product_complaint_terms: text.COMPLAINT_TERMS_SQL,
    sentiment.sentiment_label_stats: sentiment.LABEL_STATS_SQL,
    sentiment.sentiment_label_distribution: sentiment.LABEL_DISTRIBUTION_SQL,
    matrix.dense_id_mappings: matrix.ID_MAPPINGS_SQL,
    matrix.matrix_stats: matrix.MATRIX_STATS_SQL,
    matrix.filter_sparse_ratings: matrix.FREQUENT_RATINGS_SQL,
    recommendations.unrated_candidates: recommendations.UNREVIEWED_PRODUCTS_SQL,
    recommendations.popular_unrated_recommendations: recommendations.BEST_RATED_UNREVIEWED_SQL,
    similarity.similar_products_by_ratings: similarity.RATING_NEIGHBORS_SQL,
    similarity.neighbor_recommendations: similarity.NEIGHBOR_RECOMMENDATIONS_SQL,
    similarity.approx_similar_users: similarity.SIMILAR_USERS_SQL,
    maintenance.upsert_latest_ratings: maintenance.MERGED_RATINGS_SQL,
    maintenance.upsert_product_titles: maintenance.MERGED_TITLES_SQL,
    maintenance.extend_id_mappings: maintenance.EXTENDED_MAPPINGS_SQL,
    streams.stream_base_reviews: streams.TITLED_ARRIVALS_SQL,
    streams.stream_product_ratings: streams.PRODUCT_RATINGS_SQL,
    streams.stream_daily_sentiment: streams.DAILY_SENTIMENT_SQL,
    streams.stream_active_users: streams.THIRD_REVIEWS_SQL,
}


@pytest.fixture(scope="module")
def results(request):
    """Return a future per selected case. Small jobs are latency-bound, so they run concurrently."""
    selected_tests = request.session.items
    cases = [
        item.callspec.params for item in selected_tests if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {}
        for case in cases:
            shop, job = request.getfixturevalue(case["shop"]), case["job"]
            futures[shop, job] = pool.submit(shop.rows, job)
    return futures


@pytest.mark.parametrize("job", SQL_BY_QUERY, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(results, shop, job):
    assert_same_rows(results[shop, job].result(), shop.sql(SQL_BY_QUERY[job]))
