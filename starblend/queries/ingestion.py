"""Input loading, staging and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starblend.analytics import audits, overview
from starblend.analytics.catalog import base_reviews, head, product_titles
from starblend.plans.staging import LineStaging, stage_inputs
from starblend.queries.sql_parts import (
    ARRIVALS_CTE,
    COMPLETE_CTE,
    IS_COMPLETE,
    TITLES_CTE,
    json_objects_cte,
)
from starblend.reporting import log_metrics
from starblend.sources.inputs import Inputs, is_complete
from starblend.sources.json_lines import parse_product_lines, parse_review_lines
from starblend.sources.scratch import output_path
from starblend.sources.tables import StoredTable

# Ratings can be any number. Above this many distinct values, log the table's path instead.
_RATINGS_LOG_INTERVAL = 1000


def _stage_lines(parsed_lines: DataFrame, staging_dir: str) -> DataFrame:
    staging = LineStaging(parsed_lines.sparkSession, staging_dir)
    staging.replace(parsed_lines)
    return staging.outcomes()


def stage_review_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage raw reviews as Parquet, quarantine bad records and return each line with its status."""
    parsed_lines = parse_review_lines(Inputs(spark, data_dir).table("review_lines"))
    return _stage_lines(parsed_lines, output_path(spark, output_dir, "staged-reviews"))


STAGED_REVIEW_LINES_SQL = f"""
WITH {json_objects_cte("review_lines")}, sound AS (
    SELECT line_id, CASE
        WHEN coalesce(json_type(doc, '$.rating'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
         AND coalesce(json_type(doc, '$.timestamp'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
        THEN doc END AS doc
    FROM objects
), fields AS (
    SELECT line_id, doc, doc ->> '$.user_id' AS user_id, doc ->> '$.parent_asin' AS parent_asin,
           (doc ->> '$.rating')::DOUBLE AS rating, doc ->> '$.text' AS text,
           epoch_ms((doc ->> '$.timestamp')::BIGINT) AS reviewed_at
    FROM sound)
SELECT line_id,
       CASE WHEN doc IS NULL THEN 'malformed' WHEN {IS_COMPLETE} THEN 'ok' ELSE 'incomplete'
       END AS status,
       user_id, parent_asin, rating, text, reviewed_at
FROM fields
"""


def stage_product_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage raw products as Parquet, quarantine bad records and return each line with its status."""
    parsed_lines = parse_product_lines(Inputs(spark, data_dir).table("meta_lines"))
    return _stage_lines(parsed_lines, output_path(spark, output_dir, "staged-products"))


STAGED_PRODUCT_LINES_SQL = f"""
WITH {json_objects_cte("meta_lines")}, fields AS (
    SELECT line_id, doc, doc ->> '$.parent_asin' AS parent_asin, doc ->> '$.title' AS title,
           doc ->> '$.main_category' AS main_category,
           (doc -> '$.categories')::VARCHAR[] AS categories,
           doc ->> '$.store' AS store, doc ->> '$.price' AS price
    FROM objects)
SELECT line_id,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN parent_asin IS NULL OR title IS NULL THEN 'incomplete' ELSE 'ok' END AS status,
       parent_asin, title, main_category, categories, store, price
FROM fields
"""


def load_base_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the reviews and catalog, and return the complete reviews with product titles."""
    staging_dir = output_path(spark, output_dir, "staging")
    reviews, products = stage_inputs(Inputs(spark, data_dir), staging_dir)
    complete_reviews = reviews.where(is_complete())
    table = StoredTable(spark, f"{staging_dir}/rating_distribution")
    rating_counts = table.replace(overview.rating_distribution(complete_reviews)).drop(
        "share"
    )
    within_log_limit = rating_counts.count() <= _RATINGS_LOG_INTERVAL
    ratings = (
        dict(sorted(rating_counts.collect())) if within_log_limit else table.parts()[0]
    )
    log_metrics(
        "dataset",
        **overview.dataset_stats(complete_reviews).first().asDict(),
        ratings=ratings,
    )
    return base_reviews(reviews, product_titles(products))


BASE_REVIEWS_SQL = f"""
WITH {COMPLETE_CTE}, {TITLES_CTE}
SELECT review_id, parent_asin, user_id, rating, text, titles.title
FROM complete LEFT JOIN titles USING (parent_asin)
"""


def first_n_reviews(spark: SparkSession, data_dir: str, count: int = 5000) -> DataFrame:
    """Return a deterministic sample: complete reviews among the first ``count``, with titles."""
    inputs = Inputs(spark, data_dir)
    return base_reviews(
        head(inputs.raw_reviews(), count), product_titles(inputs.catalog())
    )


FIRST_REVIEWS_SQL = f"""
WITH {TITLES_CTE}, head AS (SELECT * FROM reviews ORDER BY review_id LIMIT 5000)
SELECT review_id, parent_asin, user_id, rating, text, titles.title
FROM head LEFT JOIN titles USING (parent_asin)
WHERE {IS_COMPLETE}
"""


def input_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each data quality check, whether or not they are dropped on load."""
    inputs = Inputs(spark, data_dir)
    catalog = inputs.catalog()
    review_audit = audits.audit_reviews(inputs.raw_reviews(), catalog)
    return review_audit.unionByName(audits.audit_catalog(catalog))


INPUT_QUALITY_SQL = f"""
WITH {COMPLETE_CTE}, {TITLES_CTE}
SELECT 'null_user_id' AS check_name, count(*) - count(user_id) AS failed_rows,
       count(*) AS checked_rows FROM reviews
UNION ALL SELECT 'null_parent_asin', count(*) - count(parent_asin), count(*) FROM reviews
UNION ALL SELECT 'null_text', count(*) - count(text), count(*) FROM reviews
UNION ALL SELECT 'missing_rating', count(*) FILTER (rating IS NULL OR isnan(rating)), count(*)
    FROM reviews
UNION ALL SELECT 'incomplete', count(*) - (SELECT count(*) FROM complete), count(*) FROM reviews
UNION ALL SELECT 'rating_out_of_range', count(*) FILTER (rating < 1 OR rating > 5), count(*)
    FROM complete
UNION ALL SELECT 'letterless_text', count(*) FILTER (NOT regexp_matches(text, '[A-Za-z]')), count(*)
    FROM complete
UNION ALL SELECT 'repeated_pair', count(*) - count(DISTINCT (user_id, parent_asin)), count(*)
    FROM complete
UNION ALL SELECT 'no_title', count(*) - count(titles.title), count(*)
    FROM complete LEFT JOIN titles USING (parent_asin)
UNION ALL SELECT 'meta_incomplete', count(*) FILTER (parent_asin IS NULL OR title IS NULL), count(*)
    FROM product_meta
UNION ALL SELECT 'meta_repeated_key', count(parent_asin) - count(DISTINCT parent_asin), count(*)
    FROM product_meta
"""


def catalog_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each product's catalog entry is missing, untitled or conflicting."""
    inputs = Inputs(spark, data_dir)
    return audits.compute_catalog_coverage(inputs.reviews(), inputs.catalog())


CATALOG_COVERAGE_SQL = f"""
WITH {COMPLETE_CTE}, mentions AS (
    SELECT parent_asin, 1 AS review, NULL AS entry, NULL AS title FROM complete
    UNION ALL SELECT parent_asin, NULL, 1, title FROM product_meta WHERE parent_asin IS NOT NULL)
SELECT parent_asin, count(review) AS review_count, count(entry) AS meta_rows,
       count(DISTINCT title) AS distinct_titles,
       CASE WHEN meta_rows = 0 THEN 'missing' WHEN distinct_titles = 0 THEN 'untitled'
            WHEN distinct_titles > 1 THEN 'conflicting' ELSE 'ok' END AS status
FROM mentions GROUP BY parent_asin
"""


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new reviews by whether their user and product appear in the historical data."""
    inputs = Inputs(spark, data_dir)
    return audits.summarize_cold_start_traffic(inputs.reviews(), inputs.new_reviews())


COLD_START_SQL = f"""
WITH {COMPLETE_CTE}, {ARRIVALS_CTE}, marked AS (
    SELECT *, user_id IN (SELECT user_id FROM complete) AS user_known,
           parent_asin IN (SELECT parent_asin FROM complete) AS product_known
    FROM arrivals
), cases(user_known, product_known) AS (
    VALUES (true, true), (true, false), (false, true), (false, false))
SELECT user_known, product_known, count(review_id) AS review_count,
       count(DISTINCT user_id) AS user_count, count(DISTINCT parent_asin) AS product_count,
       count(review_id) / greatest((SELECT count(*) FROM arrivals), 1) AS share
FROM cases LEFT JOIN marked USING (user_known, product_known) GROUP BY 1, 2
"""
