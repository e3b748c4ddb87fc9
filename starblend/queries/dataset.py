"""Descriptive statistics for complete reviews (those with no missing required fields)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starblend.analytics import overview, trends
from starblend.analytics.catalog import product_titles
from starblend.queries.sql_parts import COMPLETE_CTE, DISPLAY_TITLE, TITLES_CTE
from starblend.sources.inputs import Inputs


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review count, distinct user and product counts, and mean rating."""
    return overview.dataset_stats(Inputs(spark, data_dir).reviews())


DATASET_STATS_SQL = f"""
WITH {COMPLETE_CTE}
SELECT count(*) AS total_reviews, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT parent_asin) AS unique_products, avg(rating) AS avg_rating
FROM complete
"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of reviews for each rating."""
    return overview.rating_distribution(Inputs(spark, data_dir).reviews())


RATING_DISTRIBUTION_SQL = f"""
WITH {COMPLETE_CTE}
SELECT rating, count(*) AS review_count, count(*) / (SELECT count(*) FROM complete) AS share
FROM complete GROUP BY rating
"""


def text_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of review text length with 30 equal-width bins."""
    return overview.text_length_histogram(Inputs(spark, data_dir).reviews())


TEXT_LENGTH_HISTOGRAM_SQL = f"""
WITH {COMPLETE_CTE}, lengths AS (SELECT length(text)::DOUBLE AS n FROM complete), span AS (
    SELECT min(n) - if(min(n) = max(n), 0.5, 0) AS low, greatest(max(n) - min(n), 1) AS width
    FROM lengths HAVING count(*) > 0
), binned AS (SELECT least(floor(30 * (n - low) / width), 29) AS bin FROM lengths, span)
SELECT bins.bin::INT AS bin, low + bins.bin * width / 30 AS bin_start,
       low + (bins.bin + 1) * width / 30 AS bin_end,
       (SELECT count(*) FROM binned WHERE binned.bin = bins.bin) AS review_count
FROM range(30) AS bins(bin), span
"""


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate text length percentiles for each rating."""
    return overview.compute_text_length_percentiles(Inputs(spark, data_dir).reviews())


def top_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 users by review count."""
    return overview.get_top_users(Inputs(spark, data_dir).reviews())


TOP_USERS_SQL = f"""
WITH {COMPLETE_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, user_id)::INT AS rank, user_id,
       count(*) AS review_count
FROM complete GROUP BY user_id QUALIFY rank <= 10
"""


def top_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by review count."""
    inputs = Inputs(spark, data_dir)
    return overview.get_top_products(inputs.reviews(), product_titles(inputs.catalog()))


TOP_PRODUCTS_SQL = f"""
WITH {COMPLETE_CTE}, {TITLES_CTE},
counts AS (SELECT parent_asin, count(*) AS review_count FROM complete GROUP BY 1)
SELECT row_number() OVER (ORDER BY review_count DESC, parent_asin)::INT AS rank, parent_asin,
       {DISPLAY_TITLE}, review_count
FROM counts LEFT JOIN titles USING (parent_asin) QUALIFY rank <= 10
"""


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with at least three reviews, the minimum required for recommendations."""
    return overview.active_users(Inputs(spark, data_dir).reviews())


ACTIVE_USERS_SQL = f"""
WITH {COMPLETE_CTE}
SELECT user_id, count(*) AS review_count, count(DISTINCT parent_asin) AS product_count
FROM complete GROUP BY user_id HAVING count(*) >= 3
"""


def category_sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up review metrics by category and store, with subtotals and a grand total."""
    inputs = Inputs(spark, data_dir)
    catalog = inputs.table("product_meta", "parent_asin", "main_category", "store")
    return overview.compute_category_rollup(inputs.ratings(), catalog)


CATEGORY_ROLLUP_SQL = f"""
WITH {COMPLETE_CTE}, shelves AS (
    SELECT parent_asin, min(main_category) AS category, min(store) AS brand
    FROM product_meta GROUP BY 1
), shelved AS (
    SELECT user_id, parent_asin, rating, coalesce(category, 'Unknown') AS category,
           coalesce(brand, 'Unknown') AS brand
    FROM complete LEFT JOIN shelves USING (parent_asin))
SELECT CASE WHEN category IS NULL THEN 'total' WHEN brand IS NULL THEN 'category' ELSE 'store'
       END AS level,
       coalesce(category, 'All') AS main_category, coalesce(brand, 'All') AS store,
       count(*) AS review_count, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT parent_asin) AS unique_products, avg(rating) AS avg_rating,
       avg((rating >= 4)::INT) AS positive_ratio
FROM shelved GROUP BY ROLLUP (category, brand) HAVING count(*) > 0
"""


def product_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and cumulative rating statistics for each product."""
    return trends.compute_monthly_product_stats(
        Inputs(spark, data_dir).reviews("reviewed_at")
    )


PRODUCT_MONTHS_SQL = f"""
WITH {COMPLETE_CTE}, dated AS (
    SELECT *, date_trunc('month', reviewed_at)::DATE AS month_start
    FROM complete WHERE reviewed_at IS NOT NULL)
SELECT parent_asin, month_start, count(*) AS review_count, avg(rating) AS avg_rating,
       avg((rating >= 4)::INT) AS positive_ratio,
       (sum(count(*)) OVER so_far)::BIGINT AS reviews_to_date,
       sum(sum(rating)) OVER so_far / sum(count(*)) OVER so_far AS avg_rating_to_date
FROM dated GROUP BY parent_asin, month_start
WINDOW so_far AS (PARTITION BY parent_asin ORDER BY month_start)
"""


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of users and products."""
    return trends.estimate_monthly_reach(Inputs(spark, data_dir).reviews("reviewed_at"))
