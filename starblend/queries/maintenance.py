"""Incremental batch updates to stored tables.

Each job runs an initial load only if its table does not yet exist in ``output_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starblend.analytics.catalog import product_titles
from starblend.models.matrix import PAIR, id_mappings
from starblend.plans import maintenance
from starblend.queries.sql_parts import (
    ARRIVALS_CTE,
    COMPLETE_CTE,
    ENTITIES_CTE,
    TITLES_CTE,
    json_objects_cte,
)
from starblend.sources.inputs import Inputs
from starblend.sources.scratch import output_path
from starblend.sources.tables import KeyedTable, StoredTable


def upsert_latest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new reviews into the ratings table, keeping the latest per user-product pair."""
    inputs = Inputs(spark, data_dir)
    table = KeyedTable(spark, output_path(spark, output_dir, "latest-ratings"), PAIR)
    if not table.exists():
        ratings = maintenance.latest_ratings(inputs.reviews("reviewed_at"))
        table.replace(maintenance.as_initial_load(ratings))
    return maintenance.merge_ratings(table, inputs.new_reviews("reviewed_at"))


MERGED_RATINGS_SQL = f"""
WITH {COMPLETE_CTE}, {ARRIVALS_CTE}, versions AS (
    SELECT user_id, parent_asin, review_id, rating, reviewed_at, false AS is_new FROM complete
    UNION ALL SELECT user_id, parent_asin, review_id, rating, reviewed_at, true FROM arrivals)
SELECT user_id, parent_asin, review_id, rating, reviewed_at,
       CASE WHEN bool_and(is_new) OVER (PARTITION BY user_id, parent_asin) THEN 'inserted'
            WHEN is_new THEN 'updated' ELSE 'kept' END AS change
FROM versions
QUALIFY row_number() OVER (PARTITION BY user_id, parent_asin
                           ORDER BY reviewed_at DESC NULLS LAST, review_id DESC, is_new DESC) = 1
"""


def upsert_product_titles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert titles from a newer raw catalog export, keeping one title per product."""
    inputs = Inputs(spark, data_dir)
    table = KeyedTable(
        spark, output_path(spark, output_dir, "product-titles"), ["parent_asin"]
    )
    if not table.exists():
        table.replace(maintenance.as_initial_load(product_titles(inputs.catalog())))
    return maintenance.merge_titles(table, inputs.table("meta_lines"))


MERGED_TITLES_SQL = f"""
WITH {TITLES_CTE}, {json_objects_cte("meta_lines")}, updates AS (
    SELECT doc ->> '$.parent_asin' AS parent_asin, arg_max(doc ->> '$.title', line_id) AS newer
    FROM objects
    WHERE json_type(doc, '$.parent_asin') = 'VARCHAR' AND json_type(doc, '$.title') = 'VARCHAR'
    GROUP BY 1
), stored AS (
    SELECT parent_asin, title AS older FROM titles
    WHERE parent_asin IS NOT NULL AND title IS NOT NULL)
SELECT parent_asin, coalesce(newer, older) AS title,
       CASE WHEN older IS NULL THEN 'inserted' WHEN newer <> older THEN 'updated' ELSE 'kept'
       END AS change
FROM stored FULL JOIN updates USING (parent_asin)
"""


def extend_id_mappings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign indices to new users and products, preserving existing ones that models depend on."""
    inputs = Inputs(spark, data_dir)
    table = StoredTable(spark, output_path(spark, output_dir, "id-mappings"))
    if not table.exists():
        table.replace(id_mappings(inputs.reviews()).withColumn("is_new", F.lit(False)))
    return maintenance.extend_mappings(table, inputs.new_reviews())


EXTENDED_MAPPINGS_SQL = f"""
WITH {COMPLETE_CTE}, {ARRIVALS_CTE}, {ENTITIES_CTE}, marked AS (
    SELECT *, false AS is_new FROM entities
    UNION ALL SELECT *, true FROM (
        (SELECT 'user', user_id FROM arrivals UNION SELECT 'product', parent_asin FROM arrivals)
        EXCEPT SELECT * FROM entities))
SELECT kind, id,
       (row_number() OVER (PARTITION BY kind ORDER BY is_new, id) - 1)::INT AS dense_index, is_new
FROM marked
"""
