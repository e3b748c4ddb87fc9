"""Data quality checks to run on the inputs before model training."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starblend.analytics.catalog import product_titles
from starblend.functions.numeric import share
from starblend.functions.ratings import MAX_STARS, MIN_STARS
from starblend.models.matrix import (
    ENTITY,
    PAIR,
    PRODUCT,
    USER,
    select_entity_kind,
    review_counts,
)
from starblend.operators.joins import lookup
from starblend.operators.layout import create_small_df
from starblend.sources.inputs import has_rating, is_complete
from starblend.sources.scratch import materialize


def _evaluate_checks(
    df: DataFrame, checks: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Evaluate (failed, checked) aggregates in one pass and return a row for each check."""
    results = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.coalesce(failed, F.lit(0)).alias("failed_rows"),
            F.coalesce(checked, F.lit(0)).alias("checked_rows"),
        )
        for name, (failed, checked) in checks.items()
    ]
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def audit_reviews(raw_reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count dropped reviews by reason and quality issues in the rest, in a single scan."""
    drop_conditions = {
        "null_user_id": F.isnull("user_id"),
        "null_parent_asin": F.isnull("parent_asin"),
        "null_text": F.isnull("text"),
        "missing_rating": ~has_rating(),
        "incomplete": ~is_complete(),
    }
    warning_conditions = {
        "rating_out_of_range": is_complete()
        & ~F.col("rating").between(MIN_STARS, MAX_STARS),
        "letterless_text": is_complete() & ~F.col("text").rlike("[A-Za-z]"),
    }
    product_counts = raw_reviews.groupBy("parent_asin").agg(
        F.count("*").alias("rows"),
        F.count_if(is_complete()).alias("complete"),
        F.count_distinct(F.when(is_complete(), F.col("user_id"))).alias("pairs"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in (drop_conditions | warning_conditions).items()
        ),
    )
    complete_count = F.sum("complete")
    return _evaluate_checks(
        product_counts.join(product_titles(catalog), "parent_asin", "left"),
        {
            **{name: (F.sum(name), F.sum("rows")) for name in drop_conditions},
            **{name: (F.sum(name), complete_count) for name in warning_conditions},
            "repeated_pair": (complete_count - F.sum("pairs"), complete_count),
            "no_title": (
                F.sum(F.when(F.isnull("title"), F.col("complete"))),
                complete_count,
            ),
        },
    )


def audit_catalog(catalog: DataFrame) -> DataFrame:
    """Count catalog rows that are incomplete or have a duplicate product key."""
    incomplete_count = F.count_if(F.isnull("parent_asin") | F.isnull("title"))
    duplicate_count = F.count("parent_asin") - F.count_distinct("parent_asin")
    total = F.count("*")
    return _evaluate_checks(
        catalog,
        {
            "meta_incomplete": (incomplete_count, total),
            "meta_repeated_key": (duplicate_count, total),
        },
    )


def compute_catalog_coverage(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the catalog status of every product in the reviews or the catalog."""
    reviewed_products = reviews.groupBy("parent_asin").agg(
        F.count("*").alias("review_count")
    )
    catalog_products = (
        catalog.where(F.isnotnull("parent_asin"))
        .groupBy("parent_asin")
        .agg(
            F.count("*").alias("meta_rows"),
            F.count_distinct("title").alias("distinct_titles"),
        )
    )
    status = (
        F.when(F.col("meta_rows") == 0, "missing")
        .when(F.col("distinct_titles") == 0, "untitled")
        .when(F.col("distinct_titles") > 1, "conflicting")
        .otherwise("ok")
    )
    return (
        reviewed_products.join(catalog_products, "parent_asin", "full")
        .fillna(0)
        .withColumn("status", status)
    )


def summarize_cold_start_traffic(
    history: DataFrame, new_reviews: DataFrame
) -> DataFrame:
    """Count new reviews by whether their user and product are in ``history``; always four rows."""
    incoming = materialize(new_reviews.select("review_id", *PAIR), "arrivals")
    known_ids = review_counts(history).join(
        review_counts(incoming), ENTITY, "left_semi"
    )
    known_ids = materialize(
        known_ids.select(*ENTITY, F.lit(True).alias("known")), "known-ids"
    )
    known_flags = {
        "user_id": select_entity_kind(known_ids, USER, user_known="known"),
        "parent_asin": select_entity_kind(known_ids, PRODUCT, product_known="known"),
    }
    segments = create_small_df(
        history.sparkSession,
        product((True, False), (True, False)),
        "user_known boolean, product_known boolean",
    )
    counts = (
        lookup(incoming, known_flags, "left")
        .fillna(False, subset=segments.columns)
        .groupBy(*segments.columns)
        .agg(
            F.count("*").alias("review_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.count_distinct("parent_asin").alias("product_count"),
        )
    )
    total = incoming.agg(F.count("*")).scalar()
    segment_counts = segments.join(
        F.broadcast(counts), segments.columns, "left"
    ).fillna(0)
    return segment_counts.withColumn("share", share(F.col("review_count"), total))
