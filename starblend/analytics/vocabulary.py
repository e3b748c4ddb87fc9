"""Term statistics for review text. Inputs need the ``terms`` column added by ``with_terms``."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starblend.functions.numeric import score_sort_key
from starblend.functions.ratings import (
    is_negative,
    is_non_neutral,
    is_positive,
    sentiment_name,
)
from starblend.functions.text import bucket_counts, hash_tokens
from starblend.operators.joins import lookup
from starblend.operators.ranking import top_per_group
from starblend.sources.scratch import materialize

# Added once per review, so the term aggregation also yields review totals in the same pass.
# Real terms never contain a space, so they cannot collide with it.
_ALL_REVIEWS_SENTINEL = "any review"


def inverse_document_frequency(documents: Column, document_frequency: Column) -> Column:
    """Return the smoothed inverse document frequency."""
    return F.log((documents + 1) / (document_frequency + 1))


def _explode_terms(reviews: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per ``term`` occurrence."""
    # A plain explode makes Spark test for empty arrays in the scan, which tokenizes a second time.
    return reviews.select(*columns, F.explode_outer("terms").alias("term")).dropna(
        subset=["term"]
    )


def _distinct_terms_with_sentinel() -> Column:
    return F.array_prepend(F.array_distinct("terms"), _ALL_REVIEWS_SENTINEL)


def _explode_distinct_terms(reviews: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per review and distinct ``term``, including the sentinel term."""
    return _explode_terms(
        reviews.withColumn("terms", _distinct_terms_with_sentinel()), *columns
    )


def _split_terms_and_totals(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize counts by ``term`` and split them into real terms and sentinel totals."""
    counts = materialize(counts, "term-tallies")
    is_total = F.col("term") == _ALL_REVIEWS_SENTINEL
    return counts.where(~is_total), counts.where(is_total)


def compute_term_frequencies(reviews: DataFrame) -> DataFrame:
    """Compute each term's occurrence count, review count and inverse document frequency."""
    # Prepending a review's distinct terms to its full term list gives both counts in one shuffle.
    exploded = reviews.select(
        "terms", _distinct_terms_with_sentinel().alias("once")
    ).select(
        F.size("once").alias("distinct_terms"),
        F.posexplode(F.concat("once", "terms")).alias("offset", "term"),
    )
    is_occurrence = F.col("offset") >= F.col("distinct_terms")
    counts, totals = _split_terms_and_totals(
        exploded.groupBy("term").agg(
            F.count_if(is_occurrence).alias("occurrences"),
            F.count_if(~is_occurrence).alias("review_count"),
        )
    )
    num_documents = totals.select("review_count").scalar()
    return counts.withColumn(
        "idf", inverse_document_frequency(num_documents, F.col("review_count"))
    )


def compute_tfidf_entries(hashed_reviews: DataFrame) -> DataFrame:
    """Compute the TF-IDF ``weight`` per review and bucket from materialized ``term_counts``."""
    entries = hashed_reviews.select(
        "review_id", F.inline(bucket_counts(F.col("term_counts")))
    )
    num_documents = hashed_reviews.agg(F.count("*")).scalar()
    idf = inverse_document_frequency(num_documents, F.col("count")).alias("idf")
    # Safe to broadcast: the bucket count is configured and does not grow with the data.
    bucket_idf = entries.groupBy("bucket").count().select("bucket", idf)
    return entries.join(F.broadcast(bucket_idf), "bucket").select(
        "review_id",
        "bucket",
        F.col("count").cast("int").alias("term_count"),
        (F.col("count") * F.col("idf")).alias("weight"),
    )


def compute_term_buckets(reviews: DataFrame, num_features: int) -> DataFrame:
    """Return each term with its ``occurrences`` and hash ``bucket``."""
    terms = (
        _explode_terms(reviews).groupBy("term").agg(F.count("*").alias("occurrences"))
    )
    hashed = hash_tokens(
        terms.withColumn("alone", F.array("term")), "alone", num_features
    )
    # Make the bucket non-nullable, or a later join would push a null check down to each occurrence.
    bucket = F.coalesce(bucket_counts(F.col("term_counts"))[0]["bucket"], F.lit(0))
    return hashed.select("term", "occurrences", bucket.alias("bucket"))


def count_bucket_collisions(reviews: DataFrame, num_features: int) -> DataFrame:
    """Return every hash bucket with its distinct term count and most frequent term."""
    terms = compute_term_buckets(reviews, num_features)
    bucket_stats = terms.groupBy("bucket").agg(
        F.count("*").alias("distinct_terms"),
        F.sum("occurrences").alias("occurrences"),
        F.min(F.struct(-F.col("occurrences"), "term"))["term"].alias("top_term"),
        (F.max("occurrences") / F.sum("occurrences")).alias("top_term_share"),
    )
    bucket_ids = reviews.sparkSession.range(num_features, numPartitions=1)
    all_buckets = bucket_ids.select(F.col("id").cast("int").alias("bucket"))
    joined = all_buckets.join(bucket_stats, "bucket", "left")
    return joined.fillna(0, subset=["distinct_terms", "occurrences"])


def compute_term_polarity(reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Compute each term's smoothed odds ratio of occurring in positive versus negative reviews."""
    non_neutral = reviews.where(is_non_neutral())
    aggregations = [
        F.count_if(is_positive()).alias("positive_reviews"),
        F.count_if(is_negative()).alias("negative_reviews"),
    ]
    by_term = _explode_distinct_terms(non_neutral, "rating").groupBy("term")
    counts, totals = _split_terms_and_totals(by_term.agg(*aggregations))
    totals = totals.select(F.struct("positive_reviews", "negative_reviews")).scalar()

    def odds(count_column: str) -> Column:
        return (F.col(count_column) + 1) / (
            totals[count_column] - F.col(count_column) + 1
        )

    frequent = counts.where(
        F.col("positive_reviews") + F.col("negative_reviews") >= min_reviews
    )
    return frequent.withColumn(
        "odds_ratio", odds("positive_reviews") / odds("negative_reviews")
    )


def find_complaint_terms(
    reviews: DataFrame, count: int = 5, min_reviews: int = 2
) -> DataFrame:
    """Find each product's top terms by TF-IDF, treating its negative reviews as one document."""
    negative = reviews.where(is_negative())
    term_counts, product_totals = _split_terms_and_totals(
        _explode_distinct_terms(negative, "parent_asin")
        .groupBy("parent_asin", "term")
        .agg(F.count("*").alias("review_count"))
    )
    products_per_term = term_counts.groupBy("term").agg(F.count("*").alias("products"))
    num_products = product_totals.agg(F.count("*")).scalar()
    frequent = term_counts.where(F.col("review_count") >= min_reviews)
    scored = lookup(
        frequent, {"term": products_per_term}, row_key=["parent_asin"]
    ).withColumn(
        "score",
        F.col("review_count")
        * inverse_document_frequency(num_products, F.col("products")),
    )
    top_terms = top_per_group(
        scored, ["parent_asin"], [score_sort_key("score").desc(), "term"], count
    )
    return top_terms.select("parent_asin", "rank", "term", "review_count", "score")


def find_frequent_terms(
    reviews: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find terms that make up at least ``min_share`` of the term occurrences per sentiment.

    Counts come from a fixed-size sketch and are accurate to within ``error`` times the total
    occurrences. Terms up to ``error`` below ``min_share`` may also be returned.
    """
    if not 0 < error < min_share:
        raise ValueError("error must be positive and below min_share")
    # With m counters the error is at most 3.5 / m of the total, which must stay below error / 2.
    top_k = F.lit(math.ceil(1 / (min_share - error)))
    num_counters = F.lit(math.ceil(8 / error))
    return (
        _explode_terms(reviews, sentiment_name().alias("sentiment"))
        .groupBy("sentiment")
        .agg(
            F.count("*").alias("uses"),
            F.call_function("approx_top_k", F.col("term"), top_k, num_counters).alias(
                "leaders"
            ),
        )
        .select(
            "sentiment", "uses", F.inline("leaders").alias("term", "approx_occurrences")
        )
        .where(F.col("approx_occurrences") >= F.col("uses") * (min_share - error / 2))
        .drop("uses")
    )
