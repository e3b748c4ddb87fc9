"""Queries for review text tokenization, feature extraction and vocabulary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starblend.analytics import vocabulary
from starblend.functions.text import clean_text, with_terms, with_tokens
from starblend.models.sentiment import count_terms
from starblend.operators.layout import repartition_if_small
from starblend.queries.sql_parts import (
    CLEANED_TEXT,
    COMPLETE_CTE,
    TERM_OCCURRENCES_CTE,
    TOKENIZED_CTE,
)
from starblend.settings import SentimentSettings
from starblend.sources.inputs import Inputs


def _reviews_with_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return with_terms(repartition_if_small(inputs.reviews()), inputs.stop_words())


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize review text to lowercase letters and whitespace, including incomplete reviews."""
    reviews = repartition_if_small(
        Inputs(spark, data_dir).table("reviews", "review_id", "text")
    )
    return reviews.select("review_id", clean_text(F.col("text")).alias("cleaned_text"))


CLEANED_TEXT_SQL = f"SELECT review_id, {CLEANED_TEXT} AS cleaned_text FROM reviews"


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each review, returning the tokens before and after stop word removal."""
    inputs = Inputs(spark, data_dir)
    tokens = with_tokens(repartition_if_small(inputs.reviews()), inputs.stop_words())
    return tokens.select("review_id", "tokens", "filtered_tokens")


REVIEW_TOKENS_SQL = f"""
WITH {COMPLETE_CTE}, {TOKENIZED_CTE},
stop AS (SELECT coalesce(list(lower(word)), []) AS words FROM stop_words)
SELECT review_id, tokens,
       [token FOR token IN tokens IF NOT list_contains(words, token)] AS filtered_tokens
FROM tokenized, stop
"""


def hashed_tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashed TF-IDF features, with one row per review and non-empty hash bucket."""
    inputs = Inputs(spark, data_dir)
    term_counts = count_terms(
        inputs.reviews().select("review_id", "text"), inputs.stop_words()
    )
    return vocabulary.compute_tfidf_entries(term_counts)


def term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the occurrence count, document frequency and IDF of every term."""
    return vocabulary.compute_term_frequencies(_reviews_with_terms(spark, data_dir))


TERM_FREQUENCIES_SQL = f"""
WITH {TERM_OCCURRENCES_CTE}
SELECT term, count(*) AS occurrences, count(DISTINCT review_id) AS review_count,
       ln(((SELECT count(*) FROM complete) + 1) / (count(DISTINCT review_id) + 1)) AS idf
FROM uses GROUP BY term
"""


def term_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sentiment lexicon from each term's odds ratio in positive vs. negative reviews."""
    return vocabulary.compute_term_polarity(_reviews_with_terms(spark, data_dir))


TERM_POLARITY_SQL = f"""
WITH {TERM_OCCURRENCES_CTE}, totals AS (
    SELECT count(*) FILTER (rating >= 4) AS positives, count(*) FILTER (rating <= 2) AS negatives
    FROM complete
), terms AS (
    SELECT term, count(DISTINCT review_id) FILTER (rating >= 4) AS p,
           count(DISTINCT review_id) FILTER (rating <= 2) AS n
    FROM uses GROUP BY term)
SELECT term, p AS positive_reviews, n AS negative_reviews,
       ((p + 1) / (positives - p + 1)) / ((n + 1) / (negatives - n + 1)) AS odds_ratio
FROM terms, totals WHERE p + n >= 5
"""


def product_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most distinctive terms in each product's negative reviews."""
    return vocabulary.find_complaint_terms(_reviews_with_terms(spark, data_dir))


COMPLAINT_TERMS_SQL = f"""
WITH {TERM_OCCURRENCES_CTE}, mentions AS (
    SELECT parent_asin, term, count(DISTINCT review_id) AS review_count,
           count(*) OVER (PARTITION BY term) AS products
    FROM uses WHERE rating <= 2 GROUP BY parent_asin, term
), total AS (SELECT count(DISTINCT parent_asin) AS all_products FROM complete WHERE rating <= 2),
scored AS (
    SELECT *, review_count * ln((all_products + 1) / (products + 1)) AS score
    FROM mentions, total WHERE review_count >= 2)
SELECT parent_asin,
       row_number() OVER (PARTITION BY parent_asin ORDER BY round(score, 9) DESC, term)::INT
           AS rank,
       term, review_count, score
FROM scored QUALIFY rank <= 5
"""


def hash_bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of colliding terms and the dominant term for each hash bucket."""
    reviews = _reviews_with_terms(spark, data_dir)
    return vocabulary.count_bucket_collisions(reviews, SentimentSettings().num_features)


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent terms in positive and in negative reviews using a sketch."""
    return vocabulary.find_frequent_terms(_reviews_with_terms(spark, data_dir))
