"""Column expressions for sentiment labels and sentiment-weighted star ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starblend.settings import SENTIMENT_WEIGHT

# Star scale bounds and the thresholds for negative and positive ratings.
MIN_STARS = 1.0
MAX_STARS = 5.0
MAX_NEGATIVE_RATING = 2.0
MIN_POSITIVE_RATING = 4.0


def is_positive(rating: str = "rating") -> Column:
    """Return true for ratings of four stars or more."""
    return F.col(rating) >= MIN_POSITIVE_RATING


def is_negative(rating: str = "rating") -> Column:
    """Return true for ratings of two stars or fewer."""
    return F.col(rating) <= MAX_NEGATIVE_RATING


def is_non_neutral(rating: str = "rating") -> Column:
    """True for ratings clear enough to teach the sentiment model; the others are neutral."""
    return is_negative(rating) | is_positive(rating)


def sentiment_label(rating: str = "rating") -> Column:
    """Return 1.0 for positive ratings and 0.0 for negative or neutral ratings."""
    return is_positive(rating).cast("double")


def sentiment_name(rating: str = "rating") -> Column:
    """Return the sentiment label as 'positive' or 'negative'."""
    return F.when(is_positive(rating), "positive").otherwise("negative")


def enhanced_rating(
    rating: str = "rating",
    score: str = "sentiment_score",
    weight: float = SENTIMENT_WEIGHT,
) -> Column:
    """Return the weighted mean of the rating and the sentiment score scaled by ``MAX_STARS``.

    The result is not clipped: a one-star review with a sentiment score of 0 yields 0.7.
    """
    return F.col(rating) * (1 - weight) + F.col(score) * MAX_STARS * weight


def clip_to_stars(prediction: Column) -> Column:
    """Clip a prediction to the star scale, preserving nulls."""
    clipped = F.greatest(F.least(prediction, F.lit(MAX_STARS)), F.lit(MIN_STARS))
    return F.when(prediction.isNotNull(), clipped)
