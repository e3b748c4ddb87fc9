"""Model hyperparameters and run settings, validated on construction."""

from __future__ import annotations

from dataclasses import dataclass

DEFAULT_LIST_LENGTH = 5
MAX_LIST_LENGTH = 10
MIN_ACTIVE_REVIEWS = 3
SENTIMENT_WEIGHT = 0.3
TRAIN_RATIO = 0.8
SEED = 42


def require_count(name: str, value: int, low: int = 1, high: int | None = None) -> None:
    """Raise ValueError unless ``value`` is an integer between ``low`` and ``high``, inclusive."""
    is_integer = isinstance(value, int) and not isinstance(value, bool)
    if not is_integer or value < low or (high is not None and value > high):
        allowed_range = (
            f"of at least {low}" if high is None else f"from {low} to {high}"
        )
        raise ValueError(
            f"{name} must be a whole number {allowed_range}, got {value!r}"
        )


def require_fraction(name: str, value: float) -> None:
    """Raise ValueError unless ``value`` is between 0 and 1, inclusive."""
    if not 0 <= value <= 1:
        raise ValueError(f"{name} must lie between 0 and 1, got {value!r}")


@dataclass(frozen=True)
class SentimentSettings:
    """Hyperparameters for the sentiment classifier."""

    num_features: int = 1000
    max_iter: int = 100

    def __post_init__(self) -> None:
        require_count("num_features", self.num_features)
        require_count("max_iter", self.max_iter)


@dataclass(frozen=True, order=True)
class FactorSettings:
    """Hyperparameters for matrix factorization. Simpler models sort first."""

    rank: int = 5
    max_iter: int = 30
    reg_param: float = 0.2

    def __post_init__(self) -> None:
        require_count("rank", self.rank)
        require_count("max_iter", self.max_iter)
        if not self.reg_param > 0:
            raise ValueError(f"reg_param must be positive, got {self.reg_param!r}")


@dataclass(frozen=True, kw_only=True)
class RunSettings:
    """All settings that determine a run's output for a given input.

    Attributes:
        sample_size: Limit the run to the first N reviews; None uses all reviews.
        sentiment: Hyperparameters for the sentiment classifier.
        sentiment_weight: Weight of the text sentiment in the enhanced rating.
        min_ratings: Before training, drop users and then products with fewer ratings.
        factors: Candidate recommender hyperparameters; validation selects one if several are given.
        min_reviews: Minimum number of reviews a user needs to get recommendations.
        list_length: Number of recommendations per user.
        seed: Random seed for all data splits and for initializing the factorization.
    """

    sample_size: int | None = None
    sentiment: SentimentSettings = SentimentSettings()
    sentiment_weight: float = SENTIMENT_WEIGHT
    min_ratings: int = 1
    factors: tuple[FactorSettings, ...] = (FactorSettings(),)
    min_reviews: int = MIN_ACTIVE_REVIEWS
    list_length: int = DEFAULT_LIST_LENGTH
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.sample_size is not None:
            require_count("sample_size", self.sample_size)
        require_fraction("sentiment_weight", self.sentiment_weight)
        require_count("min_ratings", self.min_ratings)
        require_count("min_reviews", self.min_reviews)
        require_count("list_length", self.list_length, high=MAX_LIST_LENGTH)
        if not self.factors:
            raise ValueError("factors must hold at least one FactorSettings")
