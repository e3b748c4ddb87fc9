"""Text sentiment classifier trained on star ratings using hashed TF-IDF and logistic regression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starblend.functions.numeric import array_literal
from starblend.functions.ratings import is_non_neutral, sentiment_label
from starblend.functions.splits import train_or_test, uniform_draw
from starblend.functions.text import bucket_counts, with_term_counts
from starblend.operators.layout import repartition_if_small, coalesce_for_training
from starblend.session import run_in_parallel
from starblend.settings import SEED, SentimentSettings, require_count
from starblend.sources.files import Journal
from starblend.sources.scratch import materialize

NEUTRAL = "neutral"
# Fallback for texts the model cannot score.
DEFAULT_SCORE = 0.5


@dataclass(frozen=True)
class SentimentModel:
    """A fitted classifier stored as plain data: an IDF weight and a coefficient per hash bucket.

    Scoring runs in the JVM.
    """

    stop_words: Sequence[str]
    idf: Sequence[float]
    coefficients: Sequence[float]
    intercept: float

    def weights(self) -> Column:
        """Return an array of each bucket's per-token contribution to the positive log-odds."""
        return array_literal(
            [idf * coef for idf, coef in zip(self.idf, self.coefficients)]
        )

    def probability(self, term_counts_col: str = "term_counts") -> Column:
        """Return the positive-class probability for the given term counts; never null."""
        weights = self.weights()
        margin = F.aggregate(
            bucket_counts(F.col(term_counts_col)),
            F.lit(self.intercept),
            lambda acc, entry: acc + entry["count"] * weights[entry["bucket"]],
        )
        return F.coalesce(1 / (1 + F.exp(-margin)), F.lit(DEFAULT_SCORE))

    def score(self, reviews: DataFrame) -> DataFrame:
        """Add a ``sentiment_score`` for each ``text``. Also supports streaming DataFrames."""
        counts_df = with_term_counts(reviews, self.stop_words, len(self.idf))
        return counts_df.withColumn("sentiment_score", self.probability()).drop(
            "term_counts"
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as a new version in ``model_dir``."""
        versions = Journal(spark, model_dir)
        versions.write(len(versions), asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> SentimentModel:
        """Load the latest model version from ``model_dir``."""
        model_data = Journal(spark, model_dir).last()
        if model_data is None:
            raise FileNotFoundError(f"no sentiment model has been saved to {model_dir}")
        return cls(**model_data)


def sentiment_split(seed: int = SEED) -> Column:
    """Assign non-neutral ratings to 'train' or 'test', and the uninformative rest to 'neutral'."""
    return F.when(is_non_neutral(), train_or_test("sentiment", seed=seed)).otherwise(
        NEUTRAL
    )


def count_terms(
    reviews: DataFrame,
    stop_words: Sequence[str],
    settings: SentimentSettings = SentimentSettings(),
) -> DataFrame:
    """Replace ``text`` with ``term_counts`` and materialise, so text is tokenised only once."""
    counts_df = with_term_counts(
        repartition_if_small(reviews), stop_words, settings.num_features
    )
    return materialize(counts_df.drop("text"), "term-counts")


def fit_sentiment(
    counts_df: DataFrame,
    stop_words: Sequence[str],
    settings: SentimentSettings = SentimentSettings(),
) -> SentimentModel:
    """Fit IDF weights and coefficients on the non-neutral rows returned by ``count_terms``.

    If there are no such rows, the model scores every text as 0.5.
    """
    labelled = counts_df.where(is_non_neutral())
    examples = labelled.select("term_counts", sentiment_label().alias("label"))
    example_count = examples.count()
    if example_count == 0:
        zeros = [0.0] * settings.num_features
        return SentimentModel(list(stop_words), zeros, zeros, 0.0)

    idf_model = IDF(inputCol="term_counts", outputCol="features").fit(examples)
    features = idf_model.transform(coalesce_for_training(examples, example_count))
    lr_model = LogisticRegression(family="binomial", maxIter=settings.max_iter).fit(
        features
    )
    coefficients = lr_model.coefficients.toArray().tolist()
    return SentimentModel(
        list(stop_words), idf_model.idf.tolist(), coefficients, lr_model.intercept
    )


def score_out_of_fold(
    reviews: DataFrame,
    stop_words: Sequence[str],
    num_folds: int = 5,
    settings: SentimentSettings = SentimentSettings(),
) -> DataFrame:
    """Add each review's ``fold`` and a ``sentiment_score`` from a model fit on the other folds.

    Reviews for the same user-product pair share a fold to prevent label leakage from duplicates.
    """
    require_count("folds", num_folds, low=2)
    fold = F.floor(uniform_draw("fold", "user_id", "parent_asin") * num_folds).cast(
        "int"
    )
    counts_df = count_terms(reviews.withColumn("fold", fold), stop_words, settings)

    def score_fold(holdout_fold: int) -> Column:
        model = fit_sentiment(
            counts_df.where(F.col("fold") != holdout_fold), stop_words, settings
        )
        return F.when(F.col("fold") == holdout_fold, model.probability())

    scores = run_in_parallel(
        reviews.sparkSession, score_fold, range(num_folds), workers=num_folds
    )
    return counts_df.withColumn("sentiment_score", F.coalesce(*scores)).drop(
        "term_counts"
    )
