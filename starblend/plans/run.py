"""End-to-end pipeline from reviews to recommendations, built lazily in stages."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import asdict, astuple
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starblend.analytics import catalog, list_quality, overview
from starblend.analytics.graph import filter_by_min_ratings
from starblend.analytics.recommendations import recommend
from starblend.analytics.sentiment import build_product_profiles
from starblend.analytics.serving import serving_lists, with_product_metadata
from starblend.functions.ratings import enhanced_rating
from starblend.functions.splits import TEST, TRAIN, in_split
from starblend.models.factorization import FactorModel, fit_factors, rating_split
from starblend.models.matrix import PRODUCT, USER, id_mappings, rating_matrix
from starblend.models.metrics import area_under_roc, prediction_errors
from starblend.models.sentiment import (
    SentimentModel,
    count_terms,
    fit_sentiment,
    sentiment_split,
)
from starblend.models.tuning import Trial, best_settings, run_trials
from starblend.operators.joins import FactTable
from starblend.operators.layout import create_small_df
from starblend.plans.stages import Stage, StageLog
from starblend.settings import FactorSettings, RunSettings
from starblend.sources.files import Journal
from starblend.sources.inputs import REQUIRED_COLUMNS, Inputs, is_complete
from starblend.sources.scratch import materialize, scratch_path


class Run:
    """The models and tables of one pipeline run over a data directory or an ``Inputs`` instance.

    Accessing a model or table builds only the stages it depends on: 'sentiment', 'matrix',
    'recommender' and 'recommend'. Each stage persists its output in ``run_dir``, and later runs in
    that directory reuse it unless its input files or settings have changed. Without a ``run_dir``,
    stage output lasts only for the lifetime of the Spark application.
    """

    def __init__(
        self,
        spark: SparkSession,
        data: str | Inputs,
        run_dir: str | None = None,
        settings: RunSettings = RunSettings(),
        before_finish: Callable[[str], None] | None = None,
    ):
        self.spark = spark
        self.inputs = Inputs(spark, data) if isinstance(data, str) else data
        self.settings = settings
        self.log = StageLog(spark, run_dir or scratch_path(spark, "run"), before_finish)
        self._can_restart = bool(run_dir)

    # Inputs

    @cached_property
    def _review_source(self) -> tuple[str, DataFrame]:
        # Fingerprint before listing files, so a file added in between changes the next fingerprint.
        return self.inputs.fingerprint("reviews"), self.inputs.raw_reviews()

    @cached_property
    def _catalog_source(self) -> tuple[str, DataFrame]:
        return self.inputs.fingerprint("product_meta"), self.inputs.catalog()

    @cached_property
    def raw_reviews(self) -> DataFrame:
        """The run's input reviews, including incomplete ones."""
        (_, reviews), sample_size = self._review_source, self.settings.sample_size
        return reviews if sample_size is None else catalog.head(reviews, sample_size)

    @cached_property
    def reviews(self) -> DataFrame:
        """The complete reviews, including their text."""
        return self.raw_reviews.where(is_complete())

    @cached_property
    def titles(self) -> DataFrame:
        """One title per product."""
        return catalog.product_titles(self._catalog_source[1])

    # Sentiment

    @cached_property
    def _sentiment(self) -> Stage:
        settings = self.settings
        stop_words = self.inputs.stop_words()

        def build(stage: Stage) -> None:
            reviews = self.reviews.select("review_id", *REQUIRED_COLUMNS)
            features = count_terms(reviews, stop_words, settings.sentiment)
            features = features.withColumn("split", sentiment_split(settings.seed))
            model = fit_sentiment(
                features.where(in_split(TRAIN)), stop_words, settings.sentiment
            )
            model.save(self.spark, stage.path("model"))
            scored = features.withColumn("sentiment_score", model.probability())
            stage.save("scored", scored.drop("term_counts"))

        versions = (
            self._review_source[0],
            hashlib.sha256(ascii(stop_words).encode()).hexdigest(),
        )
        cache_key = (versions, settings.sample_size, settings.sentiment, settings.seed)
        return self.log.run("sentiment", cache_key, build)

    @cached_property
    def scored(self) -> DataFrame:
        """The complete reviews without text, with their ``split`` and ``sentiment_score``."""
        return self._sentiment.table("scored")

    @cached_property
    def sentiment_model(self) -> SentimentModel:
        """The text classifier, loaded from the 'sentiment' stage output."""
        return SentimentModel.load(self.spark, self._sentiment.path("model"))

    @cached_property
    def sentiment_auc(self) -> float | None:
        """The classifier's area under the ROC curve on the test split."""
        return area_under_roc(self.scored.where(in_split(TEST)))

    def score_new(self, reviews: DataFrame) -> DataFrame:
        """Score and deduplicate the complete reviews in a batch or stream; add enhanced ratings."""
        # Deduplicate after scoring: scoring a few duplicates is cheaper than shuffling all text.
        scored = (
            self.sentiment_model.score(reviews)
            .drop("text")
            .dropDuplicates(["review_id"])
        )
        blended_rating = enhanced_rating(weight=self.settings.sentiment_weight)
        return scored.withColumn("enhanced_rating", blended_rating)

    # Matrix

    @cached_property
    def _matrix(self) -> Stage:
        weight = self.settings.sentiment_weight

        def build(stage: Stage) -> None:
            mappings = stage.save("mappings", id_mappings(self.scored))
            stage.save("ratings", rating_matrix(self.scored, mappings, weight))

        return self.log.run("matrix", (self._sentiment.execution, weight), build)

    @cached_property
    def mappings(self) -> DataFrame:
        """Mappings from user and product ids to dense indexes."""
        return self._matrix.table("mappings")

    @cached_property
    def matrix_size(self) -> Row:
        """The rating matrix dimensions: ``num_users`` and ``num_products``."""
        return self.mappings.agg(
            F.count_if(F.col("kind") == USER).alias("num_users"),
            F.count_if(F.col("kind") == PRODUCT).alias("num_products"),
        ).first()

    @cached_property
    def ratings(self) -> DataFrame:
        """The entries of the rating matrix, each with its ``split`` for the recommender."""
        return self._matrix.table("ratings").withColumn(
            "split", rating_split(self.settings.seed)
        )

    @cached_property
    def training_ratings(self) -> DataFrame:
        """The ratings used to train the recommender."""
        min_ratings = self.settings.min_ratings
        if min_ratings == 1:
            return self.ratings.where(in_split(TRAIN))
        filtered = filter_by_min_ratings(self.ratings, min_ratings, min_ratings)
        return materialize(filtered.where(in_split(TRAIN)), "training-ratings")

    # Recommender

    @cached_property
    def _recommender(self) -> Stage:
        grid = self.settings.factors
        seed = self.settings.seed
        cache_key = (self._matrix.execution, self.settings.min_ratings, grid, seed)

        def build(stage: Stage) -> None:
            training = self.training_ratings
            trials = (
                run_trials(training, self.mappings, grid, seed) if len(grid) > 1 else []
            )
            params = best_settings(trials) if trials else grid[0]

            def checkpoint_step(
                progress: object, build_df: Callable[[], DataFrame]
            ) -> DataFrame:
                return self.log.checkpoint(
                    "recommender", (cache_key, params, progress), build_df
                )

            checkpoint = checkpoint_step if self._can_restart else None
            model = fit_factors(
                training, self.mappings, params, seed, checkpoint=checkpoint
            )
            stage.save("factors", model.to_table())
            stage.facts.update(
                settings=asdict(params), trials=[astuple(trial) for trial in trials]
            )

        return self.log.run("recommender", cache_key, build)

    @cached_property
    def model(self) -> FactorModel:
        """The trained recommender, loaded from the 'recommender' stage output."""
        settings = FactorSettings(**self._recommender.facts["settings"])
        return FactorModel.from_table(self._recommender.table("factors"), settings)

    @cached_property
    def trials(self) -> list[Trial]:
        """Validation results from hyperparameter tuning; empty if there was only one candidate."""
        records = self._recommender.facts["trials"]
        return [
            Trial(FactorSettings(*settings), *result) for settings, *result in records
        ]

    @cached_property
    def test_predictions(self) -> DataFrame:
        """The test ratings with their ``prediction``, which is null for ids unseen in training."""
        return self.model.predict(FactTable(self.ratings.where(in_split(TEST))))

    @cached_property
    def test_errors(self) -> Row:
        """Test error metrics for the recommender and a baseline that predicts the training mean."""
        mean = self.training_ratings.agg(F.avg("enhanced_rating")).first()[0]
        return prediction_errors(self.test_predictions, baseline=mean)

    def model_info(self) -> DataFrame:
        """Return one row with the recommender's hyperparameters, dataset sizes and test error."""
        errors = self.test_errors
        total_count, test_count = self.ratings.agg(
            F.count("*"), F.count_if(in_split(TEST))
        ).first()
        sizes = (
            *self.matrix_size,
            total_count,
            self.training_ratings.count(),
            test_count,
        )
        metrics = (errors.scored_ratings, errors.rmse, errors.baseline_rmse)
        return create_small_df(
            self.spark,
            [("ALS", *astuple(self.model.settings), *sizes, *metrics)],
            "model_type string, rank int, max_iter int, reg_param double, num_users bigint, "
            "num_products bigint, num_ratings bigint, train_ratings bigint, test_ratings bigint, "
            "scored_ratings bigint, rmse double, baseline_rmse double",
        )

    # Recommendations

    @cached_property
    def active_users(self) -> DataFrame:
        """The users eligible for recommendations, with their ``review_count``."""
        users = overview.active_users(self.scored, self.settings.min_reviews)
        return users.select("user_id", "review_count")

    @cached_property
    def _recommend(self) -> Stage:
        list_length = self.settings.list_length

        def build(stage: Stage) -> None:
            stage.save(
                "lists",
                recommend(self.model, self.active_users, self.ratings, list_length),
            )

        cache_key = (
            self._recommender.execution,
            self.settings.min_reviews,
            list_length,
        )
        return self.log.run("recommend", cache_key, build)

    @cached_property
    def recommendations(self) -> DataFrame:
        """Recommendations for every active user known to the model."""
        return self._recommend.table("lists")

    @cached_property
    def origin(self) -> str:
        """A lineage id shared only by runs with identical recommendations and product metadata."""
        return f"{self._recommend.execution} {self._catalog_source[0]}"

    @cached_property
    def serving_lists(self) -> DataFrame:
        """Maximum-length recommendation lists for all known users, precomputed for serving."""

        def build(stage: Stage) -> None:
            users = self.scored.select("user_id").distinct()
            stage.save("lists", serving_lists(self.model, users, self.scored))

        return self.log.run("serve", self._recommender.execution, build).table("lists")

    @cached_property
    def product_facts(self) -> DataFrame:
        """Display metadata for each product: ``product_title`` and mean ``sentiment_score``."""
        sentiment = build_product_profiles(self.scored).select(
            "parent_asin", "sentiment_score"
        )
        return materialize(
            catalog.with_display_title(sentiment, self.titles), "product-facts"
        )

    def describe(self, recommendations: DataFrame) -> DataFrame:
        """Enrich recommendations with each product's title and sentiment score for display."""
        return with_product_metadata(
            recommendations, self.product_facts, ["user_id"]
        ).select(
            "user_id",
            "rank",
            "product_id",
            "product_title",
            "predicted_rating",
            "sentiment_score",
        )

    def recommend_for(
        self, user_ids: Sequence[str], count: int | None = None
    ) -> DataFrame:
        """Return enriched recommendations for these users, active or not. Omit unknown users."""
        users = create_small_df(
            self.spark, [(user_id,) for user_id in user_ids], "user_id string"
        )
        count = self.settings.list_length if count is None else count
        return self.describe(recommend(self.model, users, self.ratings, count))

    @cached_property
    def summary(self) -> DataFrame:
        """A single row of dataset, sentiment, matrix and recommendation statistics."""
        rec_stats = list_quality.summarize_recommendations(self.recommendations).first()
        labels = overview.compute_label_stats(self.scored).first()
        n_users, n_products = self.matrix_size
        rated_pairs = (
            self.ratings.select("user_index", "product_index").distinct().count()
        )
        sparsity = 1 - rated_pairs / (n_users * n_products) if rated_pairs else None
        sizes = (labels.total_reviews, n_users, n_products)
        sentiment = (
            labels.positive_reviews,
            labels.negative_reviews,
            labels.positive_ratio,
        )
        return create_small_df(
            self.spark,
            [
                (
                    *sizes,
                    *sentiment,
                    n_users,
                    n_products,
                    sparsity,
                    self.sentiment_auc,
                    *rec_stats,
                )
            ],
            "total_reviews bigint, unique_users bigint, unique_products bigint, "
            "positive_reviews bigint, negative_reviews bigint, positive_ratio double, "
            "matrix_users bigint, matrix_products bigint, matrix_sparsity double, "
            "sentiment_auc double, total_recommendations bigint, avg_predicted_rating double",
        )


class PinnedRun(Run):
    """A run pinned to a streaming table, unaffected by later changes to the inputs.

    The first stage's execution id and location are recorded in ``table_dir``. All downstream stages
    derive from that execution.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table_dir: str,
        run_dir: str | None = None,
    ):
        self._pin = Journal(spark, f"{table_dir}/_model")
        self._run_dir = (
            (self._pin.last() or {}).get("run_dir") or run_dir or f"{table_dir}/run"
        )
        super().__init__(spark, data_dir, self._run_dir)

    @cached_property
    def _sentiment(self) -> Stage:
        if not len(self._pin):
            stage = super()._sentiment
            output = {"execution": stage.execution, "schemas": stage.schemas}
            self._pin.write(0, {"run_dir": self._run_dir, **output})
        return Stage(self.spark, **self._pin.read(0))


class StagedRun(Run):
    """A run whose initial 'load' stage snapshots both inputs for the downstream stages."""

    @cached_property
    def _load(self) -> Stage:
        inputs = self.inputs
        limit = self.settings.sample_size

        def get_versions() -> list[str]:
            return [inputs.fingerprint("reviews"), inputs.fingerprint("product_meta")]

        def build(stage: Stage) -> None:
            reviews = inputs.raw_reviews()
            products = inputs.catalog()
            stage.save(
                "reviews", reviews if limit is None else catalog.head(reviews, limit)
            )
            stage.save("catalog", products)
            # If the inputs changed during the copy, the snapshot must not match any source version.
            stage.facts["versions"] = (
                before if get_versions() == before else [stage.execution] * 2
            )

        before = get_versions()
        return self.log.run("load", (before, limit), build)

    @cached_property
    def _review_source(self) -> tuple[str, DataFrame]:
        return self._load.facts["versions"][0], self._load.table("reviews")

    @cached_property
    def _catalog_source(self) -> tuple[str, DataFrame]:
        return self._load.facts["versions"][1], self._load.table("catalog")

    def finish(self) -> dict[str, DataFrame]:
        """Build every stage in order and return the main table of each."""
        return {
            "load": self.reviews,
            "sentiment": self.scored,
            "matrix": self.ratings,
            "recommender": self.model.to_table(),
            "recommend": self.recommendations,
        }

    def progress(self) -> DataFrame:
        """Finish the run and return each stage's successful attempt, start count and row count."""
        stages = [
            (
                name,
                self.log.events(name, "finished")[-1]["attempt"],
                len(self.log.events(name, "started")),
                table.count(),
            )
            for name, table in self.finish().items()
        ]
        schema = (
            "stage string, finished_in_attempt int, times_started int, row_count bigint"
        )
        return create_small_df(self.spark, stages, schema)
