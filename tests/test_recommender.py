import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starblend import FactorSettings, Run, RunSettings, SentimentSettings
from starblend.models.factorization import (
    continue_fit,
    fit_factors,
    rating_split,
    initial_factors,
)
from starblend.models.tuning import Trial, best_settings, parameter_grid
from starblend.operators import alternating
from starblend.operators.joins import FactTable
from starblend.session import run_in_parallel
from tests.brute_force import assert_same_rows, ridge_non_negative, rmse


def test_infinite_ratings_are_excluded_from_training(spark):
    df = spark.range(50).select(
        F.col("id").alias("review_id"), F.lit(math.inf).alias("rating")
    )
    assert df.select(rating_split()).distinct().collect() == [("test",)]


def test_als_half_step_reproduces_trained_user_factors(odd):
    run = odd.run()
    actual = run.model.solve("user", FactTable(run.training_ratings)).drop(
        "observations"
    )
    assert_same_rows(actual.collect(), odd.user_factors.items(), tolerance=1e-4)


def test_warm_start_reduces_training_objective(odd):
    run = odd.run()
    ratings = run.training_ratings.toPandas()

    def compute_loss(model):
        user_factors = np.array(list(ratings.user_id.map(dict(model.users.collect()))))
        product_factors = np.array(
            list(ratings.parent_asin.map(dict(model.products.collect())))
        )
        errors = (user_factors * product_factors).sum(axis=1) - ratings.enhanced_rating
        return (errors**2).sum() + 0.2 * (
            (user_factors**2).sum() + (product_factors**2).sum()
        )

    base = fit_factors(
        run.training_ratings, run.mappings, FactorSettings(max_iter=1)
    ).stored()
    assert compute_loss(
        continue_fit(base, run.training_ratings, run.mappings, 2)
    ) < compute_loss(base)


def test_factors_match_reference_als_for_any_partitioning(odd):
    run = odd.run()
    ratings = run.training_ratings.toPandas()
    assert (ratings.parent_asin == "p0").mean() > 0.3
    user_factors = dict(
        run.training_ratings.select("user_id", initial_factors(5)).collect()
    )

    def solve(key_col, fixed_col, factors):
        return {
            key: list(
                ridge_non_negative(
                    np.array([*rows[fixed_col].map(factors)]), rows.y, 0.2
                )
            )
            for key, rows in ratings.assign(y=ratings.enhanced_rating).groupby(key_col)
        }

    for _ in range(30):
        product_factors = solve("parent_asin", "user_id", user_factors)
        user_factors = solve("user_id", "parent_asin", product_factors)

    def fit(blocks):
        return fit_factors(
            run.training_ratings.repartition(blocks), run.mappings, blocks=blocks
        )

    for model in (run.model, *run_in_parallel(odd.spark, fit, (2, 5))):
        assert_same_rows(model.users.collect(), user_factors.items(), tolerance=1e-7)
        assert_same_rows(
            model.products.collect(), product_factors.items(), tolerance=1e-7
        )


def test_small_matrix_is_still_partitioned_into_blocks(spark, monkeypatch):
    original_iterate = alternating._iterate
    block_counts = []

    def iterate_spy(left, right, *args):
        block_counts.extend([left.count(), right.count()])
        return original_iterate(left, right, *args)

    monkeypatch.setattr(alternating, "_iterate", iterate_spy)
    keys = ("int(id % 20) AS left", "int(id % 21) AS right")
    observations = spark.range(100).selectExpr(
        *keys, "3D AS value", "array(1D, 0.5D) AS start"
    )
    assert (
        alternating.factorize(observations, FactorSettings(rank=2, max_iter=2)).count()
        == 41
    )
    assert block_counts == [2, 2]


def test_skewed_row_and_column_are_balanced_across_blocks(spark):
    keys = ("int(IF(id % 3 = 0, 0, id)) AS left", "int(IF(id % 3 = 1, 0, id)) AS right")
    assigned_df = alternating._assign_blocks(
        spark.range(60_000).selectExpr(*keys), 30, piece=1000
    )
    for side in ("left_block", "right_block"):
        assert (
            max(count for _, count in assigned_df.groupBy(side).count().collect())
            < 1.3 * 2000
        )


def test_holdout_rows_do_not_leak_into_hyperparameter_tuning(odd):
    grid = parameter_grid(ranks=(2, 3), max_iters=(2,), reg_params=(0.2,))
    settings = RunSettings(sentiment=SentimentSettings(max_iter=3), factors=grid)
    base, altered = (Run(odd.spark, odd.folder, settings=settings) for _ in range(2))
    inverted_test_rating = F.expr(
        "IF(split = 'test', 6 - enhanced_rating, enhanced_rating)"
    )
    altered.ratings = base.ratings.withColumn("enhanced_rating", inverted_test_rating)
    errors = [
        [trial.validation_rmse for trial in run.trials] for run in (base, altered)
    ]
    assert (
        errors[0] == pytest.approx(errors[1])
        and altered.model.settings == base.model.settings
    )
    assert_same_rows(
        altered.model.to_table().collect(), base.model.to_table().collect()
    )
    assert altered.test_errors.rmse != pytest.approx(base.test_errors.rmse)


def test_tuning_breaks_ties_with_simpler_settings():
    rank_2, rank_5, rank_8 = parameter_grid(
        ranks=(2, 5, 8), max_iters=(20,), reg_params=(0.1,)
    )
    trials = [Trial(rank_8, 9, 1.0), Trial(rank_5, 9, 1.0), Trial(rank_2, 0, None)]
    assert best_settings(trials) == rank_5
