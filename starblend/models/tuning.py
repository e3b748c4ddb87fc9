"""Hyperparameter tuning for the recommender using grid search on a validation set."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame

from starblend.functions.splits import uniform_draw
from starblend.models.factorization import fit_factors
from starblend.models.metrics import prediction_errors
from starblend.operators.joins import FactTable
from starblend.session import run_in_parallel
from starblend.settings import SEED, FactorSettings

TUNING_TRAIN_RATIO = 0.75


def parameter_grid(
    ranks: Sequence[int] = (5, 8),
    max_iters: Sequence[int] = (20, 30),
    reg_params: Sequence[float] = (0.1, 0.2),
) -> tuple[FactorSettings, ...]:
    """Return every combination of the given hyperparameter values."""
    return tuple(
        FactorSettings(*values) for values in product(ranks, max_iters, reg_params)
    )


@dataclass(frozen=True)
class Trial:
    """Validation result for one configuration. RMSE is None if no row could be scored."""

    settings: FactorSettings
    validation_ratings: int
    validation_rmse: float | None


def run_trials(
    ratings: DataFrame,
    mappings: DataFrame,
    grid: Sequence[FactorSettings],
    seed: int = SEED,
) -> list[Trial]:
    """Fit each configuration on 75% of the training ratings and evaluate it on the rest.

    Configurations that differ only in ``max_iter`` each resume from the previous, shorter run.
    """
    is_train = uniform_draw("validation", "review_id", seed=seed) < TUNING_TRAIN_RATIO
    train_df = ratings.where(is_train)
    validation = FactTable(ratings.where(~is_train))

    def evaluate_group(group: set[FactorSettings]) -> list[Trial]:
        model, trials = None, []
        for settings in sorted(group):
            model = fit_factors(
                train_df, mappings, settings, seed, resume=model
            ).stored()
            errors = prediction_errors(model.predict(validation))
            trials.append(Trial(settings, errors.scored_ratings, errors.rmse))
        return trials

    groups = defaultdict(set)
    for settings in grid:
        groups[settings.rank, settings.reg_param].add(settings)
    results = run_in_parallel(ratings.sparkSession, evaluate_group, groups.values())
    trials_by_settings = {
        trial.settings: trial for trials in results for trial in trials
    }
    return [trials_by_settings[settings] for settings in grid]


def best_settings(trials: Sequence[Trial]) -> FactorSettings:
    """Return the settings with the lowest validation RMSE, preferring the simplest on ties."""

    def sort_key(trial: Trial) -> tuple[float, FactorSettings]:
        return (
            math.inf if trial.validation_rmse is None else trial.validation_rmse
        ), trial.settings

    return min(trials, key=sort_key).settings
