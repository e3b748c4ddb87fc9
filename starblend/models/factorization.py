"""Non-negative matrix factorisation of enhanced ratings by alternating least squares (ALS)."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starblend.functions.numeric import array_literal, dot, is_finite
from starblend.functions.splits import TEST, train_or_test, uniform_draw
from starblend.models.matrix import (
    ID_COLUMNS,
    PRODUCT,
    USER,
    to_entity_rows,
    select_entity_kind,
)
from starblend.operators.alternating import LEFT, RIGHT, Checkpoint, factorize
from starblend.operators.joins import FactTable
from starblend.operators.least_squares import solve_nnls, normal_equations
from starblend.settings import SEED, FactorSettings
from starblend.sources.scratch import materialize

_OPPOSITE_KIND = {USER: PRODUCT, PRODUCT: USER}


def rating_split(seed: int = SEED) -> Column:
    """Assign each rating to 'train' or 'test'.

    Non-finite ratings always go to 'test', since training on them would corrupt every factor.
    """
    return F.when(
        is_finite(F.col("rating")), train_or_test("ratings", seed=seed)
    ).otherwise(TEST)


@dataclass(frozen=True)
class FactorModel:
    """Latent ``factors`` of trained users and products, keyed by ``user_id`` and ``parent_asin``."""

    users: DataFrame
    products: DataFrame
    settings: FactorSettings

    @classmethod
    def from_table(cls, table: DataFrame, settings: FactorSettings) -> FactorModel:
        """Build a model from a table with ``kind``, ``id`` and ``factors`` columns."""
        trained = table.where(F.isnotnull("factors"))
        users, products = (
            select_entity_kind(trained, kind, factors="factors")
            for kind in (USER, PRODUCT)
        )
        return cls(users, products, settings)

    def to_table(self) -> DataFrame:
        """Return all vectors as a table with ``kind``, ``id`` and ``factors`` columns."""
        return to_entity_rows(self.users, USER).unionByName(
            to_entity_rows(self.products, PRODUCT)
        )

    def stored(self) -> FactorModel:
        """Return a materialised copy of the model to avoid recomputation."""
        return FactorModel.from_table(
            materialize(self.to_table(), "factors"), self.settings
        )

    def vectors(self, kind: str) -> DataFrame:
        """Return the user or product vectors, depending on ``kind``."""
        return self.users if kind == USER else self.products

    def with_vectors(self, kind: str, vectors: DataFrame) -> FactorModel:
        """Return a copy of the model with its user or product vectors replaced."""
        vectors = vectors.select(ID_COLUMNS[kind], "factors")
        return (
            replace(self, users=vectors)
            if kind == USER
            else replace(self, products=vectors)
        )

    def predict(self, pairs: FactTable) -> DataFrame:
        """Add the unclipped ``prediction``, which is null for cold-start users or products."""
        # The vector joined first is shuffled with every row. Join products first, because their
        # vectors repeat and therefore compress well.
        factor_tables = {
            ID_COLUMNS[kind]: self.vectors(kind).withColumnRenamed(
                "factors", f"{kind}_factors"
            )
            for kind in (PRODUCT, USER)
        }
        prediction = dot("user_factors", "product_factors").alias("prediction")
        return pairs.lookup(factor_tables, "left").select(
            *pairs.rows.columns, prediction
        )

    def typical_product(self) -> Column:
        """Return the mean product vector, used as the default for products with no ratings."""
        rank = self.settings.rank
        means = self.products.agg(
            *(F.avg(F.col("factors")[i]) for i in range(rank))
        ).first()
        return array_literal(
            [1 / math.sqrt(rank) if mean is None else mean for mean in means]
        )

    def equations(
        self, kind: str, ratings: FactTable, fallback: Column | None = None
    ) -> DataFrame:
        """Build the normal equations per user or product, holding the other kind's vectors fixed.

        Ratings with no matching fixed vector use ``fallback``, or are dropped if it is None.
        """
        fixed_factors = {
            ID_COLUMNS[_OPPOSITE_KIND[kind]]: self.vectors(_OPPOSITE_KIND[kind])
        }
        if fallback is None:
            joined = ratings.lookup(fixed_factors)
        else:
            joined = ratings.lookup(fixed_factors, "left")
            joined = joined.withColumn("factors", F.coalesce("factors", fallback))
        key_cols = [ID_COLUMNS[kind]]
        return normal_equations(
            joined, key_cols, "factors", "enhanced_rating", self.settings.rank
        )

    def solve(
        self, kind: str, ratings: FactTable, fallback: Column | None = None
    ) -> DataFrame:
        """Run one ALS half-step and return ``factors`` and ``observations`` for ``kind``."""
        solution = solve_nnls(self.settings.reg_param).alias("factors")
        equations = self.equations(kind, ratings, fallback)
        return equations.select(ID_COLUMNS[kind], "observations", solution)


def initial_factors(rank: int, seed: int = SEED) -> Column:
    """Generate pseudorandom initial factors determined only by ``user_id`` and the seed."""
    return F.array(
        *(uniform_draw(f"start-{i}", "user_id", seed=seed) for i in range(rank))
    )


def fit_factors(
    ratings: DataFrame,
    mappings: DataFrame,
    settings: FactorSettings = FactorSettings(),
    seed: int = SEED,
    blocks: int | None = None,
    resume: FactorModel | None = None,
    checkpoint: Checkpoint | None = None,
) -> FactorModel:
    """Fit all given rows of a rating matrix. Repeated pairs are separate observations.

    Each iteration solves the products and then the users. Neither the size of the data, nor its
    layout, nor the number of ``blocks`` changes the model by more than rounding.

    ``resume`` is the same fit with fewer iterations, which then need not be run again.
    ``checkpoint`` keeps the progress within this fit; see ``factorize``.
    """
    users = _select_indexes(mappings, USER)
    completed_iters = 0
    if resume is None:
        initial_df = users.withColumn("start", initial_factors(settings.rank, seed))
    else:
        initial_df = users.join(
            resume.users.withColumnRenamed("factors", "start"), "user_id"
        )
        completed_iters = resume.settings.max_iter
    run_settings = replace(settings, max_iter=settings.max_iter - completed_iters)
    model = _fit_als(
        ratings, initial_df, PRODUCT, mappings, run_settings, blocks, checkpoint
    )
    return replace(model, settings=settings)


def continue_fit(
    model: FactorModel, ratings: DataFrame, mappings: DataFrame, iterations: int
) -> FactorModel:
    """Warm-start more iterations from a model's product factors, solving for users first.

    ``ratings`` may include new users and products. New products start at the mean product vector.
    """
    products = _select_indexes(mappings, PRODUCT).join(
        model.products, "parent_asin", "left"
    )
    initial_df = products.withColumn(
        "start", F.coalesce("factors", model.typical_product())
    )
    settings = replace(model.settings, max_iter=iterations)
    return replace(
        _fit_als(ratings, initial_df, USER, mappings, settings), settings=model.settings
    )


def _select_indexes(mappings: DataFrame, kind: str) -> DataFrame:
    return select_entity_kind(mappings, kind, index="dense_index")


def _fit_als(
    ratings: DataFrame,
    initial_df: DataFrame,
    first: str,
    mappings: DataFrame,
    settings: FactorSettings,
    blocks: int | None = None,
    checkpoint: Checkpoint | None = None,
) -> FactorModel:
    """Run ALS on dense indexes, starting with the ``first`` kind, then map indexes back to ids."""
    sides = {first: LEFT, _OPPOSITE_KIND[first]: RIGHT}
    index_cols = (F.col(f"{kind}_index").alias(side) for kind, side in sides.items())
    observations = ratings.select(*index_cols, F.col("enhanced_rating").alias("value"))
    initial_df = initial_df.select(F.col("index").alias(RIGHT), "start")
    vectors = factorize(observations, settings, blocks, initial_df, checkpoint)

    def restore_ids(kind: str) -> DataFrame:
        side_vectors = vectors.where(F.col("side") == sides[kind])
        joined = side_vectors.join(_select_indexes(mappings, kind), "index")
        return joined.select(ID_COLUMNS[kind], "factors")

    return FactorModel(restore_ids(USER), restore_ids(PRODUCT), settings)
