"""The sparse user-product matrix and the dense indexes of its rows and columns.

Tables containing both users and products are keyed by ``kind`` and ``id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from starblend.functions.ratings import enhanced_rating
from starblend.operators.joins import lookup, prefilter_by_keys
from starblend.operators.ranking import with_position
from starblend.settings import SENTIMENT_WEIGHT

USER = "user"
PRODUCT = "product"
ID_COLUMNS = {USER: "user_id", PRODUCT: "parent_asin"}
ENTITY = ["kind", "id"]
PAIR = ["user_id", "parent_asin"]


def group_by_entity(ratings: DataFrame) -> GroupedData:
    """Group ratings by user and by product in a single pass."""
    entity_keys = [
        F.struct(F.lit(kind).alias("kind"), F.col(column).alias("id"))
        for kind, column in ID_COLUMNS.items()
    ]
    return ratings.select("*", F.inline(F.array(*entity_keys))).groupBy(*ENTITY)


def select_entity_kind(entities: DataFrame, kind: str, **columns: str) -> DataFrame:
    """Filter to users or products and alias ``id`` to that kind's id column.

    Pass additional columns to select as ``new_name="column"``.
    """
    aliased_cols = [F.col(column).alias(name) for name, column in columns.items()]
    filtered = entities.where(F.col("kind") == kind)
    return filtered.select(F.col("id").alias(ID_COLUMNS[kind]), *aliased_cols)


def to_entity_rows(df: DataFrame, kind: str) -> DataFrame:
    """Replace the id column with ``kind`` and ``id``; the inverse of ``select_entity_kind``."""
    other_cols = [name for name in df.columns if name != ID_COLUMNS[kind]]
    return df.select(
        F.lit(kind).alias("kind"), F.col(ID_COLUMNS[kind]).alias("id"), *other_cols
    )


def with_indexes_as_ids(ratings: DataFrame) -> DataFrame:
    """Replace ids with much smaller dense indexes, for jobs that treat ids as opaque keys."""
    return ratings.withColumns(
        {name: F.col(f"{kind}_index") for kind, name in ID_COLUMNS.items()}
    )


def review_counts(reviews: DataFrame) -> DataFrame:
    """Return the ``review_count`` for each user and product."""
    return group_by_entity(reviews).agg(F.count("*").alias("review_count"))


def _dense_index(position: Column) -> Column:
    """Cast a position to a 32-bit index, raising on overflow regardless of ANSI mode."""
    overflow_error = F.raise_error(
        "there are more users or products than 32-bit indexes"
    )
    return F.coalesce(position.try_cast("int"), overflow_error).alias("dense_index")


def id_mappings(reviews: DataFrame) -> DataFrame:
    """Assign a zero-based ``dense_index`` in id order, separately for users and products."""
    indexed = with_position(
        review_counts(reviews).select(*ENTITY), ["id"], restart_by="kind"
    )
    return indexed.select(*ENTITY, _dense_index(F.col("position")))


def new_id_mappings(mappings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return mappings for unmapped ids in ``reviews``, continuing from the existing indexes."""
    ids = review_counts(reviews).select(*ENTITY)
    new_ids = ids.join(prefilter_by_keys(mappings, ids, *ENTITY), ENTITY, "left_anti")
    offsets = F.broadcast(mappings.groupBy("kind").agg(F.count("*").alias("taken")))
    index = F.col("position") + F.coalesce("taken", F.lit(0))
    return (
        with_position(new_ids, ["id"], restart_by="kind")
        .join(offsets, "kind", "left")
        .select(*ENTITY, _dense_index(index))
    )


def rating_matrix(
    scored_reviews: DataFrame,
    mappings: DataFrame,
    sentiment_weight: float = SENTIMENT_WEIGHT,
) -> DataFrame:
    """Build one matrix entry per scored review whose user and product are both mapped."""
    index_tables = {
        "user_id": select_entity_kind(mappings, USER, user_index="dense_index"),
        "parent_asin": select_entity_kind(
            mappings, PRODUCT, product_index="dense_index"
        ),
    }
    return lookup(scored_reviews, index_tables).select(
        "review_id",
        *PAIR,
        "user_index",
        "product_index",
        "rating",
        "sentiment_score",
        enhanced_rating(weight=sentiment_weight).alias("enhanced_rating"),
    )
