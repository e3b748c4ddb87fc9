"""Select each user's top unseen products from a global ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starblend.operators.joins import lookup
from starblend.operators.ranking import Order, with_position
from starblend.settings import require_count

PAGE_SIZE = 4096


def first_unseen(
    users: DataFrame,
    products: DataFrame,
    order: Order,
    seen: DataFrame,
    count: int,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the first ``count`` products in ``order`` that each user has not seen.

    For a user who has seen d products, only the first ``count`` + d positions need checking, so the
    cost scales with input and output size rather than users times products. Positions are split
    into pages, which bounds array sizes and avoids skew from users who have seen most products.

    Args:
        users: One row per ``user_id``.
        products: One row per ``parent_asin``. Other columns are passed through.
        order: Sort order for ``products``. Must not have ties.
        seen: Distinct pairs of ``user_id`` and ``parent_asin``. Read more than once.

    Returns:
        ``user_id``, a 1-based ``rank``, and the columns of ``products``.
    """
    require_count("count", count)
    ranking = with_position(products, order)
    positions = {"parent_asin": ranking.select("parent_asin", "position")}
    seen_by_page = (
        lookup(seen, positions, row_key=["user_id"])
        .groupBy("user_id", F.floor(F.col("position") / page_size).alias("page"))
        .agg(F.collect_list("position").alias("taken"))
    )
    last_page = F.floor((F.coalesce("count", F.lit(0)) + count - 1) / page_size)
    pages = (
        users.select("user_id")
        .join(seen.groupBy("user_id").count(), "user_id", "left")
        .select("user_id", F.explode(F.sequence(F.lit(0), last_page)).alias("page"))
    )

    start = F.col("page") * page_size
    excluded = F.coalesce("taken", F.array())
    candidates = F.sequence(
        start, start + F.least(F.size(excluded) + count, F.lit(page_size)) - 1
    )
    running_window = Window.partitionBy("user_id").orderBy("page")
    unseen_positions = (
        pages.join(seen_by_page, ["user_id", "page"], "left")
        .withColumn("free", F.slice(F.array_except(candidates, excluded), 1, count))
        .withColumn(
            "earlier", F.sum(F.size("free")).over(running_window) - F.size("free")
        )
        .select("user_id", "earlier", F.posexplode("free").alias("offset", "position"))
        .withColumn("rank", F.col("earlier") + F.col("offset") + 1)
        .where(F.col("rank") <= count)
        .select("user_id", F.col("rank").cast("int"), "position")
    )
    result = lookup(
        unseen_positions, {"position": ranking}, row_key=["user_id"], costly=True
    )
    return result.select("user_id", "rank", *products.columns)
