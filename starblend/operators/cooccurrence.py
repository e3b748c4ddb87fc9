"""Co-occurrence of members in groups: the sparse product of a matrix with its transpose."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starblend.operators.joins import lookup
from starblend.operators.ranking import first_per_group
from starblend.session import task_count
from starblend.sources.scratch import materialize

TILE_SIZE = 256
LARGE_GROUP_THRESHOLD = 1024


def pairs_within_groups(df: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Return one row for each pair of members in each group.

    ``df`` has one row per ``group`` and ``member`` and is read more than once. The result has the
    structs ``a`` and ``b``, each with the member and any extra columns, the smaller member in ``a``.
    Groups are hashed into tiles of about ``tile_size`` members and tile pairs are distributed across
    tasks, so no task holds a whole group. The output is quadratic in group size, so reduce large
    groups first.
    """
    entry = F.struct(
        "member", *(name for name in df.columns if name not in ("group", "member"))
    )
    tile_counts = (
        df.groupBy("group")
        .count()
        .where("count > 1")
        .select("group", F.ceil(F.col("count") / tile_size).alias("tiles"))
    )
    tiles = materialize(
        lookup(df, {"group": tile_counts}, row_key=["member"])
        .groupBy("group", F.pmod(F.xxhash64("member"), "tiles").alias("tile"))
        .agg(F.collect_list(entry).alias("entries")),
        "tiles",
    )
    num_partitions = task_count(df.sparkSession)
    within_tiles = (
        tiles.repartition(num_partitions, "group", "tile")
        .select("entries", F.posexplode("entries").alias("earlier", "x"))
        .select("x", F.explode(F.slice("entries", 1, F.col("earlier"))).alias("y"))
    )
    between_tiles = (
        tiles.where("tile > 0")
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0), F.col("tile") - 1)))
        .join(
            tiles.toDF("group", "other_tile", "other_entries"), ["group", "other_tile"]
        )
        .repartition(num_partitions, "group", "tile", "other_tile")
        .select("other_entries", F.explode("entries").alias("x"))
        .select("x", F.explode("other_entries").alias("y"))
    )
    pairs = within_tiles.unionByName(between_tiles)
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))


def _aggregate_pairs(df: DataFrame, tile_size: int) -> DataFrame:
    return (
        pairs_within_groups(df.select("group", "member", "weight"), tile_size)
        .groupBy(F.col("a.member").alias("low"), F.col("b.member").alias("high"))
        .agg(
            F.count("*").alias("shared"),
            F.sum(F.col("a.weight") * F.col("b.weight")).alias("product"),
        )
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each (``low``, ``high``) pair in both directions, as ``member`` and ``partner``."""
    directions = [
        F.struct(F.col(src).alias("member"), F.col(dst).alias("partner"))
        for src, dst in (("low", "high"), ("high", "low"))
    ]
    return pairs.select("*", F.inline(F.array(*directions)))


def repeated_cooccurrences(
    df: DataFrame,
    size_threshold: int = LARGE_GROUP_THRESHOLD,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return the exact set of member pairs (``low``, ``high``) that share at least two groups.

    ``df`` has the columns ``group``, ``member`` and ``weight`` and is read more than once. In the
    result, ``shared`` counts a pair's common groups and ``product`` is the dot product of the two
    members' weights.

    Two members that share two groups can be paired in the smaller one. Each member can therefore be
    excluded from its largest group without losing a pair, so a single dominant group is never
    expanded. The contributions of the excluded rows are joined back afterwards for the pairs found.
    """
    large_groups = df.groupBy("group").count().where(F.col("count") > size_threshold)
    if large_groups.isEmpty():
        return _aggregate_pairs(df, tile_size).where("shared >= 2")

    large_group_rows = materialize(
        lookup(df, {"group": large_groups}, row_key=["member"]), "large-groups"
    )
    largest = first_per_group(large_group_rows, ["member"], [F.desc("count"), "group"])
    excluded = materialize(largest.select("member", "group", "weight"), "withheld")
    exclusions = {
        "member": excluded.select("member", F.col("group").alias("withheld_from"))
    }
    included = lookup(df, exclusions, "left", row_key=["group"]).where(
        "NOT group <=> withheld_from"
    )
    candidates = materialize(
        _aggregate_pairs(materialize(included, "expanded"), tile_size), "found-pairs"
    )
    return _add_excluded_groups(candidates, excluded, large_group_rows).where(
        "shared >= 2"
    )


def _add_excluded_groups(
    candidates: DataFrame, excluded: DataFrame, large_group_rows: DataFrame
) -> DataFrame:
    """Update each pair's aggregates with the one or two groups its members were excluded from."""
    exclusions = {
        end: excluded.toDF(end, f"{end}_group", f"{end}_weight")
        for end in ("low", "high")
    }
    pairs = lookup(candidates, exclusions, "left", row_key=["low", "high"])

    def add_term(df: DataFrame, term: Column) -> DataFrame:
        shared = F.col("shared") + term.isNotNull().cast("int")
        product = F.col("product") + F.zeroifnull(term)
        return df.withColumns({"shared": shared, "product": product})

    same_group = F.col("low_group").eqNullSafe(F.col("high_group"))
    same_group_df = add_term(
        pairs.where(same_group), F.col("low_weight") * F.col("high_weight")
    )
    cross_group_df = pairs.where(~same_group)
    for end, other in (("low", "high"), ("high", "low")):
        join_keys = [f"{end}_group", other]
        weights = large_group_rows.select("group", "member", "weight").toDF(
            *join_keys, "other_weight"
        )
        term = F.col(f"{end}_weight") * F.col("other_weight")
        cross_group_df = add_term(
            cross_group_df.join(weights, join_keys, "left"), term
        ).drop("other_weight")
    return same_group_df.unionByName(cross_group_df).select(*candidates.columns)
