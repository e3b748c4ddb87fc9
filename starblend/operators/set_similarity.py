"""Jaccard set similarity self-join that avoids comparing sets sharing only frequent elements.

Similar sets must have a minimum overlap. When elements are hashed into few enough buckets, one
bucket receives at least four of the shared elements. Each set can therefore prune its most frequent
elements in every bucket and still share two elements of that bucket with each similar set. Only
sets that share such a pair are compared, so there are no false negatives, a single frequent element
generates no candidates, and a very large set is processed as many small buckets. This is based on
the class-wise prefix filter of Wang et al., "Local similarity search for unstructured text"
(SIGMOD 2016).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starblend.functions.numeric import floor_log2
from starblend.operators.cooccurrence import pairs_within_groups
from starblend.operators.joins import join_members, lookup
from starblend.sources.scratch import materialize, stores_only_result

# Shared elements that at least one bucket (class) receives: two to match on and two to prune.
_COMMON_PER_CLASS = 4


@stores_only_result
def similar_sets(elements: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Find all pairs of sets with size >= ``min_size`` and Jaccard similarity >= ``threshold``.

    ``elements`` contains distinct (set id, element) rows and is read more than once. The result
    has the ordered set ids ``low`` and ``high``, plus ``shared`` and ``jaccard``.
    """
    if not 0 < threshold <= 1 or 2 * threshold * min_size / (1 + threshold) <= 1:
        raise ValueError(
            "threshold must lie in (0, 1] and imply at least two shared elements"
        )
    elements = elements.toDF("set_id", "element")
    sets = materialize(_group_duplicate_sets(elements, min_size), "sets")
    unique_sets = sets.where("set_id = original").select("set_id", "size")
    frequencies = elements.groupBy("element").agg(F.count("*").alias("popularity"))
    set_elements = materialize(
        lookup(
            elements,
            {"set_id": unique_sets, "element": frequencies},
            row_key=elements.columns,
        ).where("popularity > 1"),
        "set-contents",
    )
    candidates = (
        pairs_within_groups(
            materialize(_signatures(set_elements, threshold, min_size), "signatures")
        )
        .select("a.member", "a.size", "b.member", "b.size")
        .toDF("low", "low_size", "high", "high_size")
        .where(
            F.least("low_size", "high_size") / F.greatest("low_size", "high_size")
            >= threshold
        )
        .distinct()
    )
    scored_pairs = _count_overlap(
        materialize(candidates, "candidate-sets"), set_elements
    )
    return _expand_duplicates(scored_pairs.where(F.col("jaccard") >= threshold), sets)


def _group_duplicate_sets(elements: DataFrame, min_size: int) -> DataFrame:
    """Return each set of at least ``min_size`` elements with its ``size`` and canonical id.

    The canonical id, ``original``, is the smallest id among identical sets.
    """
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "element")) for seed in range(2)]
    sets = (
        elements.groupBy("set_id")
        .agg(
            F.count("*").alias("size"),
            F.concat_ws("/", F.count("*"), *hashes).alias("digest"),
        )
        .where(F.col("size") >= min_size)
    )
    canonical_ids = sets.groupBy("digest").agg(F.min("set_id").alias("original"))
    return lookup(sets, {"digest": canonical_ids}, row_key=["set_id"]).drop("digest")


def _ceil_with_tolerance(value: Column) -> Column:
    """Round up, ignoring floating-point error just above an integer."""
    return F.ceil(value - 1e-9)


def _signatures(set_elements: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Generate (``group``, ``member``, ``size``) signatures so that similar sets share a group.

    The number of buckets grows with set size, rounded down to levels at which the size doubles. A
    pair uses the bucket count of its smaller set, so each set emits signatures for its own level
    and those just below it.
    """
    size = F.col("size")
    min_match_size = F.greatest(_ceil_with_tolerance(size * threshold), F.lit(min_size))

    def get_level(set_size: Column) -> Column:
        return floor_log2(F.floor(set_size / min_size))

    def min_overlap(size_a: Column, size_b: Column) -> Column:
        return _ceil_with_tolerance((size_a + size_b) * threshold / (1 + threshold))

    level_size = F.pow(2, "level") * min_size
    num_buckets = F.floor(
        (min_overlap(level_size, level_size) - 1) / (_COMMON_PER_CLASS - 1)
    )
    num_buckets = F.greatest(num_buckets, F.lit(1))
    num_pruned = (
        F.ceil(min_overlap(size, F.greatest(level_size, min_match_size)) / num_buckets)
        - 2
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("popularity", "element")))[
        "element"
    ]
    return (
        set_elements.withColumn(
            "level", F.explode(F.sequence(get_level(min_match_size), get_level(size)))
        )
        .groupBy("set_id", "size", "level", F.pmod(F.xxhash64("element"), num_buckets))
        .agg(rarest_first.alias("elements"))
        .select("*", F.posexplode("elements").alias("rarer", "second"))
        .where(F.col("rarer") < F.size("elements") - num_pruned)
        .withColumn("first", F.explode(F.slice("elements", 1, F.col("rarer"))))
        .select(F.xxhash64("level", "first", "second"), "set_id", "size")
        .toDF("group", "member", "size")
    )


def _count_overlap(candidates: DataFrame, set_elements: DataFrame) -> DataFrame:
    """Compute each candidate pair's overlap and Jaccard similarity, joining one row per element."""
    set_ids = candidates.select(
        F.explode(F.array("low", "high")).alias("set_id")
    ).distinct()
    members = lookup(
        set_elements, {"set_id": set_ids}, "left_semi", row_key=["element"]
    )
    members = materialize(members.select("set_id", "element"), "candidate-contents")
    union_size = F.col("low_size") + F.col("high_size") - F.col("shared")
    return (
        join_members(candidates, members.toDF("low", "element"))
        .join(members.toDF("high", "element"), ["high", "element"], "left_semi")
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared"))
        .select(
            "low", "high", "shared", (F.col("shared") / union_size).alias("jaccard")
        )
    )


def _expand_duplicates(similar_pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand pairs of canonical sets to their duplicates, and add all pairs of identical sets."""
    duplicates = sets.select("original", "set_id")
    expanded = join_members(similar_pairs, duplicates.toDF("low", "one"))
    expanded = join_members(expanded, duplicates.toDF("high", "other")).select(
        F.least("one", "other"), F.greatest("one", "other"), "shared", "jaccard"
    )
    identical = pairs_within_groups(
        sets.select("original", "set_id", "size").toDF("group", "member", "size")
    )
    pairs = expanded.union(
        identical.select("a.member", "b.member", "a.size", F.lit(1.0))
    )
    return pairs.toDF("low", "high", "shared", "jaccard")
