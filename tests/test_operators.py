import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starblend.operators.components import connected_components
from starblend.operators.cooccurrence import pairs_within_groups, repeated_cooccurrences
from starblend.operators.joins import FactTable, CachedFactTable, join_members, lookup
from starblend.operators.ranking import nth_smallest, top_per_group, with_position
from starblend.operators.set_similarity import similar_sets
from starblend.operators.unseen import first_unseen
from starblend.session import overridden, task_count
from tests import brute_force
from tests.brute_force import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the keys are 0, a sixth null, the rest uniform."""
    review_id = F.col("review_id")
    key = F.when(review_id % 3 == 0, 0).when(review_id % 6 != 1, review_id % 499)
    return spark.range(6000).toDF("review_id").withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, without_broadcasts, how):
    dim_df = skewed.groupBy("key").count().where("key % 2 = 0")
    expected = skewed.join(dim_df, "key", how)
    actual = lookup(skewed, {"key": dim_df}, how)
    assert actual.columns == expected.columns
    assert_same_rows(actual.collect(), expected.collect())


def test_salted_lookup_distributes_hot_and_null_keys(spark, skewed, without_broadcasts):
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    with overridden(spark, conf):
        joined_df = lookup(skewed, {"key": skewed.groupBy("key").count()}, "left")
        rows = joined_df.select(F.spark_partition_id(), "count").collect()
    assert max(Counter(partition_id for partition_id, _ in rows).values()) < 6000 / 12


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_small_fact_table_prefilters_large_dimension_before_shuffle(
    spark, skewed, how, capsys
):
    dim_df = spark.range(0, 10_000_000, 2).toDF("key")
    joined_df = lookup(skewed, {"key": dim_df}, how)
    joined_df.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    expected = skewed.join(dim_df.where("key < 500"), "key", how)
    assert_same_rows(joined_df.collect(), expected.collect())


def test_cached_fact_table_is_not_reshuffled(spark, skewed, without_broadcasts, capsys):
    dim_df = spark.range(300).toDF("key")
    with CachedFactTable(skewed) as facts:
        joined_df = facts.lookup({"key": dim_df})
        joined_df.explain()
        assert_same_rows(joined_df.collect(), skewed.join(dim_df, "key").collect())
    plan_above_cache, _ = capsys.readouterr().out.split("InMemoryTableScan")
    assert "SortMergeJoin" in plan_above_cache and "Exchange" not in plan_above_cache


def test_join_members_matches_plain_join(spark, skewed, without_broadcasts):
    df = spark.createDataFrame(zip([0, 0, 7, None, -1], "abcde"), ["key", "name"])
    members = skewed.select("key", "review_id")
    assert_same_rows(
        join_members(df, members, 50).collect(), df.join(members, "key").collect()
    )


def test_nth_smallest_matches_sorted_values(spark):
    values = sorted([-(2**63), 2**63 - 1, *range(-3, 9000), *[2**40] * 5, 2**40 + 1])
    df = spark.createDataFrame([(value,) for value in [*values, None]], "id long")
    for n in (1, 2, 5000, 9007, 9010, 10**12):
        assert nth_smallest(df, "id", n) == values[:n][-1]
    assert nth_smallest(df.limit(0), "id", 1) is None


def test_top_per_group_limits_each_group_before_shuffle(skewed, capsys):
    top_per_group(skewed, ["key"], ["review_id"], 3).explain()
    plan_before_shuffle = capsys.readouterr().out.split("Exchange")[1]
    assert "WindowGroupLimit" in plan_before_shuffle


@pytest.mark.parametrize("restart_by", [None, "kind"])
def test_positions_are_contiguous_across_partitions(spark, restart_by):
    rows = [("ab"[n % 3 == 0], f"{n * 7919 % 1000}") for n in range(1000)]
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = with_position(
            spark.createDataFrame(rows, ["kind", "id"]), ["id"], restart_by
        )
    groups = (
        [[row for row in rows if row[0] == kind] for kind in "ab"]
        if restart_by
        else [rows]
    )
    ordered = [sorted(grp, key=lambda row: row[1]) for grp in groups]
    assert_same_rows(
        actual.collect(), [(*row, n) for grp in ordered for n, row in enumerate(grp)]
    )


@pytest.mark.parametrize(("count", "page_size"), [(5, 4), (3, 16), (50, 4096)])
def test_first_unseen_matches_linear_scan_of_ranking(spark, count, page_size):
    rng = random.Random(count)
    products = [f"p{n:02d}" for n in range(40)]
    seen = {f"u{n}": set(rng.sample(products, n)) for n in range(41)}
    seen["front"] = {*products[:33], "unlisted"}
    pairs = [(user, product) for user in seen for product in seen[user]]
    actual = first_unseen(
        spark.createDataFrame([(user,) for user in seen], ["user_id"]),
        spark.createDataFrame([(product,) for product in products], ["parent_asin"]),
        ["parent_asin"],
        spark.createDataFrame(pairs, ["user_id", "parent_asin"]),
        count,
        page_size,
    )
    unseen = {
        user: [p for p in products if p not in seen[user]][:count] for user in seen
    }
    expected = [
        (user, rank, p) for user in seen for rank, p in enumerate(unseen[user], start=1)
    ]
    assert_same_rows(actual.collect(), expected)


@pytest.mark.parametrize("chunk_size", [1, 50, 10_000])
def test_connected_components_handles_chain_star_and_random_edges(spark, chunk_size):
    rng = random.Random(1)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(300)]
    edges += [("hub", f"spoke{n}") for n in range(200)] * 2
    edges += [(f"a{rng.randrange(80)}", f"b{rng.randrange(80)}") for _ in range(70)] + [
        ("", " ")
    ]
    nodes_by_root = defaultdict(set)
    with overridden(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(chunk_size)}
    ):
        for node, root in connected_components(
            spark.createDataFrame(edges), chunk_size
        ).collect():
            nodes_by_root[root].add(node)
    assert set(map(frozenset, nodes_by_root.values())) == brute_force.components(edges)


def test_pairs_are_emitted_once_per_group_across_tiles(spark):
    groups = {"large": range(30), "small": range(2), "alone": range(1)}
    rows = [(group, member) for group, members in groups.items() for member in members]
    pairs_df = pairs_within_groups(
        spark.createDataFrame(rows, ["group", "member"]), tile_size=4
    )
    expected = [
        pair for members in groups.values() for pair in combinations(members, 2)
    ]
    assert_same_rows(pairs_df.select("a.member", "b.member").collect(), expected)


@pytest.mark.parametrize("large_group", [1, 8, 1000])
def test_cooccurrences_are_exact_for_any_large_group_threshold(spark, large_group):
    rng = random.Random(2)
    sizes = [40, 25, 25, 12, *(rng.randint(1, 6) for _ in range(40))]
    groups = [
        {m: rng.uniform(-1, 5) for m in rng.sample(range(45), size)} for size in sizes
    ]
    pair_terms = defaultdict(list)
    for weights in groups:
        for low, high in combinations(sorted(weights), 2):
            pair_terms[low, high].append(weights[low] * weights[high])
    rows = [
        (n, *entry) for n, weights in enumerate(groups) for entry in weights.items()
    ]
    df = spark.createDataFrame(rows, ["group", "member", "weight"])
    assert_same_rows(
        repeated_cooccurrences(df, large_group, tile_size=8).collect(),
        [
            (*pair, len(terms), sum(terms))
            for pair, terms in pair_terms.items()
            if len(terms) > 1
        ],
    )


def test_cooccurrences_skip_pair_expansion_for_group_with_all_members(spark):
    full_group_df = spark.range(200_000).select(F.lit(0), "id", F.lit(1.0))
    df = full_group_df.union(spark.range(3).select(F.lit(1), "id", F.lit(2.0)))
    actual = repeated_cooccurrences(df.toDF("group", "member", "weight")).collect()
    assert_same_rows(
        actual, [(low, high, 2, 5.0) for low, high in combinations(range(3), 2)]
    )


@pytest.mark.parametrize(("threshold", "min_size"), [(0.5, 5), (0.3, 3), (0.8, 2)])
def test_similar_sets_matches_brute_force_jaccard(spark, threshold, min_size):
    rng = random.Random(3)
    sets = {}
    for size in (4, 5, 6, 8, 9, 10, 12, 19, 20, 21, 40, 75, 160):
        base_elements = rng.sample(range(1, 400), size)
        for variant in range(14):
            base_sample = rng.sample(base_elements, rng.randint(size // 2, size))
            noise = rng.sample(range(400), rng.randint(0, size // 3))
            sets[f"{size}-{variant}"] = {0, *base_sample, *noise}
        sets[f"{size}-copy"] = sets[f"{size}-twin"] = sets[f"{size}-0"]
    eligible_names = sorted(name for name in sets if len(sets[name]) >= min_size)
    scored_pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(eligible_names, 2)
    ]
    elements = spark.createDataFrame(
        [(name, element) for name in sets for element in sets[name]]
    )
    actual = similar_sets(elements, threshold, min_size).collect()
    assert_same_rows(actual, [pair for pair in scored_pairs if pair[-1] >= threshold])


def test_similar_sets_rejects_threshold_met_by_single_shared_element(spark):
    with pytest.raises(ValueError, match="threshold"):
        similar_sets(spark.range(1), 0.1, 2)


def test_hot_key_detection_does_not_shuffle_other_keys(spark, shuffled_bytes):
    df = spark.range(210_000).selectExpr(
        "IF(id % 3 = 0, 'hot', md5(string(id))) AS key"
    )
    hot_keys = FactTable(df)._hot("key").collect()
    assert hot_keys == [("hot", math.ceil(task_count(spark) / 3))]
    assert shuffled_bytes() < 500_000
