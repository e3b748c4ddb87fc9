"""Exact top-k maximum inner product search, with pruning to avoid scoring all query-item pairs.

1. The items with the largest norms, up to a fixed limit, form the head. It is broadcast and
   searched for every query. If all items fit in the head, the search is complete.
2. The remaining items (the tail) are clustered by direction into cones. A cone's opening angle and
   maximum norm give an upper bound on the score of its items.
3. A query is routed only to cones whose upper bound reaches its current k-th best score. Large
   cones are split into item blocks and query shards, so each task holds a bounded number of both.
4. Within the head or a block, items are clustered again into small cones. A query searches the most
   promising cone first to raise its score threshold, then prunes cones that cannot reach it.

The bound is from Ram and Gray, "Maximum inner-product search using cone trees" (KDD 2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starblend.functions.kernels import (
    BOUND_TOLERANCE,
    ItemBlock,
    as_matrix,
    cone_cosine_bound,
    norms_and_directions,
    tiles,
)
from starblend.functions.numeric import norm
from starblend.functions.splits import uniform_draw
from starblend.operators.joins import lookup, prefilter_by_keys
from starblend.operators.ranking import collect_by_rank, sample_rows, top_per_group
from starblend.session import task_count
from starblend.settings import require_count
from starblend.sources.scratch import COMPRESSION_CODEC, materialize, stores_only_result

MATCHES_SCHEMA = "array<struct<id: string, score: double>>"


@dataclass(frozen=True)
class SearchLimits:
    """Memory limits for the search. They affect how work is partitioned, never the result.

    Attributes:
        head: Maximum number of items to broadcast.
        cone: Target average number of items per cone.
        cones: Maximum number of cones, since their bounds are broadcast.
        block: Number of items, and of queries, that one task compares at a time.
        copies: Number of items beyond k to keep per duplicate vector in the initial search.
    """

    head: int = 100_000
    cone: int = 2_000
    cones: int = 16_384
    block: int = 50_000
    copies: int = 100


def top_k_matches(
    queries: DataFrame,
    items: DataFrame,
    excluded: DataFrame,
    k: int,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Return each query's top ``k`` items by dot product, breaking ties by ascending id.

    Args:
        queries: Two columns: a unique string id and a vector.
        items: Same columns as ``queries``. Read more than once.
        excluded: Two columns: query id and item id of pairs to exclude. May contain duplicates.

    Returns:
        A materialized DataFrame with one row per query: ``query_id`` and ``matches``, an array of
        (id, score) sorted by descending score.
    """
    require_count("k", k)
    queries = queries.toDF("query_id", "vector")
    items = items.toDF("id", "vector")
    excluded = excluded.toDF("query_id", "id")

    vector_counts = items.groupBy("vector").count()
    item_count, max_copies = (
        vector_counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    if max_copies > k + limits.copies:
        return _search_deduplicated(queries, items, excluded, k, limits, item_count)
    return _search(queries, items, excluded, k, limits, item_count)


def explode_matches(
    matches: DataFrame, query_col: str, item_col: str, score_col: str
) -> DataFrame:
    """Return one row per match with a 1-based ``rank``, using the given output column names."""
    return matches.select(
        "query_id", F.posexplode("matches").alias("offset", "match")
    ).select(
        F.col("query_id").alias(query_col),
        (F.col("offset") + 1).alias("rank"),
        F.col("match.id").alias(item_col),
        F.col("match.score").alias(score_col),
    )


@stores_only_result
def _search_deduplicated(
    queries: DataFrame,
    items: DataFrame,
    excluded: DataFrame,
    k: int,
    limits: SearchLimits,
    item_count: int,
) -> DataFrame:
    """Search only the smallest ids of each duplicate vector, since bounds cannot prune ties.

    Queries that exclude many of those ids may need the rest, so they fall back to a full search.
    """
    max_rank = k + limits.copies
    deduped = materialize(
        top_per_group(items, ["vector"], ["id"], max_rank), "leading-copies"
    )
    capped = deduped.where(F.col("rank") == max_rank).select("vector")
    copy_ids = materialize(
        deduped.join(capped, "vector", "left_semi").select("id"), "copy-ids"
    )
    prefiltered = prefilter_by_keys(excluded, copy_ids, "id").distinct()
    excluded_copies = lookup(
        prefiltered, {"id": copy_ids}, row_key=["query_id"], costly=True
    )
    fallback = (
        excluded_copies.groupBy("query_id")
        .count()
        .where(F.col("count") > limits.copies)
    )
    fallback = materialize(
        queries.join(fallback, "query_id", "left_semi"), "demanding-queries"
    )

    regular_queries = queries.join(fallback, "query_id", "left_anti")
    matches = _search(
        regular_queries, deduped.drop("rank"), excluded, k, limits, deduped.count()
    )
    if fallback.isEmpty():
        return matches
    return matches.unionByName(
        _search(fallback, items, excluded, k, limits, item_count)
    )


def _search(
    queries: DataFrame,
    items: DataFrame,
    excluded: DataFrame,
    k: int,
    limits: SearchLimits,
    item_count: int,
) -> DataFrame:
    if item_count <= limits.head:
        return _search_head(queries, items, excluded, k, kept=["query_id"])
    return _search_head_and_tail(queries, items, excluded, k, limits, item_count)


@stores_only_result
def _search_head_and_tail(
    queries: DataFrame,
    items: DataFrame,
    excluded: DataFrame,
    k: int,
    limits: SearchLimits,
    item_count: int,
) -> DataFrame:
    head, tail = _split_by_norm(items, limits.head / item_count)
    head_matches = _search_head(queries, head, excluded, k, kept=["query_id", "vector"])
    cone_count = min(limits.cones, math.ceil((item_count - limits.head) / limits.cone))
    cones = _build_cones(tail, cone_count, limits.block)
    pairs = materialize(_select_candidate_cones(head_matches, cones, k), "cone-visits")
    if pairs.isEmpty():
        return head_matches.drop("vector")
    return _merge_matches(
        head_matches, _search_cones(pairs, cones, excluded, k, limits.block), k
    )


def _split_by_norm(
    items: DataFrame, head_fraction: float
) -> tuple[DataFrame, DataFrame]:
    """Split items into a high-norm head (half to all of ``head_fraction``) and the tail."""
    # Jitter breaks ties between equal norms at random, so a tie cannot span the cutoff.
    jittered_norm = (norm("vector") + 1e-12) * (1 + 1e-6 * uniform_draw("head", "id"))
    norms = items.select(jittered_norm.alias("length"))
    (cutoff,) = norms.approxQuantile(
        "length", [1 - 0.75 * head_fraction], 0.25 * head_fraction
    )
    return items.where(jittered_norm > cutoff), items.where(jittered_norm <= cutoff)


def _search_head(
    queries: DataFrame, head: DataFrame, excluded: DataFrame, k: int, kept: list[str]
) -> DataFrame:
    """Broadcast ``head`` and search it for each query's top ``k`` matches.

    The caller must limit the size of ``head``, which also bounds each exclusion list. Only the
    query columns listed in ``kept`` are materialized with the matches.
    """
    spark = queries.sparkSession
    head_items = head.toArrow()
    if not head_items.num_rows:
        return queries.select(*kept).withColumn(
            "matches", F.array().cast(MATCHES_SCHEMA)
        )
    head_broadcast = spark.sparkContext.broadcast(head_items)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_block = ItemBlock(head_broadcast.value)
        for tile in tiles(batches):
            matches = item_block.search(tile, k)
            yield tile.select(kept).append_column("matches", matches)

    exclusion_lists = (
        excluded.join(F.broadcast(head.select("id")), "id", "left_semi")
        .groupBy("query_id")
        .agg(F.collect_set("id").alias("excluded"))
    )
    schema = queries.select(
        *kept, F.lit(None).cast(MATCHES_SCHEMA).alias("matches")
    ).schema
    head_matches = (
        queries.repartition(task_count(spark), "query_id")
        .join(exclusion_lists, "query_id", "left")
        .withColumn("floor", F.lit(-math.inf))
        .mapInArrow(search_partition, schema)
    )
    try:
        return materialize(head_matches, "head-matches", COMPRESSION_CODEC)
    finally:
        head_broadcast.destroy()


@dataclass(frozen=True)
class _Cones:
    """Cone index: unit ``axes``, their nearest ``members``, and ``bounds`` per non-empty cone."""

    axes: np.ndarray
    members: DataFrame
    bounds: DataFrame


def _build_cones(items: DataFrame, cone_count: int, block_size: int) -> _Cones:
    """Cluster items by direction, using ``cone_count`` randomly sampled items as cone axes."""
    sample = sample_rows(items, "id", cone_count)
    _, axes = norms_and_directions(as_matrix(sample.toArrow()["vector"]))

    def assign_cones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in tiles(batches, width=len(axes)):
            norms, directions = norms_and_directions(as_matrix(tile["vector"]))
            cosines = directions @ axes.T
            new_columns = [cosines.argmax(axis=1), cosines.max(axis=1), norms]
            names = [*tile.schema.names, "cone", "cosine", "length"]
            yield pa.record_batch([*tile.columns, *new_columns], names=names)

    schema = (
        "id string, vector array<double>, cone bigint, cosine double, length double"
    )
    members = materialize(items.mapInArrow(assign_cones, schema), "cone-members")
    bounds = members.groupBy("cone").agg(
        F.max("length").alias("length"),
        F.min("cosine").alias("cosine"),
        F.ceil(F.count("*") / block_size).alias("blocks"),
    )
    return _Cones(axes, members, materialize(bounds, "cone-bounds"))


def _select_candidate_cones(
    head_matches: DataFrame, cones: _Cones, k: int
) -> DataFrame:
    """Return query-cone pairs whose upper bound reaches the query's k-th best score (``floor``)."""
    bounds = cones.bounds.toArrow()
    cone_ids = bounds["cone"].to_numpy()
    max_norms = bounds["length"].to_numpy()
    axes = cones.axes[cone_ids]
    min_cosines = bounds["cosine"].to_numpy()

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in tiles(batches, width=len(axes)):
            norms, directions = norms_and_directions(as_matrix(tile["vector"]))
            bound = (
                norms[:, None]
                * max_norms
                * cone_cosine_bound(directions @ axes.T, min_cosines)
            )
            query_idx, cone_idx = np.nonzero(bound >= tile["floor"].to_numpy()[:, None])
            yield tile.take(query_idx).append_column(
                "cone", pa.array(cone_ids[cone_idx])
            )

    score_threshold = F.coalesce(F.get("matches", k - 1)["score"], F.lit(-math.inf))
    return (
        head_matches.select("query_id", "vector", score_threshold.alias("floor"))
        .where(
            norm("vector") * float(max_norms.max()) * (1 + BOUND_TOLERANCE)
            >= F.col("floor")
        )
        .mapInArrow(
            route_queries,
            "query_id string, vector array<double>, floor double, cone bigint",
        )
    )


def _search_cones(
    pairs: DataFrame, cones: _Cones, excluded: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Search the query-cone ``pairs`` and return one row of matches per pair and item block."""
    shard_counts = pairs.groupBy("cone").agg(
        F.ceil(F.count("*") / block_size).alias("shards")
    )
    # Safe to broadcast: one row per cone, so at most ``limits.cones`` rows.
    grid = F.broadcast(shard_counts.join(cones.bounds.select("cone", "blocks"), "cone"))

    def hash_bucket(count_col: str, key: str) -> Column:
        return F.pmod(F.xxhash64(key), count_col)

    def explode_buckets(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    bucketed = cones.members.join(grid, "cone").withColumn(
        "block", hash_bucket("blocks", "id")
    )
    block_lookup = {"id": bucketed.select("id", "cone", "block", "shards")}
    query_ids = {
        "query_id": materialize(pairs.select("query_id").distinct(), "visitors")
    }
    exclusions = lookup(
        excluded.distinct(), query_ids, "left_semi", row_key=["id"], costly=True
    )
    keys = ["cone", "block", "shard"]
    exclusion_lists = (
        lookup(exclusions, block_lookup, row_key=["query_id"], costly=True)
        .withColumn("shard", hash_bucket("shards", "query_id"))
        .groupBy(*keys, "query_id")
        .agg(F.collect_list("id").alias("excluded"))
    )
    # Union the exclusions as separate rows: a join would shuffle every query-cone pair twice.
    query_df = (
        pairs.join(grid, "cone")
        .withColumn("shard", hash_bucket("shards", "query_id"))
        .withColumn("block", explode_buckets("blocks"))
        .select(*keys, "query_id", "vector", "floor")
        .unionByName(exclusion_lists, allowMissingColumns=True)
    )
    item_df = bucketed.withColumn("shard", explode_buckets("shards")).select(
        *keys, "id", "vector"
    )

    def search(query_rows: pa.Table, items: pa.Table) -> pa.Table:
        queries = query_rows.filter(query_rows["excluded"].is_null()).drop_columns(
            "excluded"
        )
        if not queries.num_rows or not items.num_rows:
            return pa.table({})
        exclusion_rows = query_rows.filter(query_rows["excluded"].is_valid())
        idx = pc.index_in(
            queries["query_id"], value_set=exclusion_rows["query_id"].combine_chunks()
        )
        queries = queries.append_column(
            "excluded", exclusion_rows["excluded"].take(idx)
        )
        item_block = ItemBlock(items)
        return pa.Table.from_batches(
            tile.select(["query_id"]).append_column(
                "matches", item_block.search(tile, k)
            )
            for tile in tiles(queries.to_batches())
        )

    num_tasks = task_count(pairs.sparkSession)
    left, right = (
        df.repartition(num_tasks, *keys).groupBy(*keys) for df in (query_df, item_df)
    )
    return left.cogroup(right).applyInArrow(
        search, f"query_id string, matches {MATCHES_SCHEMA}"
    )


def _merge_matches(
    head_matches: DataFrame, tail_matches: DataFrame, k: int
) -> DataFrame:
    """Merge head and tail matches into the top ``k``, re-ranking only queries with tail matches."""
    head_lists = head_matches.select("query_id", "matches")
    tail_matches = materialize(
        tail_matches.where(F.size("matches") > 0), "tail-matches"
    )
    candidates = (
        head_lists.join(tail_matches, "query_id", "left_semi")
        .unionByName(tail_matches)
        .select("query_id", F.inline("matches"))
    )
    reranked = (
        top_per_group(candidates, ["query_id"], [F.desc("score"), "id"], k)
        .groupBy("query_id")
        .agg(collect_by_rank(F.struct("id", "score")).alias("matches"))
    )
    return head_lists.join(tail_matches, "query_id", "left_anti").unionByName(reranked)
