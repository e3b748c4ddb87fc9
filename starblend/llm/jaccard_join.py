"""Exact Jaccard self-join on word shingles, using set-relation skipping.

Implements Wang et al., "Leveraging set relations in exact set similarity join" (2017):

1. Shingles are ranked by ascending frequency. Two sets can only match if their prefixes overlap.
2. Sets that differ only in shingles unique to their document collapse into one equivalence *class*.
3. Classes that share their longest posting list are similar. They form size-bounded *groups*, each
   encoded as its most central set plus the other sets' deltas from it.
4. Index-level skipping generates candidate group pairs: a posting list is split into blocks by set
   size and sorted by position, and a block scan stops at the first entry past the position bound.
5. Answer-level skipping verifies a group pair: only the central set's overlaps are computed in
   full, and the remaining overlaps are derived from those and the deltas.

Document pairs are never materialized as rows. Each comparison returns a link count per set and a
spanning forest. Only the computation is quadratic in the number of classes in a near-duplicate
cluster, which counting their links requires, and it is distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starblend.llm.arrays import RaggedArray
from starblend.llm.corpus import stored_steps
from starblend.llm.ngram_counts import CountedNgrams, NgramSpec, WordBlocks
from starblend.llm.set_skipping import (
    GROUP_SCHEMA,
    compare_groups,
    encode_groups,
    probe_posting_lists,
)
from starblend.operators.components import connected_components
from starblend.settings import require_count
from starblend.sources.scratch import Scratch, materialize


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity and partitioning settings. Partitioning never affects the result.

    Attributes:
        shingle_words: Words per shingle; a shorter text becomes a single shingle.
        min_percent: Minimum Jaccard similarity, as a percentage, for two sets to be linked.
        group_sets: Upper bound on the average number of sets per group.
        group_shingles: Upper bound on the average number of shingles per group.
        list_entries: Length above which a posting list is split across multiple tasks.
    """

    shingle_words: int = 5
    min_percent: int = 80
    group_sets: int = 1000
    group_shingles: int = 500_000
    list_entries: int = 20_000

    def __post_init__(self) -> None:
        require_count("min_percent", self.min_percent, high=100)
        for name in ("shingle_words", "group_sets", "group_shingles", "list_entries"):
            require_count(name, getattr(self, name))


def similarity_components(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Link documents by shingle-set Jaccard similarity and compute the connected components.

    Text is tokenized on ASCII whitespace and only A-Z is lowercased. A text that is null or has no
    words yields an empty set and no links. Duplicate rows count as copies of the document. Empty
    input returns no rows.

    Returns:
        For each row with a non-null ``doc_id``: ``n_shingles``, ``component_id`` (the smallest id
        in its component, including its own) and ``n_links`` (the count of directly linked documents).
    """
    with stored_steps(documents.sparkSession) as scratch:
        sets = scratch.store(
            _build_ranked_sets(documents, settings, scratch), "ranked-sets"
        )
        candidate_sets = sets.where(F.isnotnull("profile"))
        classes = scratch.store(_classes(candidate_sets), "classes")
        members = _group_members(classes, settings, scratch)
        links = scratch.store(
            _find_class_links(classes, members, settings, scratch), "links"
        )
        components = _assign_class_components(classes, links, settings, scratch)

        columns = ("doc_id", "n_shingles")
        candidate_docs = candidate_sets.select(*columns, "profile").join(
            components, "profile", "left"
        )
        singleton_docs = sets.where(F.isnull("profile")).select(*columns)
        result = candidate_docs.unionByName(
            singleton_docs, allowMissingColumns=True
        ).select(
            *columns,
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
        return materialize(result, "similarity-components")


def drop_near_duplicates(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Documents with no words are always kept, as are duplicate rows of a retained document.
    """
    duplicates = similarity_components(documents, settings).where(
        "doc_id != component_id"
    )
    valid_docs = documents.where(F.isnotnull("doc_id"))
    return valid_docs.join(
        duplicates, valid_docs["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def _build_ranked_sets(
    documents: DataFrame, settings: JaccardSettings, scratch: Scratch
) -> DataFrame:
    """Return each set's size and, if it has enough to match, its ``shared`` shingles, rarest first."""

    def rank_shingles(doc_ids: np.ndarray, counted: CountedNgrams) -> pa.RecordBatch:
        ngrams = counted.grams
        sizes = ngrams.sum(counted.is_first).astype(np.int64)
        is_shared = counted.is_first & (counted.total > counted.own)
        is_shared &= ngrams.per_value(
            ngrams.sum(is_shared) * 100.0 >= settings.min_percent * sizes
        )
        shared = ngrams.where(is_shared)
        order = np.lexsort((shared.values, counted.total[is_shared], shared.rows()))
        shared = RaggedArray(shared.values[order], shared.bounds)
        profiles = [
            xxhash.xxh3_128_digest(shared[row], seed=size) if len(shared[row]) else None
            for row, size in enumerate(sizes.tolist())
        ]
        columns = [doc_ids, sizes, pa.array(profiles, pa.binary()), shared.to_arrow()]
        return pa.record_batch(columns, ["doc_id", "n_shingles", "profile", "shared"])

    blocks = WordBlocks(documents, scratch)
    shingle_spec = NgramSpec(settings.shingle_words, True)
    schema = "doc_id bigint, n_shingles bigint, profile binary, shared array<bigint>"
    return blocks.map_counted(
        {shingle_spec: blocks.own_counts(shingle_spec)}, rank_shingles, schema
    )


def _classes(sets: DataFrame) -> DataFrame:
    """Collapse sets with equal size and shared shingles, since they match the same other sets."""
    classes = sets.groupBy("profile").agg(
        F.min("doc_id").alias("first_doc"),
        F.count("*").alias("copies"),
        F.first("n_shingles").alias("size"),
        F.first("shared").alias("shared"),
    )
    n_shared = F.size("shared").cast("bigint")
    return classes.withColumns(
        {"n_shared": n_shared, "set_id": F.monotonically_increasing_id()}
    )


def _group_members(
    classes: DataFrame, settings: JaccardSettings, scratch: Scratch
) -> DataFrame:
    """Return the ``group`` and ``prefix`` of each class that shares a posting list with another."""
    min_overlap = F.ceil(F.col("size") * settings.min_percent / 100)
    prefix = F.slice("shared", 1, (F.col("n_shared") - min_overlap + 1).cast("int"))
    unshared = (F.col("size") - F.col("n_shared")).alias("unshared")
    postings = classes.select(
        "set_id", "size", unshared, F.posexplode(prefix).alias("at", "token")
    )
    list_lengths = (
        postings.groupBy("token").agg(F.count("*").alias("length")).where("length > 1")
    )

    position = (F.col("unshared") + F.col("at")).alias("position")
    shared_postings = postings.join(
        scratch.store(list_lengths, "list-lengths"), "token"
    )
    members = shared_postings.groupBy("set_id", "size").agg(
        F.max(F.struct("length", "token"))["token"].alias("family"),
        F.collect_list(F.struct("token", "length", position)).alias("prefix"),
    )
    members = scratch.store(members, "members")

    load = F.greatest(
        F.count("*") / settings.group_sets, F.sum("size") / settings.group_shingles
    )
    large_families = (
        members.groupBy("family").agg(F.ceil(load).alias("parts")).where("parts > 1")
    )
    salt = F.pmod(F.xxhash64("set_id"), F.coalesce("parts", F.lit(1)))
    members = members.join(
        scratch.store(large_families, "large-families"), "family", "left"
    )
    return members.select(
        "set_id", "size", "prefix", F.xxhash64("family", salt).alias("group")
    )


def _find_candidate_group_pairs(
    members: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return the group pairs (``low``, ``high``) that the inverted index cannot prune."""
    postings = (
        members.select("group", "size", F.inline("prefix"))
        .groupBy("token", "length", "size", "group")
        .agg(F.min("position").alias("position"))
    )
    n_chunks = F.ceil(F.col("length") / settings.list_entries)
    postings = postings.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_chunks - 1))
    )
    chunk_pair = F.sort_array(F.array(F.pmod("group", n_chunks), "other"))
    sorted_entries = F.sort_array(F.collect_list(F.struct("size", "position", "group")))
    posting_lists = (
        postings.groupBy("token", chunk_pair)
        .agg(sorted_entries.alias("entries"))
        .select("entries")
    )

    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from probe_posting_lists(batch["entries"], settings.min_percent)

    return posting_lists.mapInArrow(probe_batches, "low bigint, high bigint").distinct()


def _find_class_links(
    classes: DataFrame, members: DataFrame, settings: JaccardSettings, scratch: Scratch
) -> DataFrame:
    """Return edges from each class to ``root`` classes in its component, with partial link counts."""
    sets = classes.join(members.select("set_id", "group"), "set_id").groupBy("group")
    sets = sets.agg(
        F.collect_list(F.struct("set_id", "size", "copies", "shared")).alias("sets")
    )
    groups = scratch.store(sets.mapInArrow(encode_groups, GROUP_SCHEMA), "groups")

    pairs = _find_candidate_group_pairs(members, settings)
    for side in ("low", "high"):
        pairs = pairs.join(groups.toDF(side, f"{side}_sets"), side)
    compare = partial(compare_groups, min_percent=settings.min_percent)
    edges = pairs.mapInArrow(compare, "set_id bigint, root bigint, links bigint")
    return edges.groupBy("set_id", "root").agg(F.sum("links").alias("links"))


def _assign_class_components(
    classes: DataFrame, links: DataFrame, settings: JaccardSettings, scratch: Scratch
) -> DataFrame:
    """Return ``component_id`` and ``n_links`` for each ``profile`` with at least one link."""
    union_size = 2 * F.col("size") - F.col("n_shared")
    matches_within_class = 100 * F.col("n_shared") >= settings.min_percent * union_size
    intra_class_links = F.when(matches_within_class, F.col("copies") - 1).alias("links")
    roots = connected_components(links.select("set_id", "root")).toDF("set_id", "root")
    linked_classes = (
        classes.select("set_id", "profile", "first_doc", intra_class_links)
        .unionByName(links.drop("root"), allowMissingColumns=True)
        .unionByName(roots, allowMissingColumns=True)
        .groupBy("set_id")
        .agg(
            F.max("profile").alias("profile"),
            F.max("first_doc").alias("first_doc"),
            F.sum("links").alias("n_links"),
            F.coalesce(F.max("root"), "set_id").alias("root"),
        )
    )
    linked_classes = scratch.store(
        linked_classes.where("n_links > 0"), "linked-classes"
    )
    component_ids = linked_classes.groupBy("root").agg(
        F.min("first_doc").alias("component_id")
    )
    components = linked_classes.join(
        scratch.store(component_ids, "smallest-ids"), "root"
    )
    return components.select("profile", "component_id", "n_links")
