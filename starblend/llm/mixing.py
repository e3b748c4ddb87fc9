"""Mix data sources to target weights using hierarchical token budgets.

The token budget is allocated top-down over a tree of domains, languages and sources in proportion
to their weights. Each node is capped at the tokens its documents can supply in the allowed number
of epochs. Excess budget is redistributed to the node's siblings, and only moves to its parent's
siblings once they are all at capacity. Each leaf then samples its documents epoch by epoch, with a
different seeded shuffle per epoch, until its budget is met.

To avoid sorting an entire leaf, its seeded sort keys are bucketed into ranges. Cumulative token
counts identify the range containing the budget cutoff, and only that range is sorted. A leaf with
n documents has about sqrt(n) ranges, so neither step gives a task more than about sqrt(n) rows.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starblend.llm.corpus import stored_steps, make_text_udf
from starblend.llm.words import Words, text_bytes
from starblend.operators.layout import create_small_df
from starblend.reporting import log_metrics
from starblend.settings import SEED, require_count
from starblend.sources.scratch import materialize

# Budgets are computed on the driver and broadcast, so exceeding this many leaves is an error.
MAX_LEAVES = 200_000

Leaf = tuple[str, str]


@dataclass(frozen=True, kw_only=True)
class MixtureSettings:
    """Target weights and token budget. Weights are relative to sibling nodes and default to 1.

    Attributes:
        domains: Mapping from source to domain. Unlisted sources use ``default_domain``.
        domain_weights: Weight of each domain.
        language_weights: Weight of each language within a domain.
        source_weights: Weight of each source within a domain and language.
        total_tokens: Total token budget. If None, the corpus token count is used.
        max_epochs: Maximum number of times a document may be used.
        seed: Random seed for the document order in each epoch.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "other"
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    total_tokens: int | None = None
    max_epochs: int = 2
    seed: int = SEED

    def __post_init__(self) -> None:
        require_count("max_epochs", self.max_epochs)
        if self.total_tokens is not None:
            require_count("total_tokens", self.total_tokens, low=0)
        for weights in self.weights:
            if not all(0 <= weight < math.inf for weight in weights.values()):
                raise ValueError(
                    f"weights must be finite and not negative, got {weights!r}"
                )

    @property
    def weights(self) -> tuple[Mapping[str, float], ...]:
        """The weights for each tree level: domain, language, then source."""
        return self.domain_weights, self.language_weights, self.source_weights

    def path(self, lang: str, source: str) -> tuple[str, str, str]:
        """Return the (domain, language, source) path to a leaf."""
        return self.domains.get(source, self.default_domain), lang, source


def allocate_token_budget(
    settings: MixtureSettings, token_counts: Mapping[Leaf, int]
) -> dict[Leaf, int]:
    """Return the token budget for each (language, source) leaf, given its available tokens."""

    def has_nonzero_weight(leaf: Leaf) -> bool:
        return all(
            weights.get(node, 1)
            for weights, node in zip(settings.weights, settings.path(*leaf))
        )

    def get_capacity(leaves: Sequence[Leaf]) -> int:
        return settings.max_epochs * sum(
            token_counts[leaf] for leaf in leaves if has_nonzero_weight(leaf)
        )

    def allocate_subtree(leaves: Sequence[Leaf], budget: int, level: int) -> None:
        if level == len(settings.weights):
            budgets[leaves[0]] = budget
            return
        children = defaultdict(list)
        for leaf in leaves:
            children[settings.path(*leaf)[level]].append(leaf)
        weights = {
            node: Fraction(str(settings.weights[level].get(node, 1)))
            for node in children
        }
        capacities = {
            node: get_capacity(node_leaves) for node, node_leaves in children.items()
        }
        for node, allocation in _apportion_budget(budget, weights, capacities).items():
            allocate_subtree(children[node], allocation, level + 1)

    budgets: dict[Leaf, int] = {}
    total_budget = (
        sum(token_counts.values())
        if settings.total_tokens is None
        else settings.total_tokens
    )
    allocate_subtree(list(token_counts), total_budget, 0)
    return budgets


def _apportion_budget(
    budget: int, weights: Mapping[str, Fraction], capacities: Mapping[str, int]
) -> dict[str, int]:
    """Fill capacity-limited nodes first, then split the rest by the largest remainder method."""
    allocations = dict(capacities)
    uncapped = [node for node in weights if capacities[node]]
    uncapped.sort(key=lambda node: capacities[node] / weights[node], reverse=True)
    total_weight = sum(weights[node] for node in uncapped)
    while (
        uncapped
        and capacities[uncapped[-1]] * total_weight <= budget * weights[uncapped[-1]]
    ):
        budget -= capacities[uncapped[-1]]
        total_weight -= weights[uncapped.pop()]

    quotas = {node: budget * weights[node] / total_weight for node in uncapped}
    allocations |= {node: math.floor(quota) for node, quota in quotas.items()}
    remainder = budget - sum(allocations[node] for node in uncapped)
    for node in sorted(
        uncapped, key=lambda node: (allocations[node] - quotas[node], node)
    )[:remainder]:
        allocations[node] += 1
    return allocations


def word_count(text: Column | str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null text."""

    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(Words.split(text_bytes(texts)).starts.lengths())

    return make_text_udf(count_words, "bigint")(text)


def plan_mixture(
    documents: DataFrame, settings: MixtureSettings, token_count: Column | None = None
) -> DataFrame:
    """Build a sampling plan from each document's ``lang``, ``source`` and token count.

    ``token_count`` defaults to the word count. A null language or source is treated as ''. Rows
    with a null ID or no tokens are excluded. Duplicate IDs are deduplicated by keeping the first
    row ordered by language, source and text hash. Ties in the seeded order go to the smaller ID.
    A budget that exceeds the total capacity is capped at that capacity. Empty input returns no
    rows.

    Returns:
        One row per selected document and epoch, with ``doc_id``, ``domain``, ``lang``, ``source``,
        ``epoch`` (zero-based), ``n_tokens`` and ``tokens_taken``. ``tokens_taken`` is less than
        ``n_tokens`` only for the document at a leaf's budget cutoff.
    """
    spark = documents.sparkSession
    with stored_steps(spark) as scratch:
        doc_sizes = scratch.store(
            _count_document_tokens(documents, token_count), "document-sizes"
        )
        leaf_budgets = F.broadcast(_compute_leaf_budgets(doc_sizes, settings))
        sort_key = F.shiftrightunsigned(
            F.xxhash64(F.lit(settings.seed), "whole_epochs", "doc_id"), 1
        )
        keyed_docs = doc_sizes.join(leaf_budgets, ["lang", "source"]).withColumn(
            "draw", sort_key
        )
        keyed_docs = keyed_docs.withColumn(
            "range", F.expr("shiftright(draw, 63 - range_bits)")
        )

        range_totals = keyed_docs.groupBy("leaf", "last_epoch_tokens", "range").agg(
            F.sum("n_tokens").alias("tokens")
        )
        cumulative_tokens = F.sum("tokens").over(
            Window.partitionBy("leaf").orderBy("range")
        )
        budget_before_range = (
            F.col("last_epoch_tokens") - cumulative_tokens + F.col("tokens")
        )
        cutoffs = range_totals.withColumn("left", budget_before_range).where(
            "0 <= left AND left < tokens"
        )
        cutoffs = scratch.store(
            cutoffs.select("leaf", "left", F.col("range").alias("end")), "range-ends"
        )

        with_cutoffs = keyed_docs.join(F.broadcast(cutoffs), "leaf")
        doc_window = Window.partitionBy("leaf").orderBy("draw", "doc_id")
        budget_before_doc = (
            F.col("left") - F.sum("n_tokens").over(doc_window) + F.col("n_tokens")
        )
        cutoff_docs = with_cutoffs.where("range = end").withColumn(
            "last", F.least(budget_before_doc, "n_tokens")
        )
        last_epoch_tokens = F.expr("IF(range < end, n_tokens, 0)")
        other_docs = with_cutoffs.where("range != end").withColumn(
            "last", last_epoch_tokens
        )
        tokens_per_epoch = F.concat(
            F.array_repeat("n_tokens", F.col("whole_epochs")), F.array("last")
        )
        plan = other_docs.unionByName(cutoff_docs).select(
            "*", F.posexplode(tokens_per_epoch).alias("epoch", "tokens_taken")
        )
        columns = (
            "doc_id",
            "domain",
            "lang",
            "source",
            "epoch",
            "n_tokens",
            "tokens_taken",
        )
        return materialize(plan.where("tokens_taken > 0").select(*columns), "mixture")


def mix_documents(
    documents: DataFrame, settings: MixtureSettings, token_count: Column | None = None
) -> DataFrame:
    """Join the output of ``plan_mixture`` to all document columns, without truncating the text.

    Existing ``domain``, ``epoch``, ``n_tokens`` and ``tokens_taken`` columns are overwritten.
    """
    plan = plan_mixture(documents, settings, token_count).drop("lang", "source")
    plan_columns = [name for name in plan.columns if name != "doc_id"]
    rows = documents.drop(*plan_columns).select("doc_id", F.struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(*_tiebreak_columns("row."))
    )
    deduplicated = rows.withColumn("first", row_number).where("first = 1")
    return deduplicated.join(plan, "doc_id").select("row.*", *plan_columns)


def _tiebreak_columns(prefix: str = "") -> list[Column]:
    """Return the sort columns used to deduplicate rows with the same ID."""
    leaf_columns = [
        F.coalesce(prefix + name, F.lit("")).alias(name) for name in ("lang", "source")
    ]
    return [*leaf_columns, F.xxhash64(prefix + "text").alias("text_hash")]


def _count_document_tokens(
    documents: DataFrame, token_count: Column | None
) -> DataFrame:
    n_tokens = (word_count() if token_count is None else token_count).cast("bigint")
    rows = documents.where(F.isnotnull("doc_id"))
    rows = rows.select(
        "doc_id",
        F.struct(*_tiebreak_columns(), n_tokens.alias("n_tokens")).alias("facts"),
    )
    doc_sizes = (
        rows.groupBy("doc_id")
        .agg(F.min("facts").alias("facts"))
        .select("doc_id", "facts.*")
    )
    return doc_sizes.where("n_tokens > 0").drop("text_hash")


def _compute_leaf_budgets(doc_sizes: DataFrame, settings: MixtureSettings) -> DataFrame:
    """Compute each leaf's budget as ``whole_epochs`` plus a ``last_epoch_tokens`` remainder."""
    totals = doc_sizes.groupBy("lang", "source").agg(F.sum("n_tokens"), F.count("*"))
    leaf_stats = sorted(totals.orderBy("lang", "source").take(MAX_LEAVES + 1))
    if len(leaf_stats) > MAX_LEAVES:
        raise ValueError(
            f"there are more than {MAX_LEAVES} pairs of language and source"
        )
    budgets = allocate_token_budget(
        settings, {(lang, source): n_tokens for lang, source, n_tokens, _ in leaf_stats}
    )
    log_metrics("mixture", leaves=len(leaf_stats), tokens=sum(budgets.values()))
    rows = [
        (
            leaf_id,
            *settings.path(lang, source),
            *divmod(budgets[lang, source], n_tokens),
            n_docs.bit_length() // 2,
        )
        for leaf_id, (lang, source, n_tokens, n_docs) in enumerate(leaf_stats)
    ]
    schema = (
        "leaf int, domain string, lang string, source string, whole_epochs int, "
        "last_epoch_tokens bigint, range_bits int"
    )
    return create_small_df(doc_sizes.sparkSession, rows, schema)
