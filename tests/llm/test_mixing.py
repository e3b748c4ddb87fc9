import random
from collections import Counter
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starblend.llm.mixing import (
    MixtureSettings,
    allocate_token_budget,
    mix_documents,
    plan_mixture,
)
from tests.brute_force import assert_same_rows
from tests.llm.made_up_corpus import documents, rows_with_id, edge_case_rows, words_of

EXTRA_COLUMNS = ", lang string, source string"
RECIPE = MixtureSettings(
    domains={"wiki": "reference", "dictionary": "reference"},
    domain_weights={"reference": 3},
    language_weights={"en": 2},
    source_weights={"spam": 0},
    max_epochs=3,
)
LANG_SOURCE_PAIRS = [
    ("en", "wiki"),
    ("en", "dictionary"),
    ("de", "wiki"),
    ("en", "web"),
    ("de", "spam"),
]


@pytest.mark.parametrize(
    ("tokens", "budgets"),
    [
        ([999, 999, 999, 999, 999], [300, 300, 300, 300, 0]),
        ([10, 999, 999, 999, 999], [30, 570, 300, 300, 0]),
        ([10, 20, 999, 999, 999], [30, 60, 810, 300, 0]),
        ([10, 20, 30, 999, 999], [30, 60, 90, 1020, 0]),
        ([10, 20, 30, 40, 999], [30, 60, 90, 120, 0]),
    ],
    ids=["no shortage", "to a source", "to a language", "to a domain", "unmet"],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(tokens, budgets):
    actual = allocate_token_budget(
        replace(RECIPE, total_tokens=1200), dict(zip(LANG_SOURCE_PAIRS, tokens))
    )
    assert actual == dict(zip(LANG_SOURCE_PAIRS, budgets))


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.sampled_from(LANG_SOURCE_PAIRS[:4]), st.integers(1, 50)),
    st.integers(0),
)
def test_budgets_sum_to_total_and_respect_capacities(tokens, total):
    budgets = allocate_token_budget(replace(RECIPE, total_tokens=total), tokens)
    assert sum(budgets.values()) == min(total, 3 * sum(tokens.values()))
    assert all(0 <= budgets[leaf] <= 3 * tokens[leaf] for leaf in tokens)


def make_corpus():
    rng = random.Random(8)
    leaves = rng.choices([*LANG_SOURCE_PAIRS, (None, None)], [1, 9, 4, 40, 3, 3], k=600)
    rows = [(n, "word " * rng.randint(1, 40), *leaf) for n, leaf in enumerate(leaves)]
    return rows + [(*row, "en", "web") for row in edge_case_rows()]


@pytest.mark.parametrize("seed", [1, 2])
def test_each_leaf_fills_token_budget_in_seeded_epoch_order(
    spark, without_broadcasts, seed
):
    config = replace(RECIPE, seed=seed, total_tokens=9000)
    rows = make_corpus()
    doc_stats = {
        n: (len(words_of(text)), lang or "", source or "")
        for n, text, lang, source in rows_with_id(rows)
    }
    tokens = Counter()
    for n_tokens, *leaf in doc_stats.values():
        tokens[tuple(leaf)] += n_tokens
    hashes = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(n), "id"), 1)
        for n in range(3)
    )
    sort_keys = dict(spark.range(9010).select("id", F.array(*hashes)).collect())

    expected = []
    for leaf, remaining in allocate_token_budget(config, tokens).items():
        for epoch in range(3):
            leaf_docs = [
                (sort_keys[n][epoch], n, row[0])
                for n, row in doc_stats.items()
                if row[1:] == leaf
            ]
            for _, doc_id, n_tokens in sorted(leaf_docs):
                if tokens_taken := min(n_tokens, remaining):
                    expected.append(
                        (doc_id, *config.path(*leaf), epoch, n_tokens, tokens_taken)
                    )
                    remaining -= tokens_taken
    actual = plan_mixture(documents(spark, rows, EXTRA_COLUMNS), config).collect()
    assert_same_rows(actual, expected)
    assert sum(row.tokens_taken for row in actual) == 9000
    assert {row.epoch for row in actual} == {0, 1, 2}


def test_mix_documents_preserves_columns_and_supports_custom_token_count(spark):
    rows = [
        (1, "abcd", "en", "web"),
        (1, "abcd", "en", "web"),
        (1, "other", "fr", "web"),
    ]
    df = documents(spark, rows, EXTRA_COLUMNS)
    mixed_df = mix_documents(
        df, MixtureSettings(total_tokens=7), token_count=F.length("text")
    )
    assert set(mixed_df.columns) == {*df.columns, "tokens_taken"}
    actual = mixed_df.select(
        "text", "score", "domain", "epoch", "tokens_taken"
    ).collect()
    assert_same_rows(
        actual, [("abcd", "theirs", "other", 0, 4), ("abcd", "theirs", "other", 1, 3)]
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_documents(documents(spark, [], EXTRA_COLUMNS), RECIPE).collect() == []


def test_negative_weights_are_rejected():
    with pytest.raises(ValueError, match="weights"):
        MixtureSettings(language_weights={"en": -1})
