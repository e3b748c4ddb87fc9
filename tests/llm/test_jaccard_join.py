import random
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starblend.llm.jaccard_join import (
    JaccardSettings,
    drop_near_duplicates,
    similarity_components,
)
from starblend.llm.set_skipping import probe_posting_lists
from tests.brute_force import assert_same_rows, components
from tests.llm.made_up_corpus import (
    CONFLICTING_COLUMNS,
    documents,
    rows_with_id,
    random_words,
    ngrams,
    edge_case_rows,
    words_of,
)


def make_near_duplicates():
    """Generate near-duplicate clusters, transitive chains and texts built from shared fragments."""
    rng, texts = random.Random(3), []
    for length in (1, 2, 3, 12, 22, 60, 150):
        original = random_words(rng, length)
        for copy_index in range(30):
            words = list(original)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randint(0, 2)] = random_words(
                    rng, rng.randint(0, 1)
                )
            texts.append(words)
            original = words if copy_index > 20 else original
    chain = random_words(rng, 200)
    fragments = [random_words(rng, 4 * n) for n in range(1, 9)]
    texts += [chain[start : start + 80] for start in range(0, 120, 3)]
    texts += [sum(rng.sample(fragments, rng.randint(1, 8)), []) for _ in range(60)]
    texts += [
        [*fragments[i], f"tag{n}{i}"] for i in (2, 3, 7) for n in range(8)
    ] + fragments
    rng.shuffle(texts)
    return [
        (n - 50, rng.choice(" \n").join(words)) for n, words in enumerate(texts)
    ] + edge_case_rows()


def by_hand(rows, settings):
    ids, texts = zip(*rows_with_id(rows))
    words = [words_of(text) for text in texts]
    shingle_sets = [
        set(ngrams(row, min(settings.shingle_words, len(row) or 1))) for row in words
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= settings.min_percent * (len(a) + len(b) - overlap)
    ]
    component_ids = {
        row: min(ids[n] for n in group) for group in components(edges) for row in group
    }
    return [
        (
            doc_id,
            len(shingle_sets[row]),
            component_ids.get(row, doc_id),
            sum(row in edge for edge in edges),
        )
        for row, doc_id in enumerate(ids)
    ]


@pytest.mark.parametrize(
    "settings",
    [
        JaccardSettings(),
        JaccardSettings(shingle_words=3, min_percent=90, group_sets=4, list_entries=5),
        JaccardSettings(shingle_words=1, min_percent=50, group_shingles=100),
    ],
    ids=["default", "tiny groups", "loose"],
)
def test_components_and_link_counts_match_brute_force(
    spark, without_broadcasts, settings
):
    rows = make_near_duplicates()
    actual = similarity_components(documents(spark, rows), settings)
    assert_same_rows(actual.collect(), by_hand(rows, settings))


def test_index_skips_blocks_by_size_and_entries_by_position():
    entries = [(50, 0, 1), (100, 0, 2), (100, 5, 3), (100, 6, 4), (108, 8, 5)]
    arrow_type = pa.list_(
        pa.struct({name: pa.int64() for name in ("size", "position", "group")})
    )
    (pairs,) = probe_posting_lists(pa.array([entries], arrow_type), min_percent=90)
    cross_group_pairs = {(pair["low"], pair["high"]) for pair in pairs.to_pylist()} - {
        (1, 1),
        (2, 2),
        (3, 3),
    }
    assert cross_group_pairs == {(2, 3), (2, 5)}


def test_links_large_near_duplicate_cluster_without_enumerating_pairs(spark):
    template = " ".join(random_words(random.Random(0), 40))
    text = F.concat(F.lit(f"{template} ticket"), F.col("id").cast("string")).alias(
        "text"
    )
    actual = similarity_components(
        spark.range(100_000).select(F.expr("id AS doc_id"), text)
    )
    assert actual.groupBy("component_id", "n_links").count().collect() == [
        (0, 99_999, 100_000)
    ]


def test_deduplication_keeps_lowest_doc_id_per_component(spark):
    rows = [
        (3, "One two"),
        (2, "one  TWO"),
        (2, "one  TWO"),
        (4, None),
        (5, ""),
        (None, "x"),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 2, 4, 5]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_empty_or_blank_input_produces_no_links(spark, rows):
    actual = similarity_components(documents(spark, rows)).collect()
    assert_same_rows(actual, [(doc_id, 0, doc_id, 0) for doc_id, _ in rows])
