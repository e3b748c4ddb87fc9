import random
import re
import string
from itertools import takewhile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starblend.llm import queries
from starblend.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from starblend.llm.tiling import greedy_tiles
from starblend.operators.layout import create_small_df
from tests.brute_force import assert_same_rows
from tests.llm.made_up_corpus import (
    CONFLICTING_COLUMNS,
    documents,
    fold,
    random_words,
    edge_case_rows,
)

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force_tiles(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []
    while True:
        matches = [
            (
                -len(
                    list(
                        takewhile(
                            lambda pair: pair[0] == pair[1], zip(pattern[p:], text[t:])
                        )
                    )
                ),
                p,
                t,
            )
            for p in range(len(pattern))
            for t in range(len(text))
            if pattern[p] == text[t]
        ]
        neg_length, p, t = min(matches, default=(0, 0, 0))
        if (length := -neg_length) < min_match:
            return tiles
        tiles.append((p, t, length))
        pattern[p : p + length], text[t : t + length] = [object()] * length, [
            object()
        ] * length


WORDS = st.lists(st.integers(-1, 1), max_size=30)


@settings(deadline=None, database=None, max_examples=300)
@given(pattern=WORDS, text=WORDS, min_match=st.integers(1, 4))
def test_greedy_tiling_selects_longest_matches_first(pattern, text, min_match):
    assert greedy_tiles(pattern, text, min_match) == brute_force_tiles(
        pattern, text, min_match
    )


def test_find_contamination_matches_brute_force(spark, without_broadcasts):
    rng = random.Random(2)
    shared_prefix = random_words(rng, 12)
    items = [random_words(rng, length) for length in (4, 5, 20, 30, 40)]
    items += [
        shared_prefix + random_words(rng, length) for length in (0, 6, 12, 13, 20, 30)
    ]
    texts = [" ".join(shared_prefix)]
    for item in items * 6:
        chunk_size = rng.randint(4, 10)
        chunks = [
            item[start : start + chunk_size]
            for start in range(0, len(item), chunk_size)
        ]
        chunks = (
            rng.sample(chunks, rng.randint(1, len(chunks))) + [random_words(rng, 9)] * 2
        )
        rng.shuffle(chunks)
        texts.append("?! ".join(" ".join(chunk).replace("k", "K") for chunk in chunks))
    rows = [*enumerate(texts), (3, texts[3]), (3, texts[15])]
    benchmark = [(n, ", ".join(item)) for n, item in enumerate(items)]

    expected = set()
    for doc_id, text in rows:
        words = re.findall(f"[^ \t-\r{re.escape(string.punctuation)}]+", fold(text))
        for item_id, item in enumerate(items):
            tiles = tuple(brute_force_tiles(item, words, 5))
            if (coverage := sum(tile[2] for tile in tiles) / len(item)) >= 0.5:
                expected.add((doc_id, item_id, coverage, tiles))
    edge_case_items = [benchmark[3], (50, None), (51, ""), (None, texts[1])]
    df = documents(spark, [*rows, *edge_case_rows(), (None, texts[3])])
    actual = find_contamination(
        df, create_small_df(spark, benchmark + edge_case_items, ITEM_SCHEMA)
    ).collect()
    assert_same_rows(
        [(*row[:3], tuple(map(tuple, row.tiles))) for row in actual], expected
    )
    assert any(len(row.tiles) > 2 for row in actual)


def test_flags_highest_coverage_item_and_drops_contaminated_documents(spark):
    items = [(7, "a b c d e f g h i j"), (8, "a b c d e"), (9, "a b c d e")]
    df = documents(spark, [(1, "x a b c d e"), (2, "a b c d"), (3, None), (None, "a")])
    benchmark_df = create_small_df(spark, items, ITEM_SCHEMA)
    assert_same_rows(
        flag_contaminated(df, benchmark_df).collect(),
        [(1, True, 3, 1.0, 8), (2, False, 0, 0.0, None), (3, False, 0, 0.0, None)],
    )
    clean_df = drop_contaminated(df, benchmark_df)
    assert clean_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 3]


def test_flags_sample_documents_containing_benchmark_items(spark, data_dir, sql):
    exact_matches = sql(
        "SELECT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    )
    contaminated_df = queries.benchmark_contamination(spark, data_dir).where(
        "contaminated"
    )
    flagged = set(map(tuple, contaminated_df.select("doc_id").collect()))
    assert exact_matches and set(exact_matches) <= flagged and len(flagged) < 50


@pytest.mark.parametrize("empty", ["documents", "benchmark"])
def test_empty_input_returns_no_contamination(spark, empty):
    rows = {"documents": [(1, "a b c d e")], "benchmark": [(1, "a b c d e")], empty: []}
    benchmark_df = create_small_df(spark, rows["benchmark"], ITEM_SCHEMA)
    assert (
        find_contamination(documents(spark, rows["documents"]), benchmark_df).collect()
        == []
    )
