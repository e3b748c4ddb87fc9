import math
import random

import numpy as np
import pytest

from starblend.llm.top_k import VerticalBlock, quantize, top_inner_products
from starblend.operators.layout import create_small_df
from tests.brute_force import assert_same_rows

SCHEMA = "vec_id bigint, vector array<bigint>, score string, rank string"


def by_hand(queries, candidates, k):
    def filter_valid(rows):
        non_null = [row for row in rows if None not in row and None not in row[1]]
        return [
            (key, vector)
            for key, vector in non_null
            if sum(x * x for x in vector) < 2**63
        ]

    for query_id in {key for key, _ in filter_valid(queries)}:
        max_scores = {}
        for query in (
            vector for key, vector in filter_valid(queries) if key == query_id
        ):
            for key, vector in filter_valid(candidates):
                score = sum(x * y for x, y in zip(query, vector))
                max_scores[key] = max(score, max_scores.get(key, score))
        ranked = sorted(
            max_scores.keys() - {query_id}, key=lambda key: (-max_scores[key], key)
        )[:k]
        yield from (
            (query_id, rank, key, max_scores[key])
            for rank, key in enumerate(ranked, start=1)
        )


@pytest.mark.parametrize(("k", "block_rows"), [(10, 8192), (3, 16), (500, 100)])
def test_top_k_search_matches_brute_force(spark, k, block_rows):
    rng = random.Random(k)
    rows = [
        (n, [rng.randint(-9, 9) * rng.randint(0, 3) for _ in range(30)])
        for n in range(200)
    ]
    rows += [(n, rows[0][1]) for n in range(-100, 0)]
    edge_cases = [
        None,
        [1, None],
        [],
        [0] * 30,
        [5],
        [1] * 70,
        [3_000_000_001, 1],
        [2**62],
    ]
    edge_cases = [
        *enumerate(edge_cases, start=300),
        (None, [9] * 30),
        rows[5],
        (5, [9] * 30),
        (308, edge_cases[6]),
    ]
    queries = rows[::20] + edge_cases
    candidates = rows + edge_cases
    input_dfs = (create_small_df(spark, side, SCHEMA) for side in (queries, candidates))
    actual_df = top_inner_products(*input_dfs, k, block_rows)
    assert_same_rows(actual_df.collect(), by_hand(queries, candidates, k))


def test_score_bounds_prune_to_top_k_candidates():
    vectors = np.random.default_rng(0).integers(-128, 128, (5000, 64))
    ids, scores = VerticalBlock(np.arange(5000), vectors).survivors(0, vectors[0], 10)
    assert set(ids) == set(1 + np.argsort(vectors[1:] @ vectors[0])[-10:])
    assert (scores == vectors[ids] @ vectors[0]).all()


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.0001], [math.nan], [math.inf], [1.0, None], None, []]
    vectors_df = create_small_df(spark, zip(vectors), "x array<float>")
    actual = [vector for (vector,) in vectors_df.select(quantize("x", 1024)).collect()]
    assert actual == [[512, -1], None, None, None, None, []]


def test_empty_input_or_self_match_returns_no_rows(spark):
    one_row_df, empty_df = (
        create_small_df(spark, rows, SCHEMA) for rows in ([(1, [1])], [])
    )
    for input_dfs in (
        (one_row_df, empty_df),
        (empty_df, one_row_df),
        (one_row_df, one_row_df),
    ):
        assert top_inner_products(*input_dfs, k=3).collect() == []
