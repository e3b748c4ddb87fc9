import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starblend.functions.kernels import ItemBlock, solve_non_negative
from starblend.operators import vector_search
from starblend.operators.layout import create_small_df
from starblend.operators.vector_search import SearchLimits, top_k_matches
from tests import brute_force
from tests.brute_force import assert_same_rows

# Sample from a small set of values so that ties and zero vectors are common.
VECTORS = st.lists(st.sampled_from([-1.0, 0.0, 0.1, 0.3, 2.0]), min_size=3, max_size=3)


@settings(deadline=None, database=None)
@given(
    items=st.dictionaries(st.text("ab ", max_size=4), VECTORS, min_size=1, max_size=60),
    queries=st.lists(
        st.tuples(VECTORS, st.lists(st.text("ab ", max_size=2))), min_size=1
    ),
    k=st.integers(1, 6),
)
def test_block_search_matches_brute_force(items, queries, k):
    block = ItemBlock(pa.table({"id": list(items), "vector": list(items.values())}))
    batch = pa.record_batch(
        {
            "vector": [vector for vector, _ in queries],
            "excluded": pa.array(
                [ids or None for _, ids in queries], pa.list_(pa.string())
            ),
            "floor": [-np.inf] * len(queries),
        }
    )
    actual = [
        [tuple(m.values()) for m in matches]
        for matches in block.search(batch, k).to_pylist()
    ]
    assert actual == [
        brute_force.top_k(vector, items, ids, k) for vector, ids in queries
    ]


def test_block_search_prunes_most_candidates_for_unit_vectors():
    vectors = np.random.default_rng(0).random((80_000, 5))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    block = ItemBlock(pa.table({"id": range(len(vectors)), "vector": list(vectors)}))
    queries = {"vector": list(vectors[:200]), "excluded": [[n] for n in range(200)]}
    actual = block.search(
        pa.record_batch({**queries, "floor": [-np.inf] * 200}), 10
    ).to_pylist()
    expected = np.argsort(-vectors[:200] @ vectors.T, axis=1)[:, 1:11]
    assert [
        [match["id"] for match in matches] for matches in actual
    ] == expected.tolist()
    assert block.scored_pairs / 200 < len(vectors) / 10


@settings(deadline=None, database=None)
@given(
    seed=st.integers(0, 10_000), rank=st.integers(1, 6), observations=st.integers(1, 9)
)
def test_non_negative_solutions_are_optimal(seed, rank, observations):
    rng = np.random.default_rng(seed)
    features = rng.choice([0.0, 0.5, 1.0, 3.0, -1.0], (8, observations, rank))
    targets = rng.uniform(-1, 5, (8, observations))
    systems = features.transpose(0, 2, 1) @ features + 0.2 * observations * np.eye(rank)
    actual = solve_non_negative(systems, np.einsum("nor,no->nr", features, targets))
    expected = [
        brute_force.ridge_non_negative(x, y, 0.2) for x, y in zip(features, targets)
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-7)


def random_vectors(rng, kind, prefix, count):
    vectors = (
        rng.normal(size=(count, 4)) if kind == "signed" else rng.random((count, 4)) ** 2
    )
    if kind == "unit":
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[: count // 3] = vectors[0]
    vectors[-2:] = 0.0
    return {f"{prefix}{n}": vector.tolist() for n, vector in enumerate(vectors)}


@pytest.mark.parametrize(
    ("shape", "limits"),
    [
        ("positive", SearchLimits()),
        ("positive", SearchLimits(head=20, cone=15, block=25)),
        ("unit", SearchLimits(copies=3)),
        ("unit", SearchLimits(head=40, cone=10, block=30)),
        ("signed", SearchLimits(head=3, cone=10, cones=5, block=40)),
    ],
)
def test_search_matches_brute_force_regardless_of_limits(spark, shape, limits):
    rng = np.random.default_rng(4)
    items = random_vectors(rng, shape, "i", 300)
    queries = random_vectors(rng, shape, "q", 90)
    excluded = {
        query: {item for item, _ in brute_force.top_k(vector, items, (), n % 9)}
        for n, (query, vector) in enumerate(queries.items())
    }
    excluded.update(q1=set(items), q2=set(items) - {"i7", "i250"})
    pairs = [(query, item) for query in queries for item in excluded[query]]
    actual = top_k_matches(
        create_small_df(spark, queries.items(), "id string, vector array<double>"),
        create_small_df(spark, items.items(), "id string, vector array<double>"),
        create_small_df(
            spark, pairs * 2 + [("q3", "unknown")], "query string, item string"
        ),
        5,
        limits,
    )
    expected = [
        (q, brute_force.top_k(queries[q], items, excluded[q], 5)) for q in queries
    ]
    assert_same_rows(actual.collect(), expected)


def test_search_prunes_low_norm_tail(spark):
    schema = "id string, vector array<double>"
    items = create_small_df(
        spark, [(f"i{n:02d}", [float(n), 1.0]) for n in range(30)], schema
    )
    queries = create_small_df(spark, [("q", [1.0, 0.0])], schema)
    no_exclusions = create_small_df(spark, [], "query string, item string")
    actual = top_k_matches(
        queries, items, no_exclusions, 2, SearchLimits(head=10)
    ).collect()
    assert_same_rows(actual, [("q", [("i29", 29.0), ("i28", 28.0)])])


def test_lowest_norm_items_rank_first_when_all_scores_are_negative(spark):
    schema = "id string, vector array<double>"
    items = {f"i{n:02d}": [float(n), 0.0] for n in range(1, 30)}
    items.update({f"long{n}": [5.0, 100.0 + n] for n in range(10)})
    actual = top_k_matches(
        create_small_df(spark, [("q", [-1.0, 0.0])], schema),
        create_small_df(spark, items.items(), schema),
        create_small_df(spark, [], "query string, item string"),
        2,
        SearchLimits(head=8, cone=1),
    )
    assert_same_rows(actual.collect(), [("q", [("i01", -1.0), ("i02", -2.0)])])


def test_large_group_of_duplicate_vectors_is_not_scored_per_query(spark):
    items = spark.range(300_000).selectExpr(
        "format_string('i%06d', id) AS id", "array(1D, 2D)"
    )
    queries = spark.range(50_000).selectExpr("string(id)", "array(1D, double(id))")
    excluded = items.where("id < 'i200000'").selectExpr("'7'", "id")
    actual = (
        top_k_matches(queries, items, excluded, 2)
        .groupBy("matches.id")
        .count()
        .collect()
    )
    assert_same_rows(
        actual, [(["i000000", "i000001"], 49_999), (["i200000", "i200001"], 1)]
    )


def test_cone_probes_are_shuffled_once(spark, without_broadcasts, shuffled_bytes):
    vector_expr = "transform(sequence(1, 100), n -> xxhash64(id, n) / 1e19) AS vector"
    items = spark.range(20).selectExpr("string(id) AS id", vector_expr)
    cones = vector_search._build_cones(items, 1, 5000)
    exprs = ("string(id) AS query_id", vector_expr, "-100D AS floor", "0L AS cone")
    probes = spark.range(3000).selectExpr(*exprs)
    excluded = items.selectExpr("id query_id", "id")
    actual = vector_search._search_cones(probes, cones, excluded, 1, 5000).collect()
    assert len(actual) == 3000 and all(query != match.id for query, (match,) in actual)
    assert shuffled_bytes() < 1.5 * 3000 * 100 * 8


def test_duplicate_vectors_do_not_cause_shuffle_of_unrelated_exclusions(
    spark, shuffled_bytes
):
    items = spark.range(10).selectExpr("string(id)", "array(1D, 2D)")
    queries = spark.range(1).selectExpr("'q'", "array(1D, 1D)")
    excluded = spark.range(200_000).selectExpr(
        "'q'", "IF(id = 0, '0', md5(string(id)))"
    )
    actual = top_k_matches(
        queries, items, excluded, 1, SearchLimits(copies=2)
    ).collect()
    assert_same_rows(actual, [("q", [("1", 3.0)])])
    assert shuffled_bytes() < 100_000
