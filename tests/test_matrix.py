import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from starblend.analytics import graph
from starblend.functions.ratings import clip_to_stars
from starblend.models.biases import fit_biases
from starblend.queries import matrix
from tests import brute_force
from tests.brute_force import assert_same_rows

RATING_COLUMNS = ["review_id", "user_id", "parent_asin", "rating"]


def test_rating_matrix_blends_scores_and_indexes_ids_in_sorted_order(shop, reported):
    scored = shop.scored.assign(
        user_index=pd.factorize(shop.scored.user_id, sort=True)[0],
        product_index=pd.factorize(shop.scored.parent_asin, sort=True)[0],
    )
    actual = shop.trained_frame(matrix.build_rating_matrix)
    assert_same_rows(actual.values.tolist(), scored[actual.columns].values.tolist())
    sizes = {
        "num_users": scored.user_id.nunique(),
        "num_products": scored.parent_asin.nunique(),
    }
    assert reported("rating matrix") == sizes


def test_predictions_are_clipped_to_the_star_scale(spark):
    predictions_df = spark.createDataFrame(
        [(0.3,), (3.2,), (5.7,), (None,)], "x double"
    )
    clipped = predictions_df.select(clip_to_stars(F.col("x"))).collect()
    assert clipped == [(1.0,), (3.2,), (5.0,), (None,)]


def test_sparse_filter_reports_before_and_after_counts(odd, reported):
    filtered_rows = odd.rows(matrix.filter_sparse_ratings)
    expected = {"ratings_before": len(odd.reviews), "ratings_after": len(filtered_rows)}
    assert reported("sparse filter") == expected


def filter_k_core(ratings, min_ratings=3):
    while True:
        user_counts = ratings.groupby("user_id").rating.transform("size")
        product_counts = ratings.groupby("parent_asin").rating.transform("size")
        meets_threshold = (user_counts >= min_ratings) & (product_counts >= min_ratings)
        if meets_threshold.all():
            return ratings[RATING_COLUMNS].values.tolist()
        ratings = ratings[meets_threshold]


def test_k_core_matches_brute_force(shop):
    assert_same_rows(shop.rows(matrix.dense_rating_core), filter_k_core(shop.reviews))


def chain(prefix, length):
    """Build a user-product chain whose inner nodes have exactly three rows, so pruning cascades."""
    parallel_edges = [(f"{prefix}{n}", f"{prefix}{n}") for n in range(length)] * 2
    return parallel_edges + [
        (f"{prefix}{n + 1}", f"{prefix}{n}") for n in range(length - 1)
    ]


def test_k_core_prunes_chain_and_keeps_cycle(spark):
    pairs = (
        chain("ring", 9)
        + [("ring0", "ring8")]
        + chain("tail", 400)
        + [("tail0", "ring3")]
    )
    rows = [(n, *pair, 4.0) for n, pair in enumerate(pairs)]
    ratings = pd.DataFrame(rows, columns=RATING_COLUMNS)
    core = graph.compute_k_core(spark.createDataFrame(ratings)).collect()
    assert_same_rows(core, filter_k_core(ratings))
    assert len(core) == 27


def test_connected_components_match_brute_force(shop):
    edges = [
        (("user", r.user_id), ("product", r.parent_asin))
        for r in shop.reviews.itertuples()
    ]
    expected = []
    for nodes in brute_force.components(edges):
        users = [key for node_type, key in nodes if node_type == "user"]
        summary = (min(users), len(users), len(nodes) - len(users))
        expected += [(*node, *summary) for node in nodes]
    assert_same_rows(shop.rows(matrix.rating_graph_components), expected)


def solve_biases(reviews):
    user_indices, user_ids = pd.factorize(reviews.user_id)
    product_indices, product_ids = pd.factorize(reviews.parent_asin)
    nodes = [("user", key) for key in user_ids] + [
        ("product", key) for key in product_ids
    ]
    node_indices = (user_indices, product_indices + len(user_ids))
    mean = reviews.rating.mean()
    gram = np.zeros((len(nodes), len(nodes)))
    rhs = np.zeros(len(nodes))
    for rows in node_indices:
        np.add.at(rhs, rows, reviews.rating - mean)
        for columns in node_indices:
            np.add.at(gram, (rows, columns), 1)
    biases = np.linalg.solve(gram + 10 * np.eye(len(nodes)), rhs)
    return [
        (*node, int(n), mean + bias)
        for node, n, bias in zip(nodes, gram.diagonal(), biases)
    ]


def test_biases_match_closed_form_solution(shop):
    actual = shop.rows(matrix.rating_bias_baseline)
    assert_same_rows(actual, solve_biases(shop.reviews), tolerance=1e-8)


def test_biases_converge_quickly_when_one_pair_dominates(spark, odd, reported):
    duplicates = pd.DataFrame([(0, "u1", "p1", 1.0)] * 50_000, columns=RATING_COLUMNS)
    reviews = pd.concat([odd.reviews[RATING_COLUMNS], duplicates])
    actual = fit_biases(spark.createDataFrame(reviews)).collect()
    assert_same_rows(actual, solve_biases(reviews), tolerance=1e-8)
    assert reported("bias fit")["iterations"] < 20


def test_infinite_rating_yields_nan_biases_and_logs_warning(spark, caplog):
    rows = fit_biases(
        spark.createDataFrame([(1, "u", "p", math.inf)], RATING_COLUMNS)
    ).collect()
    assert_same_rows([row[:3] for row in rows], [("user", "u", 1), ("product", "p", 1)])
    assert all(math.isnan(row.adjusted_rating) for row in rows)
    assert "infinite" in caplog.text
