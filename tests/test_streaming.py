"""Test streaming jobs with out-of-order batches and restarts after failures around commits."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starblend.functions.ratings import enhanced_rating
from starblend.models.factorization import FactorModel
from starblend.models.metrics import prediction_errors
from starblend.operators.joins import FactTable
from starblend.queries import sentiment, streams
from starblend.sources.files import Journal
from starblend.sources.inputs import Inputs
from starblend.sources.tables import StoredTable
from starblend.streaming import recommender, reviews
from starblend.streaming.feeds import read_parquet_stream, read_table_stream
from tests.brute_force import assert_same_rows
from tests.made_up_shop import write_edge_case_shop, write_table


def make_out_of_order_stream(shop, table_name, source_dir):
    df = Inputs(shop.spark, shop.folder).table(table_name)
    rows = df.collect()
    random.Random(5).shuffle(rows)
    for part in range(3):
        write_table(source_dir / f"{part}.parquet", table_name, rows[part::3])
    return read_parquet_stream(shop.spark, str(source_dir), df.schema, batch_bytes=1)


def run_with_restarts(make_job, monkeypatch):
    """Fail the job once just before a batch commit and once just after, then run to completion."""
    original_write = Journal.write
    for fail_batch_id, after_commit in ((1, False), (2, True)):

        def fail(
            journal,
            version,
            record,
            fail_batch_id=fail_batch_id,
            after_commit=after_commit,
        ):
            if after_commit or record.get("batch_id") != fail_batch_id:
                original_write(journal, version, record)
            if record.get("batch_id") == fail_batch_id:
                raise InterruptedError("planned stop")

        with monkeypatch.context() as patch:
            patch.setattr(Journal, "write", fail)
            with pytest.raises(StreamingQueryException, match="planned stop"):
                make_job().catch_up()
    return make_job().catch_up()


def test_base_reviews_recover_after_restarts(odd, tmp_path, monkeypatch):
    feed = make_out_of_order_stream(odd, "new_reviews", tmp_path / "feed")
    titles = odd.run().titles
    path = f"{tmp_path}/table"
    table = run_with_restarts(
        lambda: reviews.base_reviews_job(feed, titles, path), monkeypatch
    )
    assert_same_rows(table.collect(), odd.sql(streams.TITLED_ARRIVALS_SQL))


@pytest.mark.parametrize(
    ("name", "job", "statement"),
    [
        ("reviews", reviews.product_ratings_job, streams.PRODUCT_RATINGS_SQL),
        ("new_reviews", reviews.daily_sentiment_job, streams.DAILY_SENTIMENT_SQL),
    ],
    ids=["products", "days"],
)
def test_running_totals_recover_after_restarts(
    odd, tmp_path, monkeypatch, name, job, statement
):
    feed = make_out_of_order_stream(odd, name, tmp_path / "feed")
    table = run_with_restarts(lambda: job(feed, f"{tmp_path}/table"), monkeypatch)
    assert_same_rows(table.collect(), odd.sql(statement))


def test_user_activity_recovers_after_restarts(odd, tmp_path, monkeypatch):
    feed = make_out_of_order_stream(odd, "reviews", tmp_path / "feed")
    path = f"{tmp_path}/table"
    table = run_with_restarts(
        lambda: reviews.user_activity_job(feed, path), monkeypatch
    )
    active_users = table.where("is_active").drop("is_active")
    assert_same_rows(active_users.collect(), odd.sql(streams.THIRD_REVIEWS_SQL))


def test_retried_requests_are_deduplicated_across_restarts(odd, tmp_path, monkeypatch):
    requests = make_out_of_order_stream(odd, "rec_requests", tmp_path / "feed")
    path = f"{tmp_path}/table"
    schema = "user_id string, matches array<struct<id: string, score: double>>"
    recs = odd.spark.createDataFrame([("u1", [("p1", 4.0)])], schema)
    table = run_with_restarts(
        lambda: recommender.serving_job(requests, recs, path), monkeypatch
    )
    expected = odd.sql("SELECT DISTINCT request_id FROM rec_requests")
    assert_same_rows(table.select("request_id").collect(), expected)


def latest_enhanced_ratings(shop):
    oldest_first = shop.new_reviews.sort_values(
        ["reviewed_at", "review_id"], na_position="first"
    )
    latest_ids = set(oldest_first.groupby(["user_id", "parent_asin"]).review_id.last())
    return [
        (user, product, review_id, *values)
        for review_id, user, product, *values in shop.trained_rows(
            sentiment.score_new_reviews
        )
        if review_id in latest_ids
    ]


def test_enhanced_ratings_use_latest_reviews(shop):
    actual = shop.trained_rows(streams.stream_enhanced_ratings)
    assert_same_rows(actual, latest_enhanced_ratings(shop))


def test_enhanced_ratings_recover_after_restarts(odd, tmp_path, monkeypatch):
    feed = make_out_of_order_stream(odd, "new_reviews", tmp_path / "feed")
    path = f"{tmp_path}/table"
    model = odd.run().sentiment_model
    table = run_with_restarts(
        lambda: reviews.enhanced_ratings_job(feed, model, path), monkeypatch
    )
    assert_same_rows(table.collect(), latest_enhanced_ratings(odd))


def test_factor_updates_count_ratings_exactly_once_across_restarts(
    odd, tmp_path, monkeypatch
):
    feed = make_out_of_order_stream(odd, "new_reviews", tmp_path / "feed")
    path = f"{tmp_path}/table"
    run = odd.run()
    table = run_with_restarts(
        lambda: recommender.factor_updates_job(feed, run, path), monkeypatch
    )
    expected_count = run.training_ratings.count() + len(odd.new_reviews)
    counts_by_kind = dict(table.groupBy("kind").sum("observations").collect())
    assert counts_by_kind == {"user": expected_count, "product": expected_count}


def test_only_factors_with_new_ratings_are_updated(shop):
    rows = shop.trained_rows(streams.stream_factor_updates)
    for kind, column, trained_factors in (
        ("user", "user_id", shop.user_factors),
        ("product", "parent_asin", shop.product_factors),
    ):
        actual, rated_ids = {r.id: r for r in rows if r.kind == kind}, set(
            shop.new_reviews[column]
        )
        assert set(actual) == set(trained_factors) | rated_ids
        assert {key for key, row in actual.items() if row.drift != 0} == rated_ids
        assert all(
            len(row.factors) == 5 and min(row.factors) >= 0 for row in actual.values()
        )


def test_updated_factors_improve_holdout_coverage_and_beat_baseline(sample, tmp_path):
    run = sample.run()
    is_held_out = F.xxhash64("review_id") % 4 == 0
    feed = read_table_stream(run.inputs, "new_reviews", str(tmp_path)).where(
        ~is_held_out
    )
    table = recommender.factor_updates_job(feed, run, f"{tmp_path}/table").catch_up()
    holdout = run.sentiment_model.score(run.inputs.new_reviews().where(is_held_out))
    holdout = FactTable(holdout.withColumn("enhanced_rating", enhanced_rating()))
    mean_rating = sample.scored.enhanced_rating.mean()
    stale_metrics, updated_metrics = (
        prediction_errors(model.predict(holdout), baseline=mean_rating)
        for model in (run.model, FactorModel.from_table(table, run.model.settings))
    )
    assert updated_metrics.scored_ratings > 1.1 * stale_metrics.scored_ratings
    assert updated_metrics.rmse < 0.95 * updated_metrics.baseline_rmse


@pytest.mark.parametrize("at_first", [1, 2, 4])
def test_stream_ingests_new_files_for_any_initial_file_count(odd, tmp_path, at_first):
    rows = Inputs(odd.spark, odd.folder).table("reviews").collect()
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    for parts in (range(at_first), range(at_first, 5), ()):
        for part in parts:
            write_table(
                data_dir / "reviews.parquet" / f"{part}.parquet",
                "reviews",
                rows[part::5],
            )
        table = streams.stream_product_ratings(
            odd.spark, str(data_dir), str(output_dir)
        )
    assert_same_rows(table.collect(), odd.sql(streams.PRODUCT_RATINGS_SQL))
    assert odd.spark.read.parquet(f"{output_dir}/feed-*").isEmpty() == (at_first == 4)


def test_single_file_is_split_into_micro_batches(odd, tmp_path):
    streams.stream_product_ratings(odd.spark, odd.folder, str(tmp_path))
    assert len(StoredTable(odd.spark, f"{tmp_path}/product_ratings").parts()) == 3


def test_resumed_stream_reuses_original_models(odd, tmp_path):
    data_dir = write_edge_case_shop(tmp_path / "data")
    output_dir = f"{tmp_path}/output"
    before = streams.stream_factor_updates(odd.spark, data_dir, output_dir).collect()
    write_table(
        tmp_path / "data" / "reviews.parquet",
        "reviews",
        [(1, "u1", "p1", 1.0, "other")],
    )
    assert_same_rows(
        streams.stream_factor_updates(odd.spark, data_dir, output_dir).collect(), before
    )
