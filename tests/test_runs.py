from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from starblend import FactorSettings, Run, RunSettings, SentimentSettings
from starblend.models import sentiment
from starblend.plans.run import StagedRun
from starblend.session import overridden
from starblend.sources.inputs import Inputs
from tests.brute_force import auc
from tests.made_up_shop import write_edge_case_shop, write_table

FAST_SETTINGS = RunSettings(
    sentiment=SentimentSettings(max_iter=3), factors=(FactorSettings(max_iter=2),)
)
STAGES = ("sentiment", "matrix", "recommender", "recommend")


def test_recommended_products_have_above_average_ratings(sample):
    recs = sample.run().recommendations.toPandas()
    product_means = sample.reviews.groupby("parent_asin").rating.mean()
    assert recs.user_id.nunique() >= 0.95 * len(sample.active)
    assert recs.product_id.map(product_means).mean() > sample.reviews.rating.mean()


def test_change_rebuilds_affected_and_downstream_stages(spark, tmp_path):
    data_dir = write_edge_case_shop(tmp_path / "data")

    def get_rebuilt_stages(**changes):
        stages = []
        run = Run(
            spark,
            data_dir,
            f"{tmp_path}/run",
            replace(FAST_SETTINGS, **changes),
            stages.append,
        )
        assert not run.recommendations.isEmpty()
        return tuple(stages)

    assert get_rebuilt_stages() == STAGES
    assert get_rebuilt_stages() == ()
    assert get_rebuilt_stages(list_length=2) == STAGES[3:]
    assert get_rebuilt_stages(min_ratings=3) == STAGES[2:]
    assert get_rebuilt_stages(sentiment_weight=0.5) == STAGES[1:]
    write_table(tmp_path / "data" / "stop_words.parquet", "stop_words", [("door",)])
    assert get_rebuilt_stages() == STAGES


def test_file_arriving_during_load_reaches_all_stages_of_next_run(odd, tmp_path):
    rows = Inputs(odd.spark, odd.folder).table("reviews").collect()
    write_table(tmp_path / "product_meta.parquet", "product_meta", [])
    write_table(tmp_path / "reviews.parquet" / "0.parquet", "reviews", rows[::2])

    def write_late_file(stage):
        if stage == "load":
            write_table(
                tmp_path / "reviews.parquet" / "1.parquet", "reviews", rows[1::2]
            )

    def get_row_counts(before_finish):
        run = StagedRun(
            odd.spark, str(tmp_path), f"{tmp_path}/run", FAST_SETTINGS, before_finish
        )
        return {df.count() for df in (run.reviews, run.scored, run.ratings)}

    (initial_count,) = get_row_counts(write_late_file)
    assert initial_count < len(odd.reviews) and get_row_counts(None) == {
        len(odd.reviews)
    }


def test_review_text_is_written_once_and_never_shuffled(
    odd, tmp_path, monkeypatch, capsys
):
    original_write = DataFrameWriter.parquet
    original_fit = sentiment.LogisticRegression.fit

    def explain_write(writer, path):
        writer._df.explain("formatted")
        original_write(writer, path)

    def explain_fit(estimator, df):
        df.explain("formatted")
        return original_fit(estimator, df)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_write)
    monkeypatch.setattr(sentiment.LogisticRegression, "fit", explain_fit)
    with overridden(odd.spark, {"spark.sql.files.openCostInBytes": "1"}):
        scored_df = StagedRun(
            odd.spark, odd.folder, str(tmp_path), FAST_SETTINGS
        ).scored
    assert scored_df.count() == len(odd.reviews)
    plans = capsys.readouterr().out
    assert "text:string" in plans and "features" in plans and "Exchange" not in plans
    files = (
        path
        for path in tmp_path.rglob("*.parquet")
        if "text" in pq.read_schema(path).names
    )
    assert {path.parent.name for path in files} == {"reviews"}


def test_sample_size_limits_run_to_lowest_review_ids(odd):
    run = Run(odd.spark, odd.folder, settings=replace(FAST_SETTINGS, sample_size=50))
    first_ids = {
        key for (key,) in odd.sql("SELECT review_id FROM reviews ORDER BY 1 LIMIT 50")
    }
    assert {row.review_id for row in run.scored.collect()} == first_ids & set(
        odd.reviews.review_id
    )


@pytest.mark.parametrize(
    "options",
    [
        {"list_length": 0},
        {"list_length": 11},
        {"list_length": True},
        {"sentiment_weight": 1.5},
    ],
    ids=str,
)
def test_invalid_settings_are_rejected(options):
    with pytest.raises(ValueError, match=next(iter(options))):
        RunSettings(**options)
