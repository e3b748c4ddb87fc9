import csv
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starblend.analytics import overview
from starblend.plans.staging import LineStaging
from starblend.queries import ingestion
from starblend.sources import json_lines
from starblend.sources.files import Journal
from starblend.sources.inputs import Inputs
from starblend.sources.schemas import SchemaError
from starblend.sources.scratch import IterationState, materialize, shared_folder
from starblend.sources.tables import KeyedTable, StoredTable
from tests.brute_force import assert_same_rows
from tests.made_up_shop import INVALID_LINES, write_table, write_tables


@pytest.mark.parametrize(
    "job", [ingestion.load_base_reviews, ingestion.input_quality_audit]
)
def test_schema_error_lists_missing_and_mistyped_columns(spark, tmp_path, job):
    write_table(tmp_path / "product_meta.parquet", "product_meta", [])
    schema = "review_id long, user_id string, parent_asin string, rating string"
    spark.createDataFrame([(1, "u", "p", "5")], schema).write.parquet(
        f"{tmp_path}/reviews.parquet"
    )
    with pytest.raises(
        SchemaError, match="'rating' is string, expected double.*'text'.*missing"
    ):
        job(spark, str(tmp_path))


def test_label_stats_require_rating_column(spark):
    with pytest.raises(SchemaError, match="'rating'"):
        overview.compute_label_stats(spark.range(1))


def test_reload_overwrites_staging_and_reports_metrics(odd, tmp_path, reported):
    for _ in range(2):
        rows = odd.rows(ingestion.load_base_reviews, output_dir=str(tmp_path))
    assert len(rows) == reported("dataset")["total_reviews"] == len(odd.reviews)
    assert reported("dataset")["ratings"] == odd.reviews.rating.value_counts().to_dict()


@pytest.mark.parametrize("distinct", [81, 1500])
def test_reports_full_rating_distribution(spark, tmp_path, reported, distinct):
    ratings = [1 + 4 * n / (distinct - 1) for n in range(distinct)]
    data_dir = write_tables(
        tmp_path, reviews=[(n, "u", "p", r, "") for n, r in enumerate(ratings)]
    )
    ingestion.load_base_reviews(spark, data_dir)
    actual = reported("dataset")["ratings"]
    if distinct > 1000:
        actual = dict(spark.read.parquet(actual).drop("share").collect())
    assert actual == dict.fromkeys(ratings, 1)


def test_missing_review_ids_are_generated_in_file_order(spark, tmp_path):
    df = spark.range(30, numPartitions=3).selectExpr(
        "'u' AS user_id", "'p' AS parent_asin", "double(id) AS rating", "'' AS text"
    )
    df.write.parquet(f"{tmp_path}/reviews.parquet")
    ratings = dict(
        Inputs(spark, str(tmp_path)).reviews().select("review_id", "rating").collect()
    )
    assert [ratings[review_id] for review_id in sorted(ratings)] == list(range(30))


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    inputs = Inputs(spark, write_tables(tmp_path))
    before = inputs.fingerprint("reviews", "stop_words")
    assert inputs.fingerprint("reviews", "stop_words") == before
    write_table(tmp_path / "stop_words.parquet", "stop_words", [("new",)])
    assert inputs.fingerprint("reviews", "stop_words") != before


def test_quarantine_keeps_file_name_and_raw_text(odd, tmp_path):
    for _ in range(2):
        odd.rows(ingestion.stage_product_files, output_dir=str(tmp_path))
    malformed_lines = set(INVALID_LINES) - {"{}"}
    expected = [
        (n, "malformed", name, line) for n, name, line in odd.sql("FROM meta_lines")
    ]
    quarantined = LineStaging(odd.spark, str(tmp_path)).quarantined().collect()
    assert_same_rows(
        quarantined, [row for row in expected if row[-1] in malformed_lines]
    )


def test_json_lines_are_numbered_in_file_order_and_parsed(spark, tmp_path):
    (tmp_path / "b.jsonl").write_text('{"timestamp": 1e3}\n{"timestamp": 1e30}\n')
    (tmp_path / "a.jsonl").write_text(
        '{"rating": NaN}\n\n{"timestamp": 253402300799999}\n'
    )
    parsed_df = json_lines.parse_review_lines(
        json_lines.read_lines(spark, str(tmp_path))
    )
    assert sorted(parsed_df.select("line_id", "status", "reviewed_at").collect()) == [
        (1, "malformed", None),
        (2, "malformed", None),
        (3, "incomplete", datetime(9999, 12, 31, 23, 59, 59, 999_000)),
        (4, "incomplete", datetime(1970, 1, 1, 0, 0, 1)),
        (5, "incomplete", None),
    ]


def test_parse_title_lines_requires_strings_and_ignores_other_fields(spark):
    lines = [
        '{"parent_asin": "p", "title": 12}',
        '{"parent_asin": ["p"], "title": "t"}',
        '{"parent_asin": "p", "title": "null", "categories": 3}',
    ]
    rows = [(n, "export", line) for n, line in enumerate(lines)]
    lines_df = spark.createDataFrame(
        rows, "line_id long, file_name string, line string"
    )
    valid_df = json_lines.parse_title_lines(lines_df).where("status = 'ok'")
    assert valid_df.select("line_id", "title").collect() == [(2, "null")]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    failing_df = spark.range(100).where(
        F.assert_true(F.col("id") < 99, "disk full").isNull()
    )
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="disk full"):
            write(failing_df)
    assert table.read().count() == 3


def test_table_rejects_schema_mismatch_and_read_before_write(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(1))
    with pytest.raises(ValueError, match="holds"):
        table.append(spark.range(1).toDF("other"))


def test_append_compacts_small_parts_without_rewriting_large_part(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), max_parts=3)
    table.append(spark.range(100_000))
    (large_part,) = table.parts()
    for batch in range(6):
        table.append(spark.range(-batch - 1, -batch), batch)
        assert (
            len(table.parts()) <= 3
            and table.parts()[0] == large_part
            and table.has_batch(batch)
        )
    assert table.read().agg(F.count("*"), F.count_distinct("id")).first() == (
        100_006,
        100_006,
    )


def test_upserts_keep_latest_row_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_parts=3)
    expected = {}
    for batch in range(6):
        table.upsert(
            spark.range(batch, batch + 3).withColumn("batch", F.lit(batch)), batch
        )
        expected.update(dict.fromkeys(range(batch, batch + 3), batch))
        assert_same_rows(table.read().collect(), expected.items())
        assert len(table.parts()) <= 3
        assert table.has_batch(batch) and not table.has_batch(batch + 1)


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_parts=2)
    table.replace(spark.range(100_000).withColumn("value", F.lit(0)))
    (base_part,) = table.parts()
    for value in (1, 2, 3):
        table.upsert(spark.range(value, value + 2).withColumn("value", F.lit(value)))
    assert len(table.parts()) == 2 and table.parts()[0] == base_part
    assert table.read().count() == 100_000
    assert_same_rows(
        table.read().where("value > 0").collect(), [(1, 1), (2, 2), (3, 3), (4, 3)]
    )


def test_journal_counts_records_and_rejects_conflicting_write(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    for version in range(9):
        assert len(journal) == version
        journal.write(version, {"n": version})
    with pytest.raises(RuntimeError, match="another job"):
        journal.write(8, {"n": "late"})
    assert journal.records() == [{"n": version} for version in range(9)]


def test_materialize_writes_to_shared_folder(spark):
    (path,) = materialize(spark.range(1, numPartitions=1), "probe").inputFiles()
    assert shared_folder(spark).removeprefix("file:") in path


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_iteration_state_retains_only_last_two_states(spark):
    states = IterationState(spark, "probe")
    files = [
        states.store(spark.range(1, numPartitions=1)).inputFiles()[0] for _ in range(4)
    ]
    assert [Path(f.removeprefix("file:")).exists() for f in files] == [
        False,
        False,
        True,
        True,
    ]


def test_read_keys_shuffles_only_matching_rows(
    spark, tmp_path, without_broadcasts, shuffled_bytes
):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(
        spark.range(100_000).selectExpr("id", "IF(id < 3, 'old', md5(string(id))) AS v")
    )
    table.upsert(spark.range(2, 4).selectExpr("id", "'new' AS v"))
    keys = spark.createDataFrame([(1,), (2,), (2,), (-1,), (None,)], "id int")
    assert sorted(table.read_keys(keys).collect()) == [(1, "old"), (2, "new")]
    assert shuffled_bytes() < 100_000
