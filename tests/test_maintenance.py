from datetime import timedelta

import pytest

from starblend.plans.maintenance import as_initial_load, latest_ratings, merge_ratings
from starblend.queries import maintenance
from starblend.sources.files import Journal
from starblend.sources.tables import KeyedTable
from tests.brute_force import assert_same_rows
from tests.made_up_shop import INVALID_LINES, START

SCHEMA = "user_id string, parent_asin string, review_id long, rating double, reviewed_at timestamp_ntz"


@pytest.mark.parametrize(
    "job",
    [
        maintenance.upsert_latest_ratings,
        maintenance.upsert_product_titles,
        maintenance.extend_id_mappings,
    ],
)
def test_merge_is_idempotent(odd, tmp_path, job):
    initial_rows = odd.rows(job, output_dir=str(tmp_path))
    initial_paths = set(tmp_path.rglob("*"))
    assert_same_rows(odd.rows(job, output_dir=str(tmp_path)), initial_rows)
    assert {row[-1] for row in initial_rows} & {"inserted", True}
    assert set(tmp_path.rglob("*")) == initial_paths


def test_ignored_title_lines_are_counted(odd, reported):
    odd.rows(maintenance.upsert_product_titles)
    assert reported("title export") == {"ignored_lines": len(INVALID_LINES) + 2}


@pytest.fixture
def ratings(spark, tmp_path):
    initial_rows = [
        ("u", product, 5, 1.0, START) for product in ("late", "undated", "tie", "same")
    ]
    table = KeyedTable(spark, str(tmp_path), ["user_id", "parent_asin"])
    table.replace(
        as_initial_load(latest_ratings(spark.createDataFrame(initial_rows, SCHEMA)))
    )
    return table


def test_merge_updates_only_when_review_is_at_least_as_recent(spark, ratings):
    batch = [
        ("u", "late", 9, 5.0, START - timedelta(days=1)),
        ("u", "undated", 9, 5.0, None),
        ("u", "tie", 4, 5.0, START),
        ("u", "same", 5, 5.0, START),
        ("u", "new", 1, 5.0, None),
    ]
    merged_df = merge_ratings(ratings, spark.createDataFrame(batch, SCHEMA))
    assert {
        row.parent_asin: (row.rating, row.change) for row in merged_df.collect()
    } == {
        "late": (1.0, "kept"),
        "undated": (1.0, "kept"),
        "tie": (1.0, "kept"),
        "same": (5.0, "updated"),
        "new": (5.0, "inserted"),
    }


def test_interrupted_merge_leaves_table_unchanged(spark, ratings, monkeypatch):
    def interrupt_write(*_):
        raise InterruptedError

    rows_before = ratings.read().collect()
    monkeypatch.setattr(Journal, "write", interrupt_write)
    with pytest.raises(InterruptedError):
        merge_ratings(
            ratings, spark.createDataFrame([("u", "tie", 6, 5.0, START)], SCHEMA)
        )
    assert_same_rows(ratings.read().collect(), rows_before)
