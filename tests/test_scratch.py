"""Test that multi-step jobs keep only their final result in the shared scratch directory."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import cloudpickle

from starblend.queries import matrix
from starblend.sources.scratch import (
    IterationState,
    materialize,
    scratch_path,
    stores_only_result,
)


@pytest.fixture
def new_tables(spark):
    """Return a callable that lists the scratch directories created since the test started."""
    root = Path(urlparse(scratch_path(spark, "unused")).path).parent
    existing_dirs = set(root.iterdir())
    return lambda: set(root.iterdir()) - existing_dirs


@stores_only_result
def doubled(rows):
    state_df = IterationState(rows.sparkSession, "state").store(rows)
    return materialize(state_df.union(state_df), "twice")


def test_materialize_is_serializable():
    assert callable(cloudpickle.loads(cloudpickle.dumps(materialize)))


def test_nested_jobs_keep_only_outer_result(spark, new_tables):
    @stores_only_result
    def quadruple_rows(rows):
        return doubled(doubled(rows))

    input_df = materialize(spark.range(5), "given")
    assert quadruple_rows(rows=input_df).count() == 4 * input_df.count() == 20
    assert len(new_tables()) == 2


def test_failed_job_cleans_up_without_affecting_later_tables(spark, new_tables):
    @stores_only_result
    def failing_job(session):
        materialize(session.range(5), "step")
        raise InterruptedError("planned stop")

    with pytest.raises(InterruptedError):
        failing_job(spark)
    assert not new_tables()
    materialize(spark.range(5), "later")
    assert [table.name.split("-")[0] for table in new_tables()] == ["later"]


@pytest.mark.parametrize(
    "job", [matrix.dense_rating_core, matrix.rating_graph_components]
)
def test_iterative_jobs_keep_only_result_table(odd, new_tables, job):
    assert job(odd.spark, odd.folder).count() > 0
    assert len(new_tables()) == 1
