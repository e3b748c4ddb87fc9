"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import logging
import os
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starblend.session import SESSION_SETTINGS, overridden
from tests.brute_force import ShopFixture
from tests.made_up_shop import write_edge_case_shop, write_tables

BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **SESSION_SETTINGS,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, so use one far from UTC.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample(spark, tmp_path_factory):
    """A dataset of 10,000 realistic reviews, large enough to evaluate the models."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return ShopFixture(spark, folder, str(tmp_path_factory.mktemp("sample-run")))


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    """A few hundred synthetic reviews covering edge cases, with auto-broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set(BROADCAST_THRESHOLD, "-1")
    folder = write_edge_case_shop(tmp_path_factory.mktemp("odd shop"))
    return ShopFixture(session, folder, str(tmp_path_factory.mktemp("odd-run")))


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """A dataset of empty tables."""
    folder = write_tables(tmp_path_factory.mktemp("empty"))
    return ShopFixture(spark, folder, str(tmp_path_factory.mktemp("empty-run")))


@pytest.fixture
def without_broadcasts(spark):
    """Disable auto-broadcast joins so small tables use the same join strategies as large ones."""
    with overridden(spark, {BROADCAST_THRESHOLD: "-1"}):
        yield


@pytest.fixture(params=["sample", "odd", "empty"])
def shop(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def reported(caplog):
    """Return a function that gets the latest metrics logged for a subject."""
    caplog.set_level(logging.INFO, logger="starblend")

    def get_latest_metrics(subject: str) -> dict:
        return [
            r.figures for r in caplog.records if getattr(r, "subject", None) == subject
        ][-1]

    return get_latest_metrics


@pytest.fixture
def shuffled_bytes(spark):
    """Return a function that measures the shuffle bytes written since its previous call."""
    local_dirs = list(
        spark.sparkContext._jsc.sc().env().blockManager().getLocalDiskDirs()
    )
    file_sizes = {}

    def measure_new_bytes() -> int:
        previous_total = sum(file_sizes.values())
        for file in (
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                file_sizes[file] = file.stat().st_size
        return sum(file_sizes.values()) - previous_total

    measure_new_bytes()
    return measure_new_bytes
