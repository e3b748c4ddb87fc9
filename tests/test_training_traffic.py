"""Test training disk I/O and check that reducing it does not change the model."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starblend import FactorSettings, Run, RunSettings, SentimentSettings
from starblend.functions import block_solver
from starblend.models import factorization
from starblend.models.tuning import parameter_grid, run_trials
from starblend.operators import alternating, delivery
from starblend.session import overridden
from starblend.sources import scratch


@pytest.fixture
def observations(spark):
    """Return 12,000 entries of a skewed 300 x 1,000 matrix, with a third of them in row 0."""
    return spark.range(12_000).selectExpr(
        "IF(id % 3 = 0, 0, pmod(hash(id), 300)) AS left",
        "int(id % 1000) AS right",
        "double(1 + pmod(hash(-id), 5)) AS value",
        "array(1D, id % 1000 / 1000) AS start",
    )


def test_shuffle_files_do_not_accumulate_across_iterations(
    spark, observations, monkeypatch
):
    local_dirs = spark.sparkContext._jsc.sc().env().blockManager().getLocalDiskDirs()

    def get_shuffle_ids():
        files = (
            file for path in local_dirs for file in Path(path).glob("*/shuffle_*.data")
        )
        return {file.name.split("_")[1] for file in files}

    original_write = scratch._write_and_read
    initial_ids = get_shuffle_ids()
    shuffle_counts = []

    def spy_write(*args):
        stored_df = original_write(*args)
        shuffle_counts.append(len(get_shuffle_ids() - initial_ids))
        return stored_df

    monkeypatch.setattr(scratch, "_write_and_read", spy_write)
    alternating.factorize(observations, FactorSettings(rank=2, max_iter=20))
    assert max(shuffle_counts) < 25


def test_block_count_is_capped_at_cores_with_many_partitions(
    spark, observations, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(alternating, "MIN_BLOCK_ENTRIES", 10)
    monkeypatch.setattr(
        alternating, "_iterate", lambda left, right, *args: right.count()
    )
    with overridden(spark, {"spark.sql.shuffle.partitions": str(4 * cores)}):
        assert alternating.factorize(observations, FactorSettings(rank=2)) == max(
            2, cores
        )


def test_shared_inboxes_produce_identical_factors(observations, monkeypatch):
    def fit(num_inboxes):
        monkeypatch.setattr(alternating, "_inbox_count", lambda *args: num_inboxes)
        factors = alternating.factorize(
            observations, FactorSettings(rank=2, max_iter=4), blocks=5
        )
        return sorted(factors.collect())

    shared_inbox_factors = fit(2)
    assert len(shared_inbox_factors) == 1300 and shared_inbox_factors == fit(5)


def test_inboxes_are_shared_only_when_it_reduces_writes(spark, observations):
    diagonal = spark.range(5000).selectExpr("int(id) AS left", "int(id) AS right")
    blocked_dfs = (
        alternating._assign_blocks(df, 12, piece=500) for df in (observations, diagonal)
    )
    assert [alternating._inbox_count(df, 12) for df in blocked_dfs] == [2, 12]


def test_message_encoding_compresses_vectors_losslessly():
    ids = np.arange(5000, dtype=np.int32) * 400_000
    vectors = np.random.default_rng(1).random((5000, 5))
    vectors[0] = 0.0, 5e-324, 1e308, 1.0, np.nextafter(1.0, 2.0)
    message = block_solver._encode_message(0, 0, ids, vectors, np.empty(0), np.empty(0))
    decoded_ids, decoded_vectors = next(
        block_solver._decode_messages([message], 5, 0.2)
    )
    assert (decoded_ids == ids).all() and decoded_vectors.tobytes() == vectors.tobytes()
    assert sum(map(len, message[2:])) < 0.9 * vectors.nbytes


def test_longer_trial_warm_starts_from_shorter_trial(odd, monkeypatch):
    run, iterations = odd.run(), []
    grid = parameter_grid(ranks=(2,), max_iters=(3, 2), reg_params=(0.2,))
    (baseline,) = run_trials(run.training_ratings, run.mappings, grid[:1])

    def spy_factorize(observations, settings, *args):
        iterations.append(settings.max_iter)
        return alternating.factorize(observations, settings, *args)

    monkeypatch.setattr(factorization, "factorize", spy_factorize)
    long_trial, short_trial = run_trials(run.training_ratings, run.mappings, grid)
    assert iterations == [2, 1] and (long_trial.settings, short_trial.settings) == grid
    assert long_trial.validation_rmse == pytest.approx(
        baseline.validation_rmse, rel=1e-12
    )


def test_run_tables_use_zstd_compression(odd):
    run = odd.run()
    for table in (run.scored, run.mappings, run.ratings):
        files = [pq.read_metadata(urlparse(file).path) for file in table.inputFiles()]
        codecs = {
            file.row_group(0).column(0).compression for file in files if file.num_rows
        }
        assert codecs == {"ZSTD"}


def test_summary_counts_rated_pairs_without_shuffling_ids(odd, shuffled_bytes):
    expected = odd.run().summary.first().matrix_sparsity
    run = odd.run()
    long_id = F.expr(
        "concat_ws('', transform(sequence(1, 1000), n -> md5(concat(user_id, n))))"
    )
    run.ratings = run.ratings.withColumn("user_id", long_id)
    shuffled_bytes()
    assert run.summary.first().matrix_sparsity == expected
    assert shuffled_bytes() < 300_000


@pytest.fixture
def stored_tables(monkeypatch):
    """Capture each intermediate table's path, rows and Parquet footers before it is deleted."""
    original_write = scratch._write_and_read
    tables = []

    def spy_write(spark, df, path, *args):
        stored_df = original_write(spark, df, path, *args)
        files = [urlparse(file).path for file in stored_df.inputFiles()]
        tables.append(
            (path, pq.read_table(files), [pq.read_metadata(file) for file in files])
        )
        return stored_df

    monkeypatch.setattr(scratch, "_write_and_read", spy_write)
    return tables


def test_each_vector_is_written_once_across_inboxes(
    observations, stored_tables, monkeypatch
):
    monkeypatch.setattr(alternating, "_inbox_count", lambda *args: 4)
    alternating.factorize(observations, FactorSettings(rank=2, max_iter=2), blocks=5)
    steps = [table for path, *table in stored_tables if "factor-messages" in path]
    vector_counts = [
        len(block_solver.read_vectors(rows, 2, 0.2, "either")) for rows, _ in steps
    ]
    assert vector_counts == [1000, 300, 1000, 300]
    assert all(
        file.num_row_groups == file.num_rows for _, files in steps for file in files
    )


def test_multiple_inbox_groups_produce_identical_factors(observations, monkeypatch):
    def fit(num_inboxes):
        monkeypatch.setattr(alternating, "_inbox_count", lambda *args: num_inboxes)
        factors = alternating.factorize(
            observations, FactorSettings(rank=2, max_iter=2), blocks=9
        )
        return sorted(factors.collect())

    assert fit(8) == fit(9)


def test_interrupted_fit_resumes_from_last_complete_checkpoint(
    odd, tmp_path, monkeypatch
):
    factor_settings = (FactorSettings(rank=2, max_iter=6),)
    settings = RunSettings(
        sentiment=SentimentSettings(max_iter=3), factors=factor_settings
    )
    original_send = delivery.ShuffleDelivery.send
    send_calls = []

    def fail_once(*args, **kwargs):
        send_calls.append(None)
        if len(send_calls) == 7:
            raise InterruptedError
        return original_send(*args, **kwargs)

    monkeypatch.setattr(alternating, "_ITERATIONS_PER_CHECKPOINT", 2)
    monkeypatch.setattr(delivery.ShuffleDelivery, "send", fail_once)
    with pytest.raises(InterruptedError):
        Run(odd.spark, odd.folder, str(tmp_path), settings).model_info()
    run = Run(odd.spark, odd.folder, str(tmp_path), settings)
    resumed_factors = sorted(run.model.to_table().collect())
    assert len(send_calls) == 7 + 2 * (6 - 2)
    baseline_model = factorization.fit_factors(
        run.training_ratings, run.mappings, *factor_settings
    )
    assert resumed_factors == sorted(baseline_model.to_table().collect())


def test_training_entries_and_blocks_use_zstd_compression(observations, stored_tables):
    alternating.factorize(observations, FactorSettings(rank=2, max_iter=1))
    files = [
        file for _, _, files in stored_tables[:3] for file in files if file.num_rows
    ]
    assert {file.row_group(0).column(0).compression for file in files} == {"ZSTD"}
