"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

A written table cuts lineage, outlives the executors that made it, can be read column by column,
and gives the planner a true size in place of an estimate.
"""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Callable, Mapping
from functools import wraps
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

from starblend.reporting import log_metrics
from starblend.sources.files import Location, unique_name

Arguments = ParamSpec("Arguments")

# For tables of IDs and counts, which the default codec barely compresses.
COMPRESSION_CODEC = "zstd"

_scratch_roots: dict[str, str] = {}
# Per-thread stack of job directories. Must be picklable, as this code is sent to tasks by value.
_steps_folders: dict[int, list[str]] = {}


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="starblend-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _scratch_root(spark: SparkSession) -> str:
    """Get or create the application's scratch directory, which is deleted on exit."""
    shared_dir = shared_folder(spark)
    if shared_dir not in _scratch_roots:
        path = f"{shared_dir}/{unique_name('starblend-scratch')}"
        location = Location(spark, path)
        location.fs.mkdirs(location.path)
        location.fs.deleteOnExit(location.path)
        _scratch_roots[shared_dir] = path
    return _scratch_roots[shared_dir]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path scoped to the active ``stores_only_result`` job or the application."""
    dir_stack = _steps_folders.get(threading.get_ident())
    return (
        f"{dir_stack[-1] if dir_stack else _scratch_root(spark)}/{unique_name(label)}"
    )


def output_path(spark: SparkSession, chosen: str | None, label: str) -> str:
    """Log and return ``chosen``, defaulting to a new persistent path in the shared directory."""
    path = chosen or f"{shared_folder(spark)}/starblend-output/{unique_name(label)}"
    log_metrics(label, output=path)
    return path


def _write_and_read(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    rows.write.options(**(options or {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str, codec: str | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back to avoid recomputation downstream."""
    options = {"compression": codec} if codec else None
    return _write_and_read(
        rows.sparkSession, rows, scratch_path(rows.sparkSession, label), options
    )


def _remove(spark: SparkSession, own_path: str) -> None:
    location = Location(spark, own_path)
    location.fs.delete(location.path, True)


def stores_only_result(
    job: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a job to materialize its result and then delete its intermediate tables.

    The job must take a DataFrame or SparkSession, and must not retain references to those tables.
    """

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        all_args = (*args, *kwargs.values())
        source = next(
            arg for arg in all_args if isinstance(arg, (DataFrame, SparkSession))
        )
        spark = source.sparkSession if isinstance(source, DataFrame) else source
        result_path = scratch_path(spark, "result")
        scratch_dir = scratch_path(spark, "steps")
        dir_stack = _steps_folders.setdefault(threading.get_ident(), [])
        dir_stack.append(scratch_dir)
        try:
            return _write_and_read(spark, job(*args, **kwargs), result_path)
        finally:
            dir_stack.pop()
            _remove(spark, scratch_dir)

    return wrapper


class Scratch:
    """Context manager that tracks a job's intermediate tables and deletes them on exit.

    A result that is read after the block must be written by ``materialize`` inside it.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._written: list[str] = []

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()

    def store(
        self, rows: DataFrame, label: str, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Write ``rows`` to a new directory with the given Parquet options and read them back."""
        self._written.append(scratch_path(self.spark, label))
        return _write_and_read(self.spark, rows, self._written[-1], options)

    def release(self, keep: int = 0) -> None:
        """Delete all but the ``keep`` most recently written tables."""
        while len(self._written) > keep:
            _remove(self.spark, self._written.pop(0))


class IterationState:
    """Checkpoints the state of an iterative job, retaining only the latest two states on disk."""

    def __init__(self, spark: SparkSession, label: str):
        self._scratch = Scratch(spark)
        self._label = label

    def store(self, rows: DataFrame) -> DataFrame:
        """Write the next state and return a scan of it."""
        state_df = self._scratch.store(rows, self._label)
        self._scratch.release(keep=2)
        return state_df
