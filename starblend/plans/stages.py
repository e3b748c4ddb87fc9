"""Pipeline stages that persist their output so a run can be resumed or extended."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starblend.reporting import log_metrics
from starblend.sources.files import Journal, unique_name
from starblend.sources.scratch import COMPRESSION_CODEC


@dataclass
class Stage:
    """The output of one stage execution: tables in a dedicated directory, plus metadata."""

    spark: SparkSession
    run_dir: str
    execution: str
    schemas: dict[str, dict] = field(default_factory=dict)
    facts: dict[str, object] = field(default_factory=dict)

    def path(self, name: str) -> str:
        """Return the storage path of the named table or model."""
        return f"{self.run_dir}/{self.execution}/{name}"

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table to Parquet and return a DataFrame that reads it back."""
        df.write.options(compression=COMPRESSION_CODEC).parquet(self.path(name))
        self.schemas[name] = df.schema.jsonValue()
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        """Read a saved table using the schema it was written with."""
        schema = StructType.fromJson(self.schemas[name])
        return self.spark.read.schema(schema).parquet(self.path(name))


class StageLog:
    """A log of stage start and finish events in a run directory. Each instance is one attempt.

    A stage is committed only once its 'finished' event is logged. Every execution writes to a new
    directory, so partial output is never read or appended to.

    Args:
        before_finish: Hook called with the stage name after its output is written. If it raises,
            the stage stays unfinished, which is useful for data quality checks and recovery tests.
    """

    def __init__(
        self,
        spark: SparkSession,
        run_dir: str,
        before_finish: Callable[[str], None] | None = None,
    ):
        self._spark = spark
        self._run_dir = run_dir
        self._before_finish = before_finish
        self._journal = Journal(spark, f"{run_dir}/_log")
        self._events = self._journal.records()
        self.attempt = self._events[-1]["attempt"] + 1 if self._events else 1

    def run(
        self, name: str, cache_key: object, build: Callable[[Stage], None]
    ) -> Stage:
        """Reuse a finished stage with the same ``cache_key`` (inputs and settings), or build it."""
        return self._run(name, cache_key, build, self._before_finish)

    def checkpoint(
        self, name: str, cache_key: object, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Checkpoint a stage's intermediate result. Once committed, it is reused on restart."""
        saved = self._run(
            f"{name}-checkpoint", cache_key, lambda stage: stage.save("rows", build())
        )
        return saved.table("rows")

    def _run(
        self,
        name: str,
        cache_key: object,
        build: Callable[[Stage], object],
        before_finish: Callable[[str], None] | None = None,
    ) -> Stage:
        cache_key = repr(cache_key)
        for event in self.events(name, "finished"):
            if event["made_from"] == cache_key:
                log_metrics(f"stage {name}", reused_from_attempt=event["attempt"])
                return Stage(self._spark, self._run_dir, **event["output"])

        stage = Stage(self._spark, self._run_dir, unique_name(name))
        self._record(name, "started")
        build(stage)
        if before_finish:
            before_finish(name)
        output = {
            "execution": stage.execution,
            "schemas": stage.schemas,
            "facts": stage.facts,
        }
        self._record(name, "finished", made_from=cache_key, output=output)
        log_metrics(f"stage {name}", finished_in_attempt=self.attempt)
        return stage

    def events(self, name: str, state: str) -> list[dict]:
        """Return a stage's events with the given state ('started' or 'finished'), oldest first."""
        self._events += self._journal.records(start=len(self._events))
        stage_events = (event for event in self._events if event["stage"] == name)
        return [event for event in stage_events if event["state"] == state]

    def _record(self, name: str, state: str, **details: object) -> None:
        event = {"stage": name, "state": state, "attempt": self.attempt, **details}
        self._journal.write(len(self._events), event)
        self._events.append(event)
