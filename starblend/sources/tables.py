"""Parquet tables with atomic commits.

Rows are first written to a new part directory; a journal record then lists the table's active
parts. A partial write is never committed, so readers continue to see the previous snapshot.
Unreferenced parts stay on disk for readers that are still using them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starblend.session import planned_bytes
from starblend.sources.files import Journal, unique_name

MAX_BROADCAST_KEYS = 3_000_000


class StoredTable:
    """A table that supports atomic overwrite and append.

    Above ``max_parts``, the newest parts are compacted. An older part is included only once their
    combined size reaches its own, so each row is rewritten a logarithmic number of times.
    """

    def __init__(self, spark: SparkSession, path: str, max_parts: int = 32):
        self.spark = spark
        self.path = path
        self._max_parts = max_parts
        self._journal = Journal(spark, f"{path}/_commits")

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return len(self._journal) > 0

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch is already committed, since a stream may replay it."""
        last_batch_id = (self._journal.last() or {}).get("batch_id")
        return last_batch_id is not None and batch_id <= last_batch_id

    def origin(self) -> str | None:
        """Return the provenance recorded in the latest commit, if any."""
        return (self._journal.last() or {}).get("origin")

    def parts(self) -> list[str]:
        """Return the part directories of the current snapshot, oldest first."""
        return self._current()[1]

    def read(self) -> DataFrame:
        """Read the current snapshot using its committed schema."""
        schema, parts = self._current()
        return self.spark.read.schema(schema).parquet(*parts)

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        origin: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the new snapshot."""
        self._commit(rows, keep=slice(0), partition_by=partition_by, origin=origin)
        return self.read()

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows, recording the micro-batch ID if one is given."""
        self._commit(rows, keep=slice(None), batch_id=batch_id)
        if len(self.parts()) > self._max_parts:
            self._merge_parts()

    def compact(self) -> None:
        """Rewrite the table as a single part."""
        self.replace(self.read())

    def _current(self) -> tuple[StructType, list[str]]:
        commit = self._journal.last()
        if commit is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        parts = [f"{self.path}/{part}" for part in commit["parts"]]
        return StructType.fromJson(commit["schema"]), parts

    def _scans(self) -> list[DataFrame]:
        schema, parts = self._current()
        return [self.spark.read.schema(schema).parquet(part) for part in parts]

    def _merge_parts(self) -> None:
        scans = self._scans()
        sizes = [planned_bytes(scan) for scan in scans]
        candidate_starts = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        merge_start = next(candidate_starts, len(scans) - 2)
        merged = self.spark.read.schema(scans[0].schema).parquet(
            *self.parts()[merge_start:]
        )
        self._commit(merged, keep=slice(merge_start))

    def _commit(
        self,
        rows: DataFrame,
        keep: slice,
        partition_by: Sequence[str] = (),
        batch_id: int | None = None,
        origin: str | None = None,
    ) -> None:
        """Write a new part and commit it together with the ``keep`` slice of the existing parts."""
        version = len(self._journal)
        previous_commit = self._journal.read(version - 1) if version else {}
        retained_parts = previous_commit.get("parts", [])[keep]
        if retained_parts:
            table_schema = StructType.fromJson(previous_commit["schema"]).simpleString()
            if rows.schema.simpleString() != table_schema:
                raise ValueError(
                    f"{self.path} holds {table_schema}, not {rows.schema.simpleString()}"
                )
        part = unique_name(f"v{version:06d}")
        rows.write.partitionBy(*partition_by).parquet(f"{self.path}/{part}")
        commit = {
            "parts": [*retained_parts, part],
            "schema": rows.schema.jsonValue(),
            "batch_id": (
                previous_commit.get("batch_id") if batch_id is None else batch_id
            ),
            "origin": origin,
        }
        self._journal.write(version, commit)


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per non-null key, where newer rows replace older ones.

    An upsert writes only the changed rows as a delta, which reads merge with the base part. Above
    ``max_parts``, the deltas are compacted into one; the base part is rewritten only once they
    reach a quarter of its size.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], max_parts: int = 16
    ):
        super().__init__(spark, path, max_parts)
        self.key = list(key)

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Insert or replace rows by key. Keys must be unique within ``rows``."""
        self.append(rows, batch_id)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        base, *deltas = self._scans()
        if not deltas:
            return base
        changed_keys = reduce(DataFrame.unionByName, deltas).select(*self.key)
        return self._newest(deltas).unionByName(
            base.join(changed_keys, self.key, "left_anti")
        )

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Return the latest rows matching ``keys``, which is evaluated more than once.

        Non-matching rows are not shuffled unless there are too many keys to broadcast their hashes.
        """
        keys, parts = keys.select(*self.key), self._scans()
        if keys.count() <= MAX_BROADCAST_KEYS:
            schema = parts[0].schema
            key_hash = F.xxhash64(
                *(F.col(name).try_cast(schema[name].dataType) for name in self.key)
            )
            hashes_df = F.broadcast(keys.select(key_hash.alias("_digest")))
            parts = [
                part.join(hashes_df, key_hash == F.col("_digest"), "left_semi")
                for part in parts
            ]
        return self._newest(parts).join(keys, self.key, "left_semi")

    def _merge_parts(self) -> None:
        base, *deltas = self._scans()
        if 4 * sum(map(planned_bytes, deltas)) < planned_bytes(base):
            self._commit(self._newest(deltas), keep=slice(1))
        else:
            self.compact()

    def _newest(self, parts: Sequence[DataFrame]) -> DataFrame:
        if len(parts) == 1:
            return parts[0]
        versioned_parts = (
            df.withColumn("_version", F.lit(i)) for i, df in enumerate(parts)
        )
        row_num = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_version"))
        )
        ranked = reduce(DataFrame.unionByName, versioned_parts).withColumn(
            "_age", row_num
        )
        return ranked.where("_age = 1").drop("_age", "_version")
