"""Small-file I/O on any Hadoop-compatible file system: HDFS, an object store or local disk."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class Location:
    """A path together with its Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self.fs = self.path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self.fs.exists(self.path)

    def read_text(self) -> str:
        """Read the file as UTF-8 text."""
        stream = self.fs.open(self.path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Write a new file; fail if it exists."""
        stream = self.fs.create(self.path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename the file or directory; fail if the target exists."""
        self.fs.mkdirs(target.path.getParent())
        if target.exists() or not self.fs.rename(self.path, target.path):
            raise RuntimeError(f"another job is writing to {target.path.getParent()}")


def unique_name(prefix: str) -> str:
    """Return ``prefix`` with a random suffix to avoid file name collisions between writers."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


class Journal:
    """A single-writer, append-only log of JSON records, stored as files numbered from 0.

    Writes are atomic: each record is written to a hidden temporary file and then renamed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def __len__(self) -> int:
        # Indexes are contiguous, so a binary search finds the end without listing the directory.
        low, high = -1, 0
        while self._record(high).exists():
            low, high = high, 2 * high + 1
        while high - low > 1:
            mid = (low + high) // 2
            if self._record(mid).exists():
                low = mid
            else:
                high = mid
        return high

    def read(self, index: int) -> dict:
        """Read the record at ``index``."""
        return json.loads(self._record(index).read_text())

    def records(self, start: int = 0) -> list[dict]:
        """Return the records from index ``start`` onward, oldest first."""
        return [self.read(index) for index in range(start, len(self))]

    def last(self) -> dict | None:
        """Return the latest record, or None if the journal is empty."""
        count = len(self)
        return self.read(count - 1) if count else None

    def write(self, index: int, record: dict) -> None:
        """Append a record at the next ``index``; fail if another writer has already used it."""
        temp_file = Location(self._spark, f"{self._folder}/{unique_name('.draft')}")
        temp_file.create(json.dumps(record))
        temp_file.move_to(self._record(index))

    def _record(self, index: int) -> Location:
        return Location(self._spark, f"{self._folder}/{index:08d}.json")
