"""Parquet tables with in-place updates that are safe across retries and restarts."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sightline.sources.folders import Folder, ManagedFolder


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_cols).parquet(path)


class DayPartitionedTable:
    """A table partitioned by ``status`` and ``received_day``, updated by overwriting whole days."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, statuses: Sequence[str]
    ):
        self._spark = spark
        self._root = Folder(spark, path)
        self._schema = StructType.fromDDL(f"{schema}, status string")
        self._statuses = statuses

    def read(self, *statuses: str) -> DataFrame:
        """Read the rows with the given statuses (default: all)."""
        paths = [self._root.path] if self._root.names() else []
        df = (
            self._spark.read.schema(self._schema)
            .parquet(*paths)
            .select(*self._schema.names)
        )
        return df.filter(df["status"].isin(*(statuses or self._statuses)))

    def fill(self, df: DataFrame) -> None:
        """Write all days in ``df`` as the initial load of an empty table."""
        partition_cols = ("status", "received_day")
        df = df.select(*self._schema.names).hint("rebalance", *partition_cols)
        overwrite_partitions(df, self._root.path, *partition_cols)

    def replace(self, df: DataFrame, days: Sequence[date], *statuses: str) -> None:
        """Overwrite the partitions for ``days`` and ``statuses`` (default: all) with ``df``."""
        if not days:
            return
        partition_cols = ("status", "received_day")
        previous_files = {
            partition: partition.names() for partition in self._stored(days, statuses)
        }
        df = df.select(*self._schema.names)
        overwrite_partitions(
            df.hint("rebalance", *partition_cols), self._root.path, *partition_cols
        )
        # A partition with an unchanged file listing received no new rows, so clear its stale data.
        empty_df = self._spark.read.schema(self._schema).parquet().drop(*partition_cols)
        for partition, files in previous_files.items():
            if partition.names() == files:
                empty_df.write.mode("overwrite").parquet(partition.path)

    def _stored(self, days: Sequence[date], statuses: Sequence[str]) -> list[Folder]:
        partition_names = {f"received_day={day}" for day in days}
        status_paths = (
            f"{self._root.path}/status={status}"
            for status in statuses or self._statuses
        )
        return [
            Folder(self._spark, f"{status_path}/{name}")
            for status_path in status_paths
            for name in partition_names.intersection(
                Folder(self._spark, status_path).names()
            )
        ]


class SnapshotTable:
    """A table stored as full snapshots, each with metadata describing the input it covers.

    Each version is written to a new folder and becomes visible only once its commit file exists.
    A job that fails mid-write therefore sees the previous data and metadata on restart, never a
    partial update. Concurrent writers are not supported.
    """

    VERSIONS_KEPT = 3

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._schema = schema
        self._root = Folder(spark, path)
        self._commits = Folder(spark, f"{path}/commits")
        self._written: deque[ManagedFolder] = deque()
        commit_files = [
            name for name in self._commits.names() if name.endswith(".json")
        ]
        self._head = (
            json.loads(self._commits.read_text(commit_files[-1]))
            if commit_files
            else None
        )

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return self._head is not None

    @property
    def note(self) -> dict:
        """The metadata committed with the current version."""
        return self._head["note"] if self._head else {}

    def read(self) -> DataFrame:
        """Read the snapshot this instance last loaded or committed; empty if there is none."""
        paths = [f"{self._root.path}/{self._head['folder']}"] if self._head else []
        return self._spark.read.schema(self._schema).parquet(*paths)

    def commit(self, df: DataFrame, **note) -> None:
        """Commit ``df`` as a new version, with ``note`` as its metadata.

        ``df`` may be derived from ``read()``. Old versions are deleted only if this instance
        wrote them.
        """
        folder = self._root.new_subfolder("rows")
        df.write.parquet(folder.path)
        version = self._head["version"] + 1 if self._head else 0
        head = {"version": version, "folder": folder.name, "note": note}
        self._commits.publish_text(f"{version:012d}.json", json.dumps(head))
        self._head = head
        self._written.append(folder)
        if len(self._written) > self.VERSIONS_KEPT:
            self._written.popleft().remove()
