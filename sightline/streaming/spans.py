"""Index for looking up a stream's stored batches by event-time range."""

from __future__ import annotations

from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sightline.sources.stores import SnapshotTable


class BatchTimeRanges(SnapshotTable):
    """The event-time range of each committed batch. Adding a batch marks it as committed."""

    def __init__(self, spark: SparkSession, output_dir: str):
        schema = "batch_id bigint, first_ms bigint, last_ms bigint"
        super().__init__(spark, f"{output_dir}/spans", schema)

    def has(self, batch_id: int) -> bool:
        """Return whether a previous attempt already committed this batch."""
        return batch_id <= self.note.get("batch_id", -1)

    def add(self, batch_id: int, first_ms: int, last_ms: int, **metadata) -> None:
        """Commit a batch's time range, along with metadata for the next batch."""
        time_range = self._spark.range(1, numPartitions=1).select(
            *map(lit, (batch_id, first_ms, last_ms))
        )
        self.commit(
            self.read().union(time_range).coalesce(1), batch_id=batch_id, **metadata
        )

    def overlapping(self, first_ms: int, last_ms: int) -> list[int]:
        """Return the IDs of batches that overlap a time range, inclusive of both bounds."""
        overlapping_ranges = self.read().filter(
            (col("last_ms") >= first_ms) & (col("first_ms") <= last_ms)
        )
        return [row.batch_id for row in overlapping_ranges.collect()]

    def since(self, time_ms: int) -> list[int]:
        """Return all batch IDs, starting from the first with an event at or after ``time_ms``."""
        running_max_ms = F.max("last_ms").over(Window.orderBy("batch_id"))
        time_ranges = self.read().coalesce(1).withColumn("reached_ms", running_max_ms)
        return [
            row.batch_id
            for row in time_ranges.filter(col("reached_ms") >= time_ms).collect()
        ]
