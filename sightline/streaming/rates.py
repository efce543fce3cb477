"""View rates updated incrementally from the log stream.

Each micro-batch is aggregated with the batch job's logic and merged into a small stored table.
Unlike a stream-static join in a stateful query, this runs the lookup join after the per-placement
aggregation and with adaptive query execution. It also needs no watermark that drops late lines.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from sightline.functions.times import millis_to_utc_hour
from sightline.operators.counts import (
    COUNT_COLUMNS,
    sums,
    count_events_by_category,
    with_view_rate,
)
from sightline.operators.events import (
    IMPRESSION,
    VIEW,
    counted_log,
    parse_log_events,
    only,
)
from sightline.operators.lookup import validate_lookup
from sightline.plans.batch.report import finalize_report
from sightline.sources.stores import SnapshotTable
from sightline.sources.tables import read_table
from sightline.sources.workspace import cached
from sightline.streaming.job import StreamJob
from sightline.streaming.timeliness import is_timely


class CategoryCounts(StreamJob):
    """Running counts and view rates, grouped by category and a subclass-defined key."""

    key: str
    key_type: str

    def __init__(
        self,
        spark: SparkSession,
        category_lines: DataFrame,
        output_dir: str | None = None,
    ):
        super().__init__(spark, output_dir)
        lineage_columns = [
            name for name in category_lines.columns if name != "csv_line"
        ]
        self.lookup = validate_lookup(category_lines, *lineage_columns)

    @abstractmethod
    def batch_events(
        self, log: DataFrame, batch_id: int
    ) -> AbstractContextManager[DataFrame]:
        """Write the batch's side output and yield the events to count."""

    def writer(self, log: DataFrame) -> DataStreamWriter:
        table = self.table()
        if not table.exists:
            self.append_batch("lookup_rejects", self.lookup.rejects, batch_id=0)

        def merge_batch(batch: DataFrame, batch_id: int) -> None:
            if batch_id <= table.note.get("batch_id", -1):
                return
            with self.batch_events(batch, batch_id) as events:
                totals = (
                    count_events_by_category(events, self.lookup.accepted, self.key)
                    .unionByName(table.read().drop("view_rate"))
                    .groupBy(self.key, "category")
                    .agg(*sums(*COUNT_COLUMNS))
                )
                table.commit(with_view_rate(totals), batch_id=batch_id)

        return log.writeStream.foreachBatch(merge_batch)

    def table(self) -> SnapshotTable:
        """Return the rates table, whose rows are committed with the last merged batch ID."""
        columns = "category string, view_ct bigint, imp_ct bigint, view_rate string"
        schema = f"{self.key} {self.key_type}, {columns}"
        return SnapshotTable(self.spark, f"{self.output_dir}/rates", schema)


class LiveReport(CategoryCounts):
    """The view rate report over a text file stream. Malformed lines go to ``rejects``."""

    reads_text = True
    key, key_type = "clean_ua", "string"

    @contextmanager
    def batch_events(self, log: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        lineage_columns = [name for name in log.columns if name != "log_line"]
        with counted_log(log, origin=lineage_columns) as lines:
            self.append_batch("rejects", lines.rejects, batch_id)
            yield lines.accepted

    def result(self) -> DataFrame:
        return finalize_report(self.table().read())


class HourlyRates(CategoryCounts):
    """Hourly view rates by event time. Events that fail ``is_timely`` go to ``untimely``."""

    key, key_type = "hour_start", "timestamp"

    @contextmanager
    def batch_events(self, log: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        projected = only(parse_log_events(log, "event_ms"), VIEW, IMPRESSION).select(
            "log_offset",
            "collector",
            "received_at",
            "event_ms",
            "placement",
            "event_code",
        )
        with cached(projected) as events:
            self.append_batch("untimely", events.filter(~is_timely()), batch_id)
            yield events.filter(is_timely()).withColumn(
                self.key, millis_to_utc_hour(events.event_ms)
            )

    def result(self) -> DataFrame:
        return self.table().read()


def stream_view_rate_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the view rate report incrementally as text log files arrive."""
    category_lines = read_table(spark, data_dir, "category_lines")
    return LiveReport(spark, category_lines, output_dir).replay(data_dir)


def stream_hourly_view_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute hourly view rates per category by event time, accepting lines up to a day late."""
    category_lines = read_table(spark, data_dir, "category_lines")
    return HourlyRates(spark, category_lines, output_dir).replay(data_dir)
