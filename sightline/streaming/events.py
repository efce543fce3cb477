"""Streaming deduplication of log events duplicated by retries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_millis
from pyspark.sql.streaming import DataStreamWriter

from sightline.operators.events import line_digest, parse_log_events
from sightline.session import session_settings
from sightline.sources.workspace import SHUFFLE_CLEANUP_SETTINGS, temporary_table
from sightline.streaming.job import StreamJob
from sightline.streaming.spans import BatchTimeRanges
from sightline.streaming.timeliness import is_timely


class UniqueEvents(StreamJob):
    """Deduplicates on-time events, appending each to ``events`` when it first arrives.

    Each event is stored with its line's ``digest``, and ``spans`` tracks each batch's event-time
    range. Duplicates share an event time, so a batch is compared only with overlapping batches,
    and a backlog of any age is neither dropped nor duplicated. Duplicates within a batch are
    first combined map-side, so a retry storm shuffles only one row per task.
    """

    SCHEMA = (
        "event_time timestamp, event_code string, placement string, clean_ua string, iid string, "
        "uid string"
    )

    def writer(self, log_df: DataFrame) -> DataStreamWriter:
        columns = ("event_ms", "event_code", "placement", "clean_ua", "iid", "uid")
        events_df = parse_log_events(log_df, "event_ms", "iid", "uid").filter(
            is_timely()
        )
        time_ranges = BatchTimeRanges(self.spark, self.output_dir)
        stream_writer = events_df.select(line_digest(), *columns).writeStream
        return stream_writer.foreachBatch(partial(self._add_batch, time_ranges))

    def result(self) -> DataFrame:
        return self.read_output("events", self.SCHEMA)

    def _add_batch(
        self, time_ranges: BatchTimeRanges, batch_df: DataFrame, batch_id: int
    ) -> None:
        if time_ranges.has(batch_id):
            return
        time_bounds = Observation()
        deduped_df = batch_df.distinct().observe(
            time_bounds, F.min("event_ms"), F.max("event_ms")
        )
        if time_ranges.exists:
            with temporary_table(deduped_df, "lines") as staged_df:
                min_ms, max_ms = time_bounds.get.values()
                if min_ms is not None:
                    existing_digests_df = self._digests(time_ranges, min_ms, max_ms)
                    self._append(
                        staged_df.join(existing_digests_df, "digest", "anti"), batch_id
                    )
        else:
            # There are no stored events to deduplicate against yet.
            self._append(deduped_df, batch_id)
            min_ms, max_ms = time_bounds.get.values()
        if min_ms is not None:
            time_ranges.add(batch_id, min_ms, max_ms)

    def _append(self, df: DataFrame, batch_id: int) -> None:
        events_df = df.withColumn("event_time", timestamp_millis("event_ms"))
        with session_settings(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
            self.append_batch("events", events_df, batch_id)

    def _digests(
        self, time_ranges: BatchTimeRanges, min_ms: int, max_ms: int
    ) -> DataFrame:
        """Return the digests of stored events between ``min_ms`` and ``max_ms``, inclusive."""
        batch_ids = time_ranges.overlapping(min_ms, max_ms)
        stored_df = self.read_batches(
            "events", "digest binary, event_ms bigint", batch_ids
        )
        return stored_df.filter(col("event_ms").between(min_ms, max_ms)).select(
            "digest"
        )


def stream_dedupe_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the log and return its deduplicated on-time events."""
    return UniqueEvents(spark, output_dir).replay(data_dir)
