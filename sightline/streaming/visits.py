"""Streaming sessionization of events by cookie."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_if,
    inline,
    lit,
    struct,
    timestamp_millis,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from sightline.functions.times import MINUTE_MS, period_index
from sightline.operators.events import IMPRESSION, VIEW, is_event, parse_log_events
from sightline.sources.workspace import temporary_table
from sightline.streaming.job import StreamJob
from sightline.streaming.spans import BatchTimeRanges
from sightline.streaming.timeliness import MAX_DELAY_MS, MAX_LEAD_MS, is_timely

SESSION_GAP_MS = 30 * MINUTE_MS
COUNT_COLUMNS = ("event_ct", "imp_ct", "view_ct")
SESSION_COLUMNS = ("uid", "started_ms", "ended_ms", *COUNT_COLUMNS)


def build_partial_sessions(events: DataFrame) -> DataFrame:
    """Aggregate events into one row of ``SESSION_COLUMNS`` per cookie and 30-minute bucket.

    A bucket is too short to contain a session gap. Partial aggregation runs before the shuffle,
    so a cookie shared by many devices causes no skew downstream.
    """
    partial_sessions = events.groupBy(
        "uid", period_index(col("event_ms"), SESSION_GAP_MS)
    ).agg(
        F.min("event_ms").alias("started_ms"),
        F.max("event_ms").alias("ended_ms"),
        count("*").alias("event_ct"),
        count_if(is_event(IMPRESSION)).alias("imp_ct"),
        count_if(is_event(VIEW)).alias("view_ct"),
    )
    return partial_sessions.select(*SESSION_COLUMNS)


def compute_session_changes(
    sessions: DataFrame, partial_sessions: DataFrame
) -> DataFrame:
    """Merge in partial sessions, returning new (``change`` 1) and retracted (-1) sessions."""
    combined = sessions.withColumn("is_new", lit(False)).unionByName(
        partial_sessions.withColumn("is_new", lit(True))
    )
    uid_window = Window.partitionBy("uid").orderBy("started_ms")
    prev_max_end_ms = F.max("ended_ms").over(
        uid_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = combined.withColumn(
        "after_pause", col("started_ms") - prev_max_end_ms > SESSION_GAP_MS
    )
    sessionized = with_gap_flag.withColumn(
        "visit_no", count_if("after_pause").over(uid_window)
    )
    insertion = struct(
        "uid",
        F.min("started_ms").alias("started_ms"),
        F.max("ended_ms").alias("ended_ms"),
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
        lit(1).alias("change"),
    )
    retractions = collect_list(
        when(~col("is_new"), struct(*SESSION_COLUMNS, lit(-1).alias("change")))
    )
    merged = sessionized.groupBy("uid", "visit_no").agg(
        bool_or("is_new").alias("is_new"),
        concat(retractions, array(insertion)).alias("changes"),
    )
    return merged.filter("is_new").select(inline("changes"))


def get_current_sessions(changes: DataFrame) -> DataFrame:
    """Return the sessions in a changelog that have not been retracted."""
    net_changes = changes.groupBy(*SESSION_COLUMNS).agg(
        F.sum("change").alias("balance")
    )
    return net_changes.filter(col("balance") > 0).select(*SESSION_COLUMNS)


class ViewerSessions(StreamJob):
    """Maintains each cookie's sessions in ``sessions``. A gap of over 30 minutes ends a session.

    Each batch appends only the output of ``compute_session_changes``, and reads only batches within
    one session gap of its events. A session appears in ``result`` once no in-order event can change
    it. A late event from a collector's backlog can still extend it or merge it with the next one.
    """

    SCHEMA = (
        "uid string, started_ms bigint, ended_ms bigint, event_ct bigint, imp_ct bigint, "
        "view_ct bigint, change int"
    )

    def writer(self, log: DataFrame) -> DataStreamWriter:
        self.check_open("sessions")
        events = (
            parse_log_events(log, "event_ms", "uid")
            .filter(is_timely())
            .dropna(subset="uid")
        )
        stream = events.select("uid", "event_ms", "event_code").writeStream
        return stream.foreachBatch(
            partial(self._add_batch, BatchTimeRanges(self.spark, self.output_dir))
        )

    def waiting(self) -> DataFrame:
        """Return the open sessions, as they would be if no more events arrived."""
        return self._visits(~self._is_settled())

    def close(self) -> DataFrame:
        empty_changes = self.read_batches("sessions", self.SCHEMA, [])
        self.append_batch("sessions", empty_changes, self.CLOSING_BATCH)
        return self.result()

    def result(self) -> DataFrame:
        return self._visits(self._is_settled())

    def _add_batch(
        self, time_ranges: BatchTimeRanges, batch: DataFrame, batch_id: int
    ) -> None:
        if time_ranges.has(batch_id):
            return
        with temporary_table(
            build_partial_sessions(batch), "pieces"
        ) as partial_sessions:
            first_ms, last_ms = _get_time_range(partial_sessions)
            if first_ms is None:
                return
            from_ms = first_ms - SESSION_GAP_MS
            to_ms = last_ms + SESSION_GAP_MS
            prev_changes = (
                self.read_batches(
                    "sessions", self.SCHEMA, time_ranges.overlapping(from_ms, to_ms)
                )
                .filter((col("ended_ms") >= from_ms) & (col("started_ms") <= to_ms))
                .join(partial_sessions.select("uid"), "uid", "semi")
            )
            changes = compute_session_changes(
                get_current_sessions(prev_changes), partial_sessions
            )
            changes = self.append_batch("sessions", changes, batch_id)
        max_event_ms = max(last_ms, time_ranges.note.get("newest_ms", 0))
        time_ranges.add(batch_id, *_get_time_range(changes), newest_ms=max_event_ms)

    def _is_settled(self) -> Column:
        if self.is_closed("sessions"):
            return lit(True)
        max_event_ms = BatchTimeRanges(self.spark, self.output_dir).note.get(
            "newest_ms", 0
        )
        return (
            col("ended_ms") < max_event_ms - MAX_LEAD_MS - MAX_DELAY_MS - SESSION_GAP_MS
        )

    def _visits(self, condition: Column) -> DataFrame:
        return get_current_sessions(
            self.read_output("sessions", self.SCHEMA).filter(condition)
        ).select(
            "uid",
            timestamp_millis("started_ms").alias("started_at"),
            timestamp_millis("ended_ms").alias("ended_at"),
            *COUNT_COLUMNS,
        )


def _get_time_range(sessions: DataFrame) -> tuple[int | None, int | None]:
    return sessions.agg(F.min("started_ms"), F.max("ended_ms")).first()


def stream_viewer_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize streaming events by cookie, with impression and view counts per session."""
    return ViewerSessions(spark, output_dir).replay(data_dir)
