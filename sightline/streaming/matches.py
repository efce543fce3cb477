"""Streaming join of impressions to their views."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    unix_millis,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from sightline.functions.times import period_index
from sightline.operators.events import (
    IMPRESSION,
    VIEW,
    is_event,
    parse_log_events,
    only,
)
from sightline.operators.showings import VIEW_WINDOW_MS
from sightline.operators.skew import frequent_items_agg, grid_join, find_hot_keys
from sightline.streaming.job import StreamJob
from sightline.streaming.spans import BatchTimeRanges
from sightline.streaming.timeliness import MAX_DELAY_MS, is_timely

TIME_BUCKET_MS = 4 * VIEW_WINDOW_MS
EVENT_CODES = (IMPRESSION, VIEW)


def summary() -> list[Column]:
    """Return aggregates for the most frequent ``iid``s per event code, and ``last_old_ms``."""
    frequent_iids = (
        frequent_items_agg(when(is_event(code), col("iid"))).alias(code)
        for code in EVENT_CODES
    )
    old_impression_time = when(is_event(IMPRESSION) & ~col("is_new"), col("event_ms"))
    return [
        *frequent_iids,
        coalesce(F.max(old_impression_time), lit(0)).alias("last_old_ms"),
    ]


def join_impressions_to_views(
    events: DataFrame, summaries: Sequence[Mapping] = ()
) -> DataFrame:
    """Join impressions to views of the same ``iid`` within 30 minutes, where either ``is_new``.

    The join key includes a time bucket, so a heavily reused ``iid`` is only compared with events
    close in time. Hot keys on either side of the join are spread across tasks. Passing a
    precomputed ``summary`` for each subset of the events avoids an extra scan.
    """
    summaries = summaries or [events.agg(*summary()).first()]
    hot_keys = [
        find_hot_keys([stats[code] for stats in summaries]) for code in EVENT_CODES
    ]
    last_old_ms = max(stats["last_old_ms"] for stats in summaries)

    event_time = col("event_ms")
    event_bucket = period_index(event_time, TIME_BUCKET_MS)
    candidate_buckets = sequence(
        period_index(event_time - VIEW_WINDOW_MS, TIME_BUCKET_MS), event_bucket
    )
    impressions = only(events, IMPRESSION).select(
        "iid",
        event_bucket.alias("slot"),
        "is_new",
        col("log_offset").alias("impression_offset"),
        "placement",
        event_time.alias("shown_ms"),
    )
    # New impressions join to all views; old ones only to new views early enough to match them.
    can_match_old = col("is_new") & (event_time <= last_old_ms + VIEW_WINDOW_MS)
    views = only(events, VIEW).select(
        "iid",
        explode(candidate_buckets).alias("slot"),
        explode(array_distinct(array(lit(True), ~can_match_old))).alias("is_new"),
        col("log_offset").alias("view_offset"),
        event_time.alias("seen_ms"),
    )
    pairs = grid_join(impressions, views, ["iid", "slot", "is_new"], hot_keys).select(
        "impression_offset",
        "view_offset",
        "iid",
        "placement",
        (col("seen_ms") - col("shown_ms")).alias("wait_ms"),
    )
    return pairs.filter(col("wait_ms").between(0, VIEW_WINDOW_MS))


class ViewMatches(StreamJob):
    """Appends impression-view pairs to ``matches`` and unmatched impressions to ``unseen``.

    Events are buffered in the ``events`` table, and ``spans`` records each batch's time range, so
    a micro-batch reads only recent batches. Stored state is independent of partitioning. An
    impression is written to ``unseen`` once no in-order view can match it. A late view from a
    collector's backlog is still matched, and ``result`` then retracts the ``unseen`` row.
    """

    SCHEMA = "impression_offset bigint, view_offset bigint, iid string, placement string, wait_ms bigint"
    EVENT_SCHEMA = "iid string, event_code string, event_ms bigint, log_offset bigint, placement string"

    def writer(self, log: DataFrame) -> DataStreamWriter:
        self.check_open("unseen")
        events = only(
            parse_log_events(log, "event_ms", "iid"), IMPRESSION, VIEW
        ).filter(is_timely())
        columns = (
            "iid",
            "event_code",
            "event_ms",
            "log_offset",
            "placement",
            "received_at",
        )
        stream = events.dropna(subset="iid").select(*columns).writeStream
        return stream.foreachBatch(partial(self._add_batch, self._spans()))

    def waiting(self) -> DataFrame:
        """Return the unmatched impressions that may still receive a view."""
        time_ranges = self._spans()
        watermark_ms = time_ranges.note.get("settled_ms", 0)
        batch_ids = time_ranges.since(watermark_ms)
        return self._without_view(
            self._events(batch_ids).filter(f"event_ms >= {watermark_ms}"), batch_ids
        )

    def close(self) -> DataFrame:
        self.append_batch("unseen", self.waiting(), self.CLOSING_BATCH)
        return self.result()

    def result(self) -> DataFrame:
        matches, unmatched = (
            self.read_output(name, self.SCHEMA) for name in ("matches", "unseen")
        )
        matched_offsets = matches.select("impression_offset").distinct()
        return matches.unionByName(
            unmatched.join(matched_offsets, "impression_offset", "anti")
        )

    def _add_batch(
        self, time_ranges: BatchTimeRanges, batch: DataFrame, batch_id: int
    ) -> None:
        if time_ranges.has(batch_id):
            return
        metrics = self._store_events(batch, batch_id)
        first_ms, last_ms, received_ms = map(
            metrics.get, ("first_ms", "last_ms", "received_ms")
        )
        if first_ms is None:
            return
        prev_watermark_ms = time_ranges.note.get("settled_ms", 0)
        watermark_ms = max(
            prev_watermark_ms, received_ms - MAX_DELAY_MS - VIEW_WINDOW_MS
        )
        prev_batch_ids = time_ranges.since(
            min(first_ms - VIEW_WINDOW_MS, prev_watermark_ms)
        )
        old_events = self._events(prev_batch_ids)
        new_events = self._events([batch_id])
        event_time = col("event_ms")

        old_in_range = old_events.filter(
            event_time.between(first_ms - VIEW_WINDOW_MS, last_ms + VIEW_WINDOW_MS)
        )
        old_in_range = old_in_range.withColumn("is_new", lit(False))
        summaries = (
            [metrics, old_in_range.agg(*summary()).first()]
            if prev_batch_ids
            else [metrics]
        )
        candidates = new_events.withColumn("is_new", lit(True)).union(old_in_range)
        self.append_batch(
            "matches", join_impressions_to_views(candidates, summaries), batch_id
        )
        expired = (
            old_events.filter(event_time >= prev_watermark_ms)
            .union(new_events)
            .filter(event_time < watermark_ms)
        )
        self.append_batch(
            "unseen", self._without_view(expired, [*prev_batch_ids, batch_id]), batch_id
        )
        time_ranges.add(batch_id, first_ms, last_ms, settled_ms=watermark_ms)

    def _store_events(self, batch: DataFrame, batch_id: int) -> dict:
        """Append a batch to ``events`` and return its observed time bounds and ``summary``."""
        observation = Observation()
        events = batch.withColumn("is_new", lit(True)).observe(
            observation,
            F.min("event_ms").alias("first_ms"),
            F.max("event_ms").alias("last_ms"),
            unix_millis(F.max("received_at")).alias("received_ms"),
            *summary(),
        )
        self.append_batch("events", events.drop("is_new"), batch_id)
        return observation.get

    def _without_view(self, events: DataFrame, batch_ids: Sequence[int]) -> DataFrame:
        matches = self.read_batches("matches", self.SCHEMA, batch_ids)
        null_view_columns = dict.fromkeys(
            ("view_offset", "wait_ms"), lit(None).cast("bigint")
        )
        return (
            only(events, IMPRESSION)
            .withColumns({"impression_offset": col("log_offset"), **null_view_columns})
            .join(
                matches.select("impression_offset").distinct(),
                "impression_offset",
                "anti",
            )
            .select(*matches.columns)
        )

    def _events(self, batch_ids: Sequence[int]) -> DataFrame:
        return self.read_batches("events", self.EVENT_SCHEMA, batch_ids)

    def _spans(self) -> BatchTimeRanges:
        return BatchTimeRanges(self.spark, self.output_dir)


def stream_impression_view_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join streaming impressions to their views, including impressions with no matching view."""
    return ViewMatches(spark, output_dir).replay(data_dir)
