"""Attribute views and clicks to impressions.

All events for one served ad share an ``iid``. Its *showing* is its earliest timestamped
impression, with ties broken by the lowest ``log_offset``. The showing is *viewed* if a view with
the same ``iid`` follows within 30 minutes (both bounds inclusive).

A broken ad tag can skew a large share of the log onto one ``iid``. Events are therefore first
reduced to one row per ``iid`` and half-hour bucket, using map-side partial aggregation. Any event
in a showing's attribution window is in the same bucket or the next, so only those are compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lead,
    lit,
    struct,
    when,
)

from sightline.functions.times import MINUTE_MS, period_index
from sightline.operators.event_table import read_events
from sightline.operators.events import CLICK, IMPRESSION, VIEW, is_event, only

VIEW_WINDOW_MS = 30 * MINUTE_MS


def read_showing_events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read events with the columns required to derive showings, plus ``columns``."""
    return read_events(spark, data_dir, "iid", "event_ms", *columns)


def read_showings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read all events and return their ``showings``."""
    return showings(read_showing_events(spark, data_dir, *columns), *columns)


def count_showings(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    """Compute ``showing_ct`` and ``viewed_ct`` over all events, grouped by ``keys``."""
    return (
        read_showings(spark, data_dir, *keys).groupBy(*keys).agg(*showing_count_aggs())
    )


def showings(events: DataFrame, *columns: str) -> DataFrame:
    """Return ``iid``, ``event_ms``, ``log_offset``, ``columns`` and ``is_viewed`` per showing."""
    buckets = _aggregate_by_half_hour(
        only(events, IMPRESSION, VIEW),
        columns,
        F.min(_event_time_if(VIEW)).alias("first_view"),
        F.max(_event_time_if(VIEW)).alias("last_view"),
    )
    imp_ms = col("showing.event_ms")
    viewed = (col("last_view") >= imp_ms) | (
        col("next.first_view") <= imp_ms + VIEW_WINDOW_MS
    )
    return _first_bucket_with_next(buckets, "first_view").select(
        "iid", "showing.*", coalesce(viewed, lit(False)).alias("is_viewed")
    )


def build_showing_funnel(events: DataFrame, *columns: str) -> DataFrame:
    """Return showings with the delay in ms to each funnel step, or null if not within 30 minutes.

    ``view_wait_ms`` is the delay to the first view, ``click_wait_ms`` to the first click, and
    ``seen_click_wait_ms`` to the first click at or after the first view.
    """
    # Each collect_set is bounded by the number of milliseconds in a bucket, regardless of traffic.
    buckets = _aggregate_by_half_hour(
        only(events, IMPRESSION, VIEW, CLICK),
        columns,
        collect_set(_event_time_if(VIEW)).alias("views"),
        collect_set(_event_time_if(CLICK)).alias("clicks"),
    )
    imp_ms = col("showing.event_ms")
    steps = buckets.withColumns(
        {
            "first_view": array_min("views"),
            "first_click": array_min("clicks"),
            "own_view": _first_time_at_or_after("views", imp_ms),
            "own_click": _first_time_at_or_after("clicks", imp_ms),
        }
    ).withColumns(
        {
            "first_seen_click": _first_time_at_or_after("clicks", col("first_view")),
            "own_seen_click": _first_time_at_or_after("clicks", col("own_view")),
        }
    )
    post_view_click = when(
        col("own_view").isNull(), col("next.first_seen_click")
    ).otherwise(coalesce("own_seen_click", "next.first_click"))

    def get_delay_ms(event_ms: Column) -> Column:
        return when(event_ms - imp_ms <= VIEW_WINDOW_MS, event_ms - imp_ms)

    return _first_bucket_with_next(
        steps, "first_view", "first_click", "first_seen_click"
    ).select(
        "iid",
        "showing.*",
        get_delay_ms(coalesce("own_view", "next.first_view")).alias("view_wait_ms"),
        get_delay_ms(coalesce("own_click", "next.first_click")).alias("click_wait_ms"),
        get_delay_ms(post_view_click).alias("seen_click_wait_ms"),
    )


def showing_count_aggs() -> list[Column]:
    """Return the aggregate expressions for ``showing_ct`` and ``viewed_ct``."""
    return [count("*").alias("showing_ct"), count_if("is_viewed").alias("viewed_ct")]


def _event_time_if(event_code: str) -> Column:
    return when(is_event(event_code), col("event_ms"))


def _first_time_at_or_after(timestamps_col: str, start_ms: Column) -> Column:
    return array_min(F.filter(timestamps_col, lambda ts: ts >= start_ms))


def _aggregate_by_half_hour(
    events: DataFrame, columns: Sequence[str], *aggs: Column
) -> DataFrame:
    """Compute ``aggs`` and the earliest impression (``showing``) per ``iid`` and half hour."""
    impression = when(is_event(IMPRESSION), struct("event_ms", "log_offset", *columns))
    bucket = period_index(col("event_ms"), VIEW_WINDOW_MS).alias("half_hour")
    valid_events = events.filter(col("iid").isNotNull() & col("event_ms").isNotNull())
    return valid_events.groupBy("iid", bucket).agg(
        F.min(impression).alias("showing"), *aggs
    )


def _first_bucket_with_next(buckets: DataFrame, *columns: str) -> DataFrame:
    """Return each ``iid``'s first bucket with an impression, with the following row as ``next``."""
    iid_window = Window.partitionBy("iid").orderBy("half_hour")
    running_window = iid_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_next = buckets.withColumns(
        {
            "next": lead(struct(*columns)).over(iid_window),
            "showing_no": count("showing").over(running_window),
        }
    )
    return with_next.filter(col("showing").isNotNull() & (col("showing_no") == 1))
