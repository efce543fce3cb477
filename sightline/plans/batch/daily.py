"""Persisted daily counts, updated incrementally as log data arrives."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date, unix_millis, xxhash64

from sightline.functions.rates import format_percent
from sightline.functions.times import DAY_MS, HOUR_MS, to_utc_date, is_on_days
from sightline.operators.counts import (
    COUNT_COLUMNS,
    event_count_increments,
    sums,
    aggregate_event_counts,
    count_events_by_category,
    with_categories,
)
from sightline.operators.event_table import compute_daily_checksums, read_timed_events
from sightline.operators.events import parse_log_events
from sightline.operators.lookup import read_lookup
from sightline.sources.stores import SnapshotTable, overwrite_partitions
from sightline.sources.tables import read_log, read_table
from sightline.sources.workspace import (
    materialize,
    read_with_schema_of,
    new_scratch_path,
)

# Rows with a null received_day hold the totals across all received days.
DAILY_SCHEMA = (
    "received_day date, event_day date, clean_ua string, category string, view_ct bigint, "
    "imp_ct bigint, last_received_at timestamp"
)
# A day's counts are first published two hours after it ends.
PUBLICATION_DELAY_MS = 2 * HOUR_MS


def merge_received_days(
    table: SnapshotTable, log: DataFrame, lookup: DataFrame, days: Sequence[date]
) -> None:
    """Merge counts for the received ``days`` that are new or whose checksum has changed.

    The table stores counts per received day, so a day with new lines is recomputed in full.
    Daily checksums are committed atomically with the counts, so each line is counted exactly
    once, even if the input is replayed or the job fails partway through.
    """
    stored_checksums = table.note.get("received_days", {})
    checksums = compute_daily_checksums(
        log.filter(is_on_days("received_at", days)), xxhash64("log_offset")
    )
    changed_days = [
        day
        for day, checksum in checksums.items()
        if stored_checksums.get(day.isoformat()) != checksum
    ]
    if not changed_days:
        return
    events = parse_log_events(
        log.filter(is_on_days("received_at", changed_days)), "event_day"
    )
    events = events.withColumn("received_day", to_utc_date("received_at"))
    last_received = F.max("received_at").alias("last_received_at")
    counts = aggregate_event_counts(
        events,
        "placement",
        "received_day",
        "event_day",
        "clean_ua",
        also=[last_received],
    )
    keys = ["event_day", "clean_ua", "category"]
    merged_counts = (
        table.read()
        .filter(
            col("received_day").isNotNull() & ~col("received_day").isin(changed_days)
        )
        .unionByName(with_categories(counts, lookup).drop("placement"))
        .groupingSets([["received_day", *keys], keys], "received_day", *keys)
        .agg(*sums(*COUNT_COLUMNS), F.max("last_received_at").alias("last_received_at"))
    )
    table.commit(
        merged_counts,
        received_days=stored_checksums
        | {day.isoformat(): checksums[day] for day in changed_days},
    )


def incremental_daily_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batch_ct: int = 3
) -> DataFrame:
    """Incrementally merge the log into stored counts per event day, agent class and category.

    Batches contain whole received days, oldest first. Late lines count toward their event day.
    """
    table = SnapshotTable(
        spark, output_dir or new_scratch_path(spark, "daily"), DAILY_SCHEMA
    )
    received_days = (
        read_table(spark, data_dir, "ad_log")
        .select(to_utc_date("received_at"))
        .distinct()
    )
    days = sorted(day for (day,) in received_days.collect())
    log = read_log(spark, data_dir)
    lookup = read_lookup(spark, data_dir)
    for i in range(batch_ct):
        batch_days = days[i * len(days) // batch_ct : (i + 1) * len(days) // batch_ct]
        merge_received_days(table, log, lookup, batch_days)
    return table.read().filter(col("received_day").isNull()).drop("received_day")


def publish_days(counts: DataFrame, path: str) -> None:
    """Write ``counts`` partitioned by ``event_day``, overwriting only the days it contains."""
    overwrite_partitions(counts.hint("rebalance", "event_day"), path, "event_day")


def restate_days(counts: DataFrame, path: str) -> DataFrame:
    """Republish the days whose counts differ from the published ones, and return the changes.

    ``counts`` holds the current totals per ``event_day`` and ``category`` for the days to check.
    They are totals rather than deltas, so restating is idempotent.
    """
    column_mapping = {name: f"first_{name}" for name in COUNT_COLUMNS}
    published = read_with_schema_of(counts, path).withColumnsRenamed(column_mapping)
    comparison = (
        published.join(counts, "event_day", "semi")
        .unionByName(counts, allowMissingColumns=True)
        .groupBy("event_day", "category")
        .agg(*sums(*column_mapping.values(), *COUNT_COLUMNS))
        .fillna(0)
    )
    has_changed = (col("view_ct") != col("first_view_ct")) | (
        col("imp_ct") != col("first_imp_ct")
    )
    changes = materialize(comparison.filter(has_changed), "changes")
    publish_days(counts.join(changes, "event_day", "semi"), path)
    return changes.select(
        "event_day",
        "category",
        *column_mapping.values(),
        format_percent("first_view_ct", "first_imp_ct").alias("first_rate"),
        *COUNT_COLUMNS,
        format_percent("view_ct", "imp_ct").alias("view_rate"),
    )


def restate_late_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily counts from on-time events, then restate them to include late arrivals."""
    output_dir = output_dir or new_scratch_path(spark, "published")
    day_end_ms = (unix_date("event_day").cast("bigint") + 1) * DAY_MS
    is_on_time = unix_millis("received_at") < day_end_ms + PUBLICATION_DELAY_MS
    counts = count_events_by_category(
        read_timed_events(spark, data_dir),
        read_lookup(spark, data_dir),
        "event_day",
        also=event_count_increments("first_", is_on_time),
    )
    counts = materialize(counts, "day-counts")
    keys = ("event_day", "category")
    initial_counts = counts.select(
        *keys, *(col(f"first_{name}").alias(name) for name in COUNT_COLUMNS)
    )
    publish_days(initial_counts.filter(col("view_ct") + col("imp_ct") > 0), output_dir)
    return restate_days(counts.select(*keys, *COUNT_COLUMNS), output_dir)
