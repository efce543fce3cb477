"""Reversible purging (soft deletion) of bot traffic from the stored events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when, xxhash64

from sightline.functions.times import to_utc_date, is_on_days
from sightline.operators.counts import COUNT_COLUMNS, event_count_increments, sums
from sightline.operators.event_table import compute_daily_checksums
from sightline.operators.events import (
    IMPRESSION,
    is_complete,
    is_event,
    line_digest,
    parse_log,
)
from sightline.operators.skew import get_latest_records, salted_join
from sightline.session import get_broadcast_threshold
from sightline.sources.folders import fits_file_limits
from sightline.sources.stores import DayPartitionedTable
from sightline.sources.tables import read_log, read_table
from sightline.sources.workspace import new_scratch_path, temporary_table

KEPT, PURGED, SKIPPED = STATUSES = ("kept", "purged", "skipped")
SCHEMA = (
    "log_offset bigint, received_at timestamp, placement string, event_code string, uid string, "
    "cost bigint, digest binary, received_day date"
)


def purge_invalid_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine stored events from cookies that audits flagged as bots, and sum their cost.

    Returns, per received day and placement, the kept and purged event counts, the kept views and
    impressions, and the cost of purged impressions. Duplicate lines add to the cost only once.
    """
    table = DayPartitionedTable(
        spark, output_dir or new_scratch_path(spark, "traffic"), SCHEMA, STATUSES
    )
    store_new_days(table, read_log(spark, data_dir))
    apply_audits(table, read_table(spark, data_dir, "viewer_audits"))

    keys = ["received_day", "placement"]
    is_kept = col("status") == KEPT
    count_cols = ["kept_ct", "purged_ct", *COUNT_COLUMNS]
    events = table.read(KEPT, PURGED).select(
        *keys,
        when(~is_kept & is_event(IMPRESSION), struct("digest", "cost")).alias("charge"),
        is_kept.cast("int").alias("kept_ct"),
        (~is_kept).cast("int").alias("purged_ct"),
        *event_count_increments(worth=is_kept),
    )
    purged_micros = coalesce(F.sum("charge.cost"), lit(0)).alias("purged_micros")
    counts_by_charge = events.groupBy(*keys, "charge").agg(*sums(*count_cols))
    return counts_by_charge.groupBy(*keys).agg(*sums(*count_cols), purged_micros)


def store_new_days(table: DayPartitionedTable, log: DataFrame) -> None:
    """Load each received day that is missing from the table or whose checksum has changed."""
    line_hash = xxhash64("log_offset")
    if stored_checksums := compute_daily_checksums(table.read(), line_hash):
        days = [
            day
            for day, checksum in compute_daily_checksums(log, line_hash).items()
            if stored_checksums.get(day) != checksum
        ]
        table.replace(_to_table_rows(log.filter(is_on_days("received_at", days))), days)
    else:
        table.fill(_to_table_rows(log))


def apply_audits(table: DayPartitionedTable, audits: DataFrame) -> None:
    """Purge or restore events based on each cookie's latest result in the full audit history.

    Only day partitions in which an event changes status are rewritten.
    """
    complete_audits = audits.dropna(subset=["uid", "is_invalid"])
    latest_audits = get_latest_records(
        complete_audits, ["uid"], ["audited_at", "audit_id"]
    ).select("uid", "is_invalid")
    with temporary_table(latest_audits.filter("is_invalid"), "invalid") as invalid_uids:
        can_broadcast = fits_file_limits(
            invalid_uids, get_broadcast_threshold(audits.sparkSession)
        )
        events = salted_join(
            table.read(KEPT, PURGED),
            invalid_uids,
            "uid",
            "log_offset",
            "left",
            can_broadcast,
        )
        new_status = when(col("is_invalid"), PURGED).otherwise(KEPT)
        changed_events = events.filter(col("status") != new_status)
        if days := [
            day for (day,) in changed_events.select("received_day").distinct().collect()
        ]:
            updated = events.filter(col("received_day").isin(days)).withColumn(
                "status", new_status
            )
            # Spark swaps the partition directories only after all new files are written.
            table.replace(updated, days, KEPT, PURGED)


def _to_table_rows(log: DataFrame) -> DataFrame:
    """Parse log lines into table rows with their initial, pre-audit status."""
    return parse_log(log, "uid", "cost").select(
        "*",
        line_digest(),
        to_utc_date("received_at").alias("received_day"),
        when(is_complete(), KEPT).otherwise(SKIPPED).alias("status"),
    )
