"""Jobs that join events to the lookup and count them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.operators.counts import (
    count_rows,
    aggregate_event_counts,
    filter_nonzero_counts,
    with_categories,
)
from sightline.operators.event_table import read_events
from sightline.operators.events import VIEW, only
from sightline.operators.lookup import read_lookup
from sightline.plans.batch.report import REPORT_COLUMN_NAMES


def join_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event to every lookup row for its placement.

    A lookup too large to broadcast is shuffled, and adaptive execution splits skewed partitions.
    """
    joined = read_events(spark, data_dir).join(
        read_lookup(spark, data_dir), "placement"
    )
    return joined.select(
        "log_offset", "line_no", "placement", "event_code", "clean_ua", "category"
    )


def rename_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categorised views, using the report's column names for agent class and category."""
    return only(join_categories(spark, data_dir), VIEW).withColumnsRenamed(
        REPORT_COLUMN_NAMES
    )


def discard_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the join key and lookup line number from the categorised events."""
    return join_categories(spark, data_dir).drop("line_no", "placement")


def count_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all events by placement, agent class and event code."""
    events = read_events(spark, data_dir)
    return count_rows(events, ["placement", "clean_ua", "event_code"], "event_ct")


def join_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and impressions by placement, agent class and category, where both are nonzero.

    A single aggregation is equivalent to a null-safe inner join of the two counts, but needs
    only one pass over the log and avoids joining two large DataFrames.
    """
    counts = aggregate_event_counts(
        read_events(spark, data_dir), "placement", "clean_ua"
    )
    joined = with_categories(
        filter_nonzero_counts(counts), read_lookup(spark, data_dir)
    )
    return joined.select("placement", "clean_ua", "category", "view_ct", "imp_ct")
