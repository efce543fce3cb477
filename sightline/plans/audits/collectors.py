"""Audits of collector activity gaps and event arrival delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lag,
    percentile_approx,
    timestamp_millis,
    unix_micros,
    unix_millis,
    when,
)

from sightline.functions.times import HOUR_MS, period_index
from sightline.operators.counts import count_rows
from sightline.operators.event_table import read_timed_events
from sightline.operators.skew import with_running_totals, aggregate_for_skew_join
from sightline.sources.tables import read_table
from sightline.sources.workspace import materialize

DELAY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def collector_silences(
    spark: SparkSession, data_dir: str, max_gap_ms: int = HOUR_MS
) -> DataFrame:
    """Find collector gaps over ``max_gap_ms`` and count other collectors' lines during each gap.

    Timestamps are grouped into buckets of ``max_gap_ms``. A longer gap cannot fit inside one
    bucket, so only the first and last timestamps of each bucket need to be sorted.
    """
    log = read_table(spark, data_dir, "ad_log").select(
        "collector",
        "received_at",
        period_index(unix_millis("received_at"), max_gap_ms).alias("slot"),
    )
    buckets = log.groupBy("collector", "slot").agg(
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at")
    )
    collector_window = Window.partitionBy("collector").orderBy("slot")
    gaps = buckets.select(
        "collector",
        lag("last_at").over(collector_window).alias("silent_from"),
        col("first_at").alias("silent_until"),
        array(lag("slot").over(collector_window), "slot").alias("end_slots"),
    )
    is_long_gap = (
        unix_micros("silent_until") - unix_micros("silent_from") > max_gap_ms * 1000
    )
    long_gaps = materialize(gaps.filter(is_long_gap), "silences")

    # A collector writes nothing during its gap, so any increase in the log's running total comes
    # from other collectors. Exact timestamps matter only in buckets where a gap starts or ends.
    boundaries = long_gaps.select(explode("end_slots").alias("slot"))
    boundary_buckets = aggregate_for_skew_join(
        boundaries, "slot", count("*").alias("end_ct")
    )
    bucket_start = timestamp_millis(col("slot") * max_gap_ms)
    arrival_ts = when(col("end_ct") > 0, col("received_at")).otherwise(bucket_start)
    lines = log.join(boundary_buckets, "slot", "left").select(
        arrival_ts.alias("instant")
    )
    arrival_counts = count_rows(lines, ["instant"], "line_ct")
    running_totals = with_running_totals(
        arrival_counts, [], ["instant"], {"total_ct": "line_ct"}
    )
    totals_at_start = running_totals.select(
        col("instant").alias("silent_from"), "total_ct"
    )
    totals_before_end = running_totals.select(
        col("instant").alias("silent_until"),
        (col("total_ct") - col("line_ct")).alias("before_ct"),
    )
    other_line_ct = (col("before_ct") - col("total_ct")).alias("other_line_ct")
    return (
        long_gaps.join(totals_at_start, "silent_from")
        .join(totals_before_end, "silent_until")
        .select("collector", "silent_from", "silent_until", other_line_ct)
    )


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles per collector, to decide how long reports should wait.

    The quantiles come from a mergeable summary, which avoids sorting all of a collector's delays.
    ``ahead_ct`` counts events whose event time is later than their received time.
    """
    delay_ms = unix_millis("received_at") - col("event_ms")
    quantiles = percentile_approx(
        delay_ms, list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        read_timed_events(spark, data_dir)
        .groupBy("collector")
        .agg(
            count("*").alias("event_ct"),
            count_if(delay_ms < 0).alias("ahead_ct"),
            *(quantiles[i].alias(name) for i, name in enumerate(DELAY_QUANTILES)),
        )
    )
