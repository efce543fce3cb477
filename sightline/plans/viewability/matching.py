"""Matched view rates, time-to-view latency and auditing of view-to-impression matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, row_number, struct, when

from sightline.functions.rates import format_percent, wilson_lower_bound
from sightline.operators.counts import count_rows, join_for_aggregation, sums
from sightline.operators.events import IMPRESSION, VIEW, only
from sightline.operators.lookup import count_lookup_entries, read_lookup
from sightline.operators.showings import (
    VIEW_WINDOW_MS,
    count_showings,
    read_showing_events,
    read_showings,
    build_showing_funnel,
)
from sightline.operators.skew import salted_join
from sightline.sources.workspace import keeps_only_result, materialize

WAIT_PERCENTILES = (50, 90, 99)


def matched_view_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of showings that were viewed, per agent class and category.

    Unlike the base report, the rate cannot exceed 100% and is unaffected by duplicate lines.
    """
    increments = {"showing_ct": lit(1), "viewed_ct": col("is_viewed").cast("int")}
    showings = read_showings(spark, data_dir, "placement", "clean_ua").withColumns(
        increments
    )
    showing_rows = showings.select("placement", "clean_ua", *increments)
    return (
        join_for_aggregation(
            showing_rows,
            count_lookup_entries(read_lookup(spark, data_dir)),
            list(increments),
        )
        .groupBy("clean_ua", "category")
        .agg(*sums(*increments))
        .withColumn("view_rate", format_percent("viewed_ct", "showing_ct"))
    )


@keeps_only_result
def view_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each view as counted towards a showing, or with the reason it was excluded."""
    events = only(read_showing_events(spark, data_dir), VIEW, IMPRESSION)
    events = materialize(
        events.select("event_code", "iid", "event_ms", "log_offset"), "events"
    )
    earliest_event = F.min(struct("event_ms", "log_offset"))
    showings = (
        only(events, IMPRESSION)
        .dropna()
        .groupBy("iid")
        .agg(earliest_event.alias("showing"))
    )

    latency_ms = col("event_ms") - col("showing.event_ms")
    exclusion_reason = (
        when(col("iid").isNull(), "no_iid")
        .when(col("event_ms").isNull(), "no_time")
        .when(latency_ms.isNull(), "no_impression")
        .when(latency_ms < 0, "early")
        .when(latency_ms > VIEW_WINDOW_MS, "late")
    )
    views = salted_join(
        only(events, VIEW), showings, "iid", "log_offset", "left"
    ).select(
        "iid",
        "event_ms",
        "log_offset",
        exclusion_reason.alias("fault"),
        col("showing.log_offset").alias("impression_offset"),
    )
    views = materialize(views, "views")
    first_valid_views = (
        views.filter(col("fault").isNull())
        .groupBy("iid")
        .agg(earliest_event["log_offset"].alias("log_offset"))
        .select("log_offset", lit("counted").alias("merit"))
    )
    outcome = coalesce("fault", "merit", lit("repeat")).alias("outcome")
    classified_views = views.join(first_valid_views, "log_offset", "left")
    return classified_views.select("log_offset", outcome, "impression_offset")


def time_to_view_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the time to first view, per agent class and page slot.

    Percentiles are derived from a histogram. Latencies are whole milliseconds up to 30 minutes,
    so each group's histogram has a bounded size regardless of event volume.
    """
    group_keys = ["clean_ua", "slot"]
    funnel = build_showing_funnel(
        read_showing_events(spark, data_dir, *group_keys), *group_keys
    )
    latency_ms = col("view_wait_ms")
    bin_count = col("wait_ct")
    group_window = Window.partitionBy(*group_keys)
    histogram = count_rows(
        funnel.filter(latency_ms.isNotNull()), [*group_keys, latency_ms], "wait_ct"
    ).withColumns(
        {
            "up_to_ct": F.sum(bin_count).over(group_window.orderBy(latency_ms)),
            "group_ct": F.sum(bin_count).over(group_window),
        }
    )

    def compute_percentile(percent: int) -> Column:
        reaches_percentile = col("up_to_ct") * 100 >= col("group_ct") * percent
        return F.min(when(reaches_percentile, latency_ms)).alias(f"p{percent}_ms")

    return histogram.groupBy(*group_keys).agg(
        F.sum(bin_count).alias("viewed_ct"),
        *map(compute_percentile, WAIT_PERCENTILES),
        (F.sum(latency_ms * bin_count) / F.sum(bin_count)).alias("mean_ms"),
    )


def top_placements_per_category(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` placements in each category, ranked by viewability score.

    The score is the Wilson lower bound of the viewed share, which penalises small samples. Each
    task emits only its local top N, so a large category is not sorted in a single task.
    """
    rank_window = Window.partitionBy("category").orderBy(
        desc("score"), desc("showing_ct"), "placement"
    )
    return (
        count_showings(spark, data_dir, "placement")
        .withColumn("score", wilson_lower_bound(col("viewed_ct"), col("showing_ct")))
        .join(count_lookup_entries(read_lookup(spark, data_dir)).dropna(), "placement")
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_n)
        .select("category", "rank_no", "placement", "showing_ct", "viewed_ct", "score")
    )
