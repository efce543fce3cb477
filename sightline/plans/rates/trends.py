"""View rates over time.

Window functions run over daily or weekly aggregates, so their partitions scale with the date
range rather than the event volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    explode,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
)

from sightline.functions.times import DAYS_PER_WEEK, truncate_to_week
from sightline.operators.counts import (
    COUNT_COLUMNS,
    aggregate_event_counts,
    count_events_by_category,
)
from sightline.operators.event_table import read_timed_events
from sightline.operators.lookup import read_lookup

# Days with fewer expected views than this have too small a sample to trigger an alert.
MIN_EXPECTED_VIEWS = 10


def daily_view_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's daily rate, rolling seven-day rate and rate a week earlier."""
    events = read_timed_events(spark, data_dir)
    daily_counts = count_events_by_category(
        events, read_lookup(spark, data_dir), "event_day"
    )

    def compute_window_rate(start_offset: int, end_offset: int) -> Column:
        window = _day_range_window("category", start_offset, end_offset)
        return try_divide(F.sum("view_ct").over(window), F.sum("imp_ct").over(window))

    return daily_counts.select(
        "category",
        "event_day",
        *COUNT_COLUMNS,
        try_divide("view_ct", "imp_ct").alias("day_rate"),
        compute_window_rate(1 - DAYS_PER_WEEK, 0).alias("rolling_rate"),
        compute_window_rate(-DAYS_PER_WEEK, -DAYS_PER_WEEK).alias("week_ago_rate"),
    )


def view_rate_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when an agent class has under half the views its prior seven days predict."""
    daily_counts = aggregate_event_counts(
        read_timed_events(spark, data_dir), "clean_ua", "event_day"
    )
    baseline_window = _day_range_window("clean_ua", -DAYS_PER_WEEK, -1)
    baseline_cols = {
        f"base_{name}": coalesce(F.sum(name).over(baseline_window), lit(0))
        for name in COUNT_COLUMNS
    }

    # Scale both sides of each comparison by base_imp_ct. Decimals stay exact beyond 64 bits.
    scaled_expected = col("imp_ct").cast("decimal(19)") * col("base_view_ct")
    baseline_imps = col("base_imp_ct").cast("decimal(19)")
    is_alert = (
        (baseline_imps > 0)
        & (scaled_expected >= baseline_imps * MIN_EXPECTED_VIEWS)
        & (baseline_imps * col("view_ct") * 2 < scaled_expected)
    )
    expected_views = try_divide(scaled_expected.cast("double"), "base_imp_ct")
    return (
        daily_counts.withColumns(baseline_cols)
        .filter(col("imp_ct") > 0)
        .withColumns({"expected_views": expected_views, "is_alert": is_alert})
    )


def weekly_rate_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the week-over-week change in the overall view rate into mix and rate effects.

    ``mix_effect`` is an agent class's change in impression share times its mean rate, and
    ``rate_effect`` is its change in rate times its mean share. If a class is absent from one of
    the two weeks, that week uses a share of 0 and the rate from the other week.
    """
    events = read_timed_events(spark, data_dir)
    weekly_counts = aggregate_event_counts(
        events, "clean_ua", truncate_to_week("event_day").alias("week")
    ).filter(col("imp_ct") > 0)
    metrics = struct(
        (col("imp_ct") / F.sum("imp_ct").over(Window.partitionBy("week"))).alias(
            "share"
        ),
        (col("view_ct") / col("imp_ct")).alias("rate"),
    )
    # Each week is the current period in its own comparison and the prior period in the next.
    comparison_weeks = explode(array("week", date_add("week", DAYS_PER_WEEK)))
    is_current_week = col("week") == col("week_start")
    week_pairs = (
        weekly_counts.withColumn("figures", metrics)
        .withColumn("week_start", comparison_weeks)
        .groupBy("week_start", "clean_ua")
        .agg(
            F.max(when(is_current_week, col("figures"))).alias("later"),
            F.max(when(~is_current_week, col("figures"))).alias("earlier"),
        )
    )
    week_window = Window.partitionBy("week_start")
    has_both_weeks = (count("later").over(week_window) > 0) & (
        count("earlier").over(week_window) > 0
    )
    share = coalesce("later.share", lit(0.0))
    prev_share = coalesce("earlier.share", lit(0.0))
    rate = coalesce("later.rate", "earlier.rate")
    prev_rate = coalesce("earlier.rate", "later.rate")
    return (
        week_pairs.withColumn("has_both", has_both_weeks)
        .filter("has_both")
        .select(
            "week_start",
            "clean_ua",
            share.alias("imp_share"),
            rate.alias("class_rate"),
            ((share - prev_share) * (rate + prev_rate) / 2).alias("mix_effect"),
            ((rate - prev_rate) * (share + prev_share) / 2).alias("rate_effect"),
        )
    )


def _day_range_window(
    partition_key: str, start_offset: int, end_offset: int
) -> WindowSpec:
    """Build a per-key range window between two calendar-day offsets from the current row."""
    return (
        Window.partitionBy(partition_key)
        .orderBy(unix_date("event_day"))
        .rangeBetween(start_offset, end_offset)
    )
