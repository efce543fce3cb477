"""Advertiser-facing viewability metrics by campaign, creative and ad format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from sightline.functions.rates import Z_95, two_proportion_z
from sightline.operators.counts import sums
from sightline.operators.event_table import read_events
from sightline.operators.events import VIEW
from sightline.operators.showings import (
    count_showings,
    read_showing_events,
    read_showings,
    build_showing_funnel,
    showing_count_aggs,
)
from sightline.operators.skew import aggregate_for_skew_join
from sightline.sources.tables import read_table
from sightline.sources.workspace import materialize

# Conventional minimum number of exposures for a campaign to be effective.
EFFECTIVE_FREQUENCY = 3
VIEWABLE_MS = 1000
VIEWABLE_VIDEO_MS = 2000


def ad_format_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impression-view-click funnel per ad format and page slot.

    ``blind_click_ct`` counts showings that were clicked, but never after being viewed.
    """
    group_keys = ("creative", "slot")
    funnel = build_showing_funnel(
        read_showing_events(spark, data_dir, *group_keys), *group_keys
    )
    stage_aggs = {
        "showing_ct": count("*"),
        "viewed_ct": count("view_wait_ms"),
        "clicked_ct": count("seen_click_wait_ms"),
        "blind_click_ct": count("click_wait_ms") - count("seen_click_wait_ms"),
    }
    return (
        funnel.groupBy(*group_keys)
        .agg(*(expr.alias(name) for name, expr in stage_aggs.items()))
        .join(read_table(spark, data_dir, "creatives"), "creative", "left")
        .groupBy("ad_format", "slot")
        .agg(*sums(*stage_aggs))
    )


def screen_time_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean view duration and billable view counts per ad format and page slot.

    The industry viewability threshold is one second on screen, or two seconds for video.
    Views without a duration are counted in ``view_ct`` only.
    """
    views = read_events(spark, data_dir, "creative", "slot", "view_ms", code=VIEW)
    per_creative = views.groupBy("creative", "slot").agg(
        count("*").alias("view_ct"),
        count("view_ms").alias("measured_ct"),
        F.sum("view_ms").alias("total_ms"),
        count_if(col("view_ms") >= VIEWABLE_MS).alias("as_display_ct"),
        count_if(col("view_ms") >= VIEWABLE_VIDEO_MS).alias("as_video_ct"),
    )
    is_video = col("ad_format") == "video"
    billable_ct = F.sum(
        when(is_video, col("as_video_ct")).otherwise(col("as_display_ct"))
    )
    return (
        per_creative.join(read_table(spark, data_dir, "creatives"), "creative", "left")
        .groupBy("ad_format", "slot")
        .agg(
            *sums("view_ct", "measured_ct"),
            billable_ct.alias("billable_ct"),
            try_divide(F.sum("total_ms"), F.sum("measured_ct")).alias("mean_ms"),
        )
    )


def campaign_viewable_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's total spend, spend on unviewed ads and viewable CPM.

    Costs are in micros (millionths of a currency unit). Ads with no known campaign group as null.
    """
    cost = coalesce("cost", lit(0))
    per_creative = (
        read_showings(spark, data_dir, "creative", "cost")
        .groupBy("creative")
        .agg(
            *showing_count_aggs(),
            count_if(col("cost").isNull()).alias("unpriced_ct"),
            F.sum(cost).alias("cost_micros"),
            F.sum(when(col("is_viewed"), 0).otherwise(cost)).alias("wasted_micros"),
        )
    )
    return (
        per_creative.join(read_table(spark, data_dir, "creatives"), "creative", "left")
        .groupBy("campaign")
        .agg(*sums(*per_creative.columns[1:]))
        .withColumn("viewable_cpm", try_divide(col("cost_micros") / 1000, "viewed_ct"))
    )


def campaign_reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cookie-based served reach, viewed reach and frequency for each campaign."""
    per_viewer = (
        _read_viewer_showings(spark, data_dir)
        .groupBy("campaign", "uid")
        .agg(*showing_count_aggs())
    )
    return per_viewer.groupBy("campaign").agg(
        *sums("showing_ct"),
        count("*").alias("served_reach"),
        count_if(col("viewed_ct") > 0).alias("viewed_reach"),
        count_if(col("viewed_ct") >= EFFECTIVE_FREQUENCY).alias("viewed_3_reach"),
        F.max("showing_ct").alias("max_frequency"),
    )


def view_rate_by_frequency(
    spark: SparkSession, data_dir: str, max_exposure: int = 10
) -> DataFrame:
    """Compute the viewed share by ad format and a cookie's exposure number within a campaign.

    Exposures at or above ``max_exposure`` share an overflow bucket. Only earlier ones are ranked,
    so tasks can prune before the shuffle. The overflow is each cookie's total minus ranked rows.
    """
    showings = materialize(_read_viewer_showings(spark, data_dir), "showings")
    exposure_window = Window.partitionBy("uid", "campaign").orderBy(
        "event_ms", "log_offset"
    )
    ranked = showings.withColumn("no", row_number().over(exposure_window)).filter(
        col("no") < max_exposure
    )

    def explode_deltas(df: DataFrame, *bucket_deltas: tuple[Column, int]) -> DataFrame:
        structs = [
            struct(bucket.alias("exposure_no"), lit(sign).alias("sign"))
            for bucket, sign in bucket_deltas
        ]
        return df.select("ad_format", "uid", "is_viewed", inline(array(*structs)))

    overflow = lit(max_exposure)
    deltas = explode_deltas(showings, (overflow, 1)).union(
        explode_deltas(ranked, (overflow, -1), (col("no"), 1))
    )
    per_viewer = deltas.groupBy("ad_format", "exposure_no", "uid").agg(
        F.sum("sign").alias("showing_ct"),
        F.sum(col("sign") * col("is_viewed").cast("int")).alias("viewed_ct"),
    )
    return (
        per_viewer.filter(col("showing_ct") > 0)
        .groupBy("ad_format", "exposure_no")
        .agg(*sums("showing_ct", "viewed_ct"), count("*").alias("uid_ct"))
        .withColumn("viewed_share", col("viewed_ct") / col("showing_ct"))
    )


def creative_rate_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each creative's view rate with the rest of its campaign (z-test at the 5% level)."""
    counts = count_showings(spark, data_dir, "creative")
    creatives = _read_campaign_creatives(spark, data_dir).select("creative", "campaign")
    creatives = materialize(creatives.join(counts, "creative"), "creatives")
    count_cols = ("showing_ct", "viewed_ct")
    totals = aggregate_for_skew_join(
        creatives,
        "campaign",
        *(F.sum(name).alias(f"all_{name}") for name in count_cols),
    )
    rest_counts = [
        (col(f"all_{name}") - col(name)).alias(f"rest_{name}") for name in count_cols
    ]
    z_score = two_proportion_z(
        col("viewed_ct"),
        col("showing_ct"),
        col("rest_viewed_ct"),
        col("rest_showing_ct"),
    )
    verdict = (
        when(col("z_score") > Z_95, "better")
        .when(col("z_score") < -Z_95, "worse")
        .otherwise("unclear")
    )
    return (
        creatives.join(totals, "campaign")
        .select(*creatives.columns, *rest_counts)
        .withColumn("z_score", z_score)
        .withColumn("verdict", verdict)
    )


def _read_campaign_creatives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "creatives").filter(col("campaign").isNotNull())


def _read_viewer_showings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the showings that have both a cookie and a campaign."""
    return (
        read_showings(spark, data_dir, "creative", "uid")
        .filter(col("uid").isNotNull())
        .join(_read_campaign_creatives(spark, data_dir), "creative")
        .select("campaign", "ad_format", "uid", "event_ms", "log_offset", "is_viewed")
    )
