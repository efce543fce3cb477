"""Audience reach estimates computed from bounded-size sketches.

Each task aggregates cookies into per-placement sketches, which are then merged by category.
Only the sketches are joined to the lookup, however many events or categories a placement has.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    pmod,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
)

from sightline.functions.times import DAYS_PER_WEEK
from sightline.operators.counts import listing_weighted_sums
from sightline.operators.event_table import read_events, read_impressions
from sightline.operators.events import IMPRESSION, VIEW, is_event, only
from sightline.operators.lookup import count_lookup_entries, read_lookup
from sightline.sources.workspace import (
    materialize,
    read_with_schema_of,
    new_scratch_path,
)

# Log2 of the number of sketch entries; gives a standard error of about 0.8%.
SKETCH_BITS = 14
# Approximate rows and columns per tile of the category pair matrix. Each tile is one task.
CATEGORIES_PER_BAND = 100


def approx_segment_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cookies with impressions and with views, per agent class and category."""
    events = only(read_events(spark, data_dir, "uid"), VIEW, IMPRESSION)
    sketch_aggs = [
        hll_sketch_agg(when(is_event(code), col("uid")), SKETCH_BITS).alias(code)
        for code in (IMPRESSION, VIEW)
    ]
    return (
        _sketches_by_category(
            events, read_lookup(spark, data_dir), ["clean_ua"], *sketch_aggs
        )
        .groupBy("clean_ua", "category")
        .agg(
            _estimate_reach(IMPRESSION).alias("served_reach"),
            _estimate_reach(VIEW).alias("viewed_reach"),
        )
    )


def build_daily_sketches(impressions: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count impressions with a cookie and sketch their cookies, per category and event day."""
    dated_impressions = impressions.dropna(subset="event_day")
    aggs = count("*").alias("imp_ct"), hll_sketch_agg("uid", SKETCH_BITS).alias(
        "sketch"
    )
    return (
        _sketches_by_category(dated_impressions, lookup, ["event_day"], *aggs)
        .groupBy("category", "event_day")
        .agg(*listing_weighted_sums("imp_ct"), hll_union_agg("sketch").alias("sketch"))
    )


def estimate_rolling_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day reach using only the daily sketches.

    A day may have multiple rows, so sketches from later batches can simply be appended.
    """
    window_ends = sequence("event_day", date_add("event_day", DAYS_PER_WEEK - 1))
    is_window_end = col("event_day") == col("window_end")
    return (
        daily_sketches.withColumn("window_end", explode(window_ends))
        .groupBy("category", "window_end")
        .agg(
            F.sum(when(is_window_end, col("imp_ct"))).alias("imp_ct"),
            _estimate_reach(when(is_window_end, col("sketch"))).alias("day_reach"),
            _estimate_reach("sketch").alias("week_reach"),
        )
        .filter(col("imp_ct").isNotNull())
        .withColumnRenamed("window_end", "event_day")
    )


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sketch per category and day, and estimate daily and weekly reach from them."""
    output_dir = output_dir or new_scratch_path(spark, "audiences")
    impressions = read_impressions(spark, data_dir, "uid", "event_day")
    daily_sketches = build_daily_sketches(impressions, read_lookup(spark, data_dir))
    daily_sketches.write.parquet(output_dir)
    return estimate_rolling_reach(read_with_schema_of(daily_sketches, output_dir))


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of categories.

    The result is the upper triangle of a category-by-category matrix. It is computed in tiles from
    one theta sketch per category, so there is no cookie self-join and no task needs every sketch.
    """
    impressions = read_impressions(spark, data_dir, "uid")
    lookup = read_lookup(spark, data_dir).dropna(subset="category")
    sketch_agg = theta_sketch_agg("uid", SKETCH_BITS).alias("sketch")
    category_sketches = (
        _sketches_by_category(impressions, lookup, [], sketch_agg)
        .groupBy("category")
        .agg(theta_union_agg("sketch", SKETCH_BITS).alias("sketch"))
    )
    category_sketches = materialize(category_sketches, "audiences")

    cores = spark.sparkContext.defaultParallelism
    band_ct = max(
        math.ceil(category_sketches.count() / CATEGORIES_PER_BAND), math.isqrt(cores)
    )

    def replicate_to_tiles(side: str, band_stride: int, tile_stride: int) -> DataFrame:
        first_tile = pmod(F.hash("category"), lit(band_ct)) * band_stride
        tiles = sequence(
            first_tile, first_tile + (band_ct - 1) * tile_stride, lit(tile_stride)
        )
        return category_sketches.select(
            col("category").alias(f"category_{side}"),
            col("sketch").alias(f"sketch_{side}"),
            explode(tiles).alias("tile"),
        ).repartitionById(band_ct**2, "tile")

    union_reach = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", SKETCH_BITS)
    )
    shared_reach = theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b"))
    return (
        replicate_to_tiles("a", band_ct, 1)
        .join(replicate_to_tiles("b", 1, band_ct).hint("shuffle_hash"), "tile")
        .filter(col("category_a") < col("category_b"))
        .select(
            "category_a",
            "category_b",
            union_reach.alias("either_reach"),
            shared_reach.alias("shared"),
        )
        .withColumn("shared_reach", least("shared", "either_reach"))
        .drop("shared")
    )


def _sketches_by_category(
    events: DataFrame, lookup: DataFrame, keys: list[str], *aggs: Column
) -> DataFrame:
    """Aggregate events that have a cookie by placement and ``keys``, then join their categories."""
    per_placement = events.dropna(subset="uid").groupBy("placement", *keys).agg(*aggs)
    return per_placement.join(count_lookup_entries(lookup), "placement")


def _estimate_reach(sketch: Column | str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch))
