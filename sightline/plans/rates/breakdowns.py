"""Variants of the view rate report with broader coverage or different grouping dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    grouping,
    least,
    lit,
    timestamp_millis,
    try_divide,
    when,
)

from sightline.functions.agents import extract_class_browser, extract_class_os
from sightline.functions.times import DAY_MS, to_utc_date, period_index
from sightline.operators.counts import (
    COUNT_COLUMNS,
    event_count_increments,
    count_rows,
    join_for_aggregation,
    sums,
    listing_weighted_sums,
    aggregate_event_counts,
    count_events_by_category,
    to_count_rows,
    filter_nonzero_counts,
    with_view_rate,
)
from sightline.operators.edits import validate_edits, with_state_as_of
from sightline.operators.event_table import read_events, read_timed_events
from sightline.operators.graph import transitive_closure
from sightline.operators.lookup import count_lookup_entries, read_lookup
from sightline.operators.skew import aggregate_for_skew_join
from sightline.sources.tables import read_table
from sightline.sources.workspace import materialize


def coded_event_view_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report including legacy tags, mapping their numeric codes via ``event_codes``."""
    events = read_events(spark, data_dir).withColumn("event_ct", lit(1))
    event_rows = events.select("placement", "clean_ua", "event_code", "event_ct")
    counts_by_code = (
        join_for_aggregation(
            event_rows, count_lookup_entries(read_lookup(spark, data_dir)), ["event_ct"]
        )
        .groupBy("clean_ua", "category", "event_code")
        .agg(*listing_weighted_sums("event_ct"))
    )
    event_ct = col("event_ct")
    is_coded = col("event_name").isNotNull()
    decoded = (
        counts_by_code.join(
            read_table(spark, data_dir, "event_codes"), "event_code", "left"
        )
        .withColumn("event_code", coalesce("event_name", "event_code"))
        .select(
            "clean_ua",
            "category",
            *event_count_increments(worth=event_ct),
            *event_count_increments("coded_", event_ct * is_coded.cast("int")),
        )
    )
    counts = decoded.groupBy("clean_ua", "category").agg(*sums(*decoded.columns[2:]))
    return with_view_rate(filter_nonzero_counts(counts))


def view_rate_all_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report including unlisted placements and groups without views or impressions."""
    event_rows = to_count_rows(read_events(spark, data_dir), "clean_ua")
    joined = join_for_aggregation(
        event_rows, count_lookup_entries(read_lookup(spark, data_dir)), how="left"
    )
    is_listed = col("row_ct").isNotNull().alias("is_listed")
    counts = joined.groupBy("clean_ua", is_listed, "category").agg(
        *listing_weighted_sums(*COUNT_COLUMNS)
    )
    return with_view_rate(counts)


def view_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view rate by OS, browser and category, with all subtotals.

    ``total_code`` is a bitmask of the rolled-up dimensions: 4 for OS, 2 for browser and 1 for
    category. A placement can have several categories, so totals across categories are computed
    from the placements to avoid double-counting events within a row.
    """
    placement_categories = (
        read_lookup(spark, data_dir)
        .groupingSets(
            [["placement", "category"], ["placement"]], "placement", "category"
        )
        .agg(grouping("category").alias("all_categories"))
    )
    base_counts = (
        join_for_aggregation(
            to_count_rows(read_events(spark, data_dir), "clean_ua"),
            placement_categories,
        )
        .groupBy("clean_ua", "category", "all_categories")
        .agg(*sums(*COUNT_COLUMNS))
        .withColumns(
            {
                "os": extract_class_os("clean_ua"),
                "browser": extract_class_browser("clean_ua"),
            }
        )
    )
    category_cols = ["category", "all_categories"]
    grouping_sets = [
        [*agent_cols, *category_cols]
        for agent_cols in (["os", "browser"], ["os"], ["browser"], [])
    ]
    total_code = grouping("os") * 4 + grouping("browser") * 2 + col("all_categories")
    cube = base_counts.groupingSets(grouping_sets, "os", "browser", *category_cols).agg(
        total_code.cast("int").alias("total_code"), *sums(*COUNT_COLUMNS)
    )
    return with_view_rate(
        cube.select("total_code", "os", "browser", "category", *COUNT_COLUMNS)
    )


def view_rate_as_of_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report using each placement's category as of the event time.

    Events are pre-aggregated by day. Days on which the placement was edited use finer buckets:
    one before the first edit, one after the last, and one per event timestamp in between.
    """
    edits = validate_edits(read_table(spark, data_dir, "category_changes")).accepted
    edit_days = edits.groupBy(
        "placement", to_utc_date("changed_at").alias("event_day")
    ).agg(
        F.min("changed_at").alias("first_edit"), F.max("changed_at").alias("last_edit")
    )
    event_ts = timestamp_millis("event_ms")
    day_start = timestamp_millis(period_index(col("event_ms"), DAY_MS) * DAY_MS)
    as_of_ts = when(
        event_ts >= col("first_edit"), least(event_ts, "last_edit")
    ).otherwise(day_start)
    events = read_timed_events(spark, data_dir).join(
        materialize(edit_days, "edit-days"), ["placement", "event_day"], "left"
    )
    bucket_counts = aggregate_event_counts(
        events, "placement", "clean_ua", as_of_ts.alias("moment")
    )
    # Only events that precede their placement's first edit take their category from the lookup.
    lookup_key = when(col("edited").isNull(), col("placement")).alias("placement")
    as_of_counts = with_state_as_of(bucket_counts, edits, col("moment")).select(
        lookup_key, "clean_ua", "edited", *COUNT_COLUMNS
    )
    totals = (
        join_for_aggregation(
            as_of_counts, count_lookup_entries(read_lookup(spark, data_dir)), how="left"
        )
        .filter(col("edited.is_listed") | col("row_ct").isNotNull())
        .groupBy("clean_ua", coalesce("edited.category", "category").alias("category"))
        .agg(*listing_weighted_sums(*COUNT_COLUMNS))
    )
    return with_view_rate(filter_nonzero_counts(totals))


def agent_adjusted_category_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's actual views with those expected from its browser mix.

    A ``view_index`` above 1 means that the category has more views than its browser mix predicts.
    """
    events = read_events(spark, data_dir)
    counts = count_events_by_category(events, read_lookup(spark, data_dir), "clean_ua")
    counts = materialize(counts, "cells")
    class_rate = try_divide(F.sum("view_ct"), F.sum("imp_ct")).alias("class_rate")
    return (
        counts.join(aggregate_for_skew_join(counts, "clean_ua", class_rate), "clean_ua")
        .groupBy("category")
        .agg(
            *sums(*COUNT_COLUMNS),
            F.sum(col("imp_ct") * col("class_rate")).alias("expected_views"),
        )
        .filter(col("imp_ct") > 0)
        .withColumn("view_index", try_divide("view_ct", "expected_views"))
    )


def category_tree_view_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up views and impressions through a category hierarchy of any depth.

    A category includes itself and all its descendants. Multiple parents and cycles are allowed,
    and an event counts once per category regardless of the number of paths to it.
    """
    edges = read_table(spark, data_dir, "category_tree").dropna()
    lookup = count_lookup_entries(read_lookup(spark, data_dir)).dropna()
    categories = lookup.select("category").union(edges.select("parent_category"))
    closure = (
        transitive_closure(edges)
        .union(categories.select("category", "category"))
        .toDF("category", "ancestor")
        .distinct()
    )
    placement_ancestors = (
        lookup.join(closure, "category").select("placement", "ancestor").distinct()
    )
    totals = (
        aggregate_event_counts(read_events(spark, data_dir), "placement")
        .join(placement_ancestors, "placement")
        .groupBy("ancestor")
        .agg(*sums(*COUNT_COLUMNS))
    )
    rollup = count_rows(closure, ["ancestor"], "covered_ct").join(totals, "ancestor")
    return with_view_rate(rollup.withColumnRenamed("ancestor", "category"))
