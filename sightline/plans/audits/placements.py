"""Reconciliation of the log against the placement lookup and publisher claims."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from sightline.functions.values import normalize_id, whole_number
from sightline.operators.counts import (
    COUNT_COLUMNS,
    count_rows,
    sums,
    event_count_aggs,
    aggregate_event_counts,
)
from sightline.operators.event_table import read_events, read_timed_events
from sightline.operators.events import IMPRESSION, VIEW, only
from sightline.operators.lookup import count_lookup_entries, read_lookup
from sightline.operators.skew import get_latest_records, aggregate_for_skew_join
from sightline.sources.tables import read_table

# A claim agrees with the log if the relative difference is at most 1 / CLAIM_TOLERANCE.
CLAIM_TOLERANCE = 10


def category_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify lookup entries as conflicting, repeated, blank, idle or fine.

    ``excess_ct`` is the number of views and impressions that an entry's extra rows add to the
    report.
    """
    null_row_ct = when(col("category").isNull(), col("row_ct")).otherwise(0)
    entries = (
        count_lookup_entries(read_lookup(spark, data_dir))
        .groupBy("placement")
        .agg(
            *sums("row_ct"),
            count("category").alias("category_ct"),
            F.sum(null_row_ct).alias("null_row_ct"),
        )
    )
    events = only(read_events(spark, data_dir), VIEW, IMPRESSION)
    traffic = count_rows(events, ["placement"], "event_ct")
    finding = (
        when(col("category_ct") > 1, "conflicting")
        .when(col("row_ct") > 1, "repeated")
        .when(col("category_ct") == 0, "blank")
        .when(col("event_ct") == 0, "idle")
        .otherwise("fine")
    )
    return (
        entries.join(traffic, "placement", "left")
        .fillna(0, "event_ct")
        .withColumns(
            {"excess_ct": col("event_ct") * (col("row_ct") - 1), "finding": finding}
        )
    )


def unmatched_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic that the report drops because its placement has no lookup row.

    ``likely_placement`` is a lookup ID that differs only in spaces, quotes or leading zeros.
    """
    traffic = (
        read_events(spark, data_dir)
        .groupBy("placement")
        .agg(
            count("*").alias("event_ct"),
            *event_count_aggs(),
            F.min("received_at").alias("first_received_at"),
        )
    )
    lookup_ids = read_lookup(spark, data_dir).select("placement").distinct()
    normalized_id = normalize_id(col("placement"))
    candidates = aggregate_for_skew_join(
        lookup_ids.withColumn("tidy", normalized_id),
        "tidy",
        F.min("placement").alias("likely_placement"),
    )
    unmatched = traffic.join(lookup_ids, "placement", "anti")
    return (
        unmatched.withColumn("tidy", normalized_id)
        .join(candidates, "tidy", "left")
        .drop("tidy")
    )


def publisher_claim_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest claim per placement and day against the log, and flag disputes."""
    keys = ["placement", "claim_day"]
    claims = read_table(spark, data_dir, "publisher_claims").dropna(subset=keys)
    latest_claims = get_latest_records(claims, keys, ["sent_at", "claim_id"]).select(
        *keys,
        "claim_id",
        whole_number(col("claimed_views")).alias("claimed_view_ct"),
        whole_number(col("claimed_imps")).alias("claimed_imp_ct"),
    )
    events = read_timed_events(spark, data_dir).withColumnRenamed(
        "event_day", "claim_day"
    )

    def is_within_tolerance(metric: str) -> Column:
        return F.abs(col(f"claimed_{metric}") - col(metric)) * CLAIM_TOLERANCE <= col(
            metric
        )

    verdict = (
        when(
            col("claimed_view_ct").isNull() | col("claimed_imp_ct").isNull(),
            "unreadable",
        )
        .when(is_within_tolerance("view_ct") & is_within_tolerance("imp_ct"), "agreed")
        .otherwise("disputed")
    )
    comparison = latest_claims.join(
        aggregate_event_counts(events, *keys), keys, "left"
    ).fillna(0, COUNT_COLUMNS)
    return comparison.withColumn("verdict", verdict)
