"""Audits of how well the OS/browser rules classify traffic."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    posexplode,
    row_number,
    spark_partition_id,
)

from sightline.functions.agents import (
    OTHER,
    agent_class,
    mask_agent_digits,
    matching_classes,
)
from sightline.operators.agents import aggregate_agent_traffic, label_by_rules
from sightline.operators.counts import COUNT_COLUMNS, sums
from sightline.operators.event_table import read_events
from sightline.sources.tables import read_table

# A frequent-items sketch has a maximum count error of SKETCH_ERROR * total rows / sketch size.
SKETCH_ERROR = 3.5
MERGE_GROUPS = 512


def agent_rule_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count traffic whose class depends on rule order because it also matches a later rule."""
    agents = aggregate_agent_traffic(read_events(spark, data_dir))
    matches = posexplode(matching_classes("user_agent")).alias(
        "match_no", "shadowed_class"
    )
    return (
        agents.select("clean_ua", "event_ct", matches)
        .filter(col("match_no") > 0)
        .groupBy("clean_ua", "shadowed_class")
        .agg(*sums("event_ct"), count("*").alias("agent_ct"))
    )


def unclassified_agent_shapes(
    spark: SparkSession, data_dir: str, top_n: int = 50
) -> DataFrame:
    """Return the most frequent unmatched user agent patterns as candidates for new rules."""
    patterns = (
        aggregate_agent_traffic(read_events(spark, data_dir))
        .filter(col("clean_ua") == OTHER)
        .groupBy(mask_agent_digits("user_agent").alias("shape"))
        .agg(
            *sums("event_ct"),
            count("*").alias("agent_ct"),
            F.min("user_agent").alias("example_agent"),
        )
    )
    sort_cols = [desc("event_ct"), "shape"]
    rank_no = row_number().over(Window.orderBy(*sort_cols)).alias("rank_no")
    return patterns.orderBy(*sort_cols).limit(top_n).select(rank_no, "*")


def agent_rules_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count traffic by its built-in class and the label that the rule table would assign."""
    agents = aggregate_agent_traffic(read_events(spark, data_dir))
    labelled = label_by_rules(
        agents, read_table(spark, data_dir, "agent_rules"), "new_label"
    )
    return labelled.groupBy("clean_ua", "new_label").agg(
        *sums("event_ct", *COUNT_COLUMNS)
    )


def approx_heavy_agents(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find user agent strings that account for at least ``min_share`` of all events.

    Counts come from frequent-items sketches whose size is independent of cardinality. The error is
    under a tenth of ``min_share``, and the threshold is lowered by that to avoid false negatives.
    """
    max_error = min_share / 10
    max_items = math.ceil(SKETCH_ERROR / max_error)
    k = math.ceil(2 / min_share)
    # Merge in groups first so the final task does not get one sketch per split of a large log.
    partial_sketches = (
        read_events(spark, data_dir)
        .withColumn("part", spark_partition_id() % MERGE_GROUPS)
        .groupBy("part")
        .agg(
            expr(f"approx_top_k_accumulate(user_agent, {max_items})").alias("sketch"),
            count("*").alias("event_ct"),
        )
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items}), {k})"
    )
    # Without a grouping key, a task with no rows would have to emit an empty sketch, which fails.
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(top_k.alias("top"), *sums("event_ct"))
        .select(inline("top").alias("user_agent", "event_estimate"), "event_ct")
        .filter(col("event_estimate") >= (min_share - max_error) * col("event_ct"))
        .select(
            "user_agent", agent_class("user_agent").alias("clean_ua"), "event_estimate"
        )
    )
