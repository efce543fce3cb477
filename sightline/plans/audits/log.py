"""Raw log profiling and audits of data loss between the log and the report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, lit, struct, when

from sightline.functions.agents import agent_class
from sightline.functions.times import to_utc_date
from sightline.functions.values import MISSING_MARKERS
from sightline.operators.counts import join_for_aggregation, sums
from sightline.operators.events import (
    IMPRESSION,
    VIEW,
    has_split_agent,
    is_complete,
    is_event,
    parse_log,
)
from sightline.operators.lookup import read_lookup
from sightline.operators.parsing import MALFORMED, OK, parse_all_keys, parse_key_values
from sightline.operators.skew import aggregate_for_skew_join
from sightline.sources.tables import read_log

OUTCOMES = (
    "malformed",
    "empty",
    "incomplete",
    "unmatched",
    "view",
    "imp",
    "other_code",
)


def log_flow_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each line exactly one outcome and count outcomes per collector and received day.

    ``extra_pair_ct`` counts the extra events reported for placements with multiple lookup rows.
    """
    outcome = (
        when(col("line_status") != OK, col("line_status"))
        .when(~is_complete(), "incomplete")
        .when(is_event(VIEW), "view")
        .when(is_event(IMPRESSION), "imp")
        .otherwise("other_code")
    )
    lines = parse_log(read_log(spark, data_dir)).select(
        "collector",
        to_utc_date("received_at").alias("received_day"),
        outcome.alias("outcome"),
        when(is_complete(), col("placement")).alias("placement"),
        lit(1).alias("line_ct"),
    )
    lookup_counts = aggregate_for_skew_join(
        read_lookup(spark, data_dir), "placement", count("*").alias("row_ct")
    )
    is_unmatched = col("placement").isNotNull() & col("row_ct").isNull()
    classified = join_for_aggregation(
        lines, lookup_counts, ["line_ct"], "left"
    ).withColumn("outcome", when(is_unmatched, "unmatched").otherwise(col("outcome")))

    def sum_for_outcomes(value: Column, *outcomes: str) -> Column:
        return F.sum(when(col("outcome").isin(*outcomes), value).otherwise(0))

    return classified.groupBy("collector", "received_day").agg(
        *sums("line_ct"),
        *(
            sum_for_outcomes(col("line_ct"), name).alias(f"{name}_ct")
            for name in OUTCOMES
        ),
        sum_for_outcomes(col("line_ct") * (col("row_ct") - 1), "view", "imp").alias(
            "extra_pair_ct"
        ),
    )


def log_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the frequency and value quality of every key in the log.

    Lines are counted per key and value first, which distributes even a key present in every line
    across tasks and gives an exact distinct value count.
    """
    value_counts = (
        parse_all_keys(read_log(spark, data_dir))
        .groupBy("key_name", "value")
        .agg(
            count("*").alias("line_ct"),
            count_if("is_repeated").alias("repeated_ct"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    marker_ct = when(col("value").isin(*MISSING_MARKERS), col("line_ct")).otherwise(0)
    return value_counts.groupBy("key_name").agg(
        *sums("line_ct", "repeated_ct"),
        count("*").alias("distinct_ct"),
        F.sum(marker_ct).alias("marker_ct"),
        F.min(struct(-col("line_ct"), "value"))["value"].alias("top_value"),
        F.max(length("value")).cast("bigint").alias("longest_chars"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def malformed_line_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of malformed lines per collector and OS/browser class.

    Some browsers have a comma in their user agent, so dropping these lines biases the report. A
    malformed line has no parsed user agent, so the class rules are applied to the raw line instead.
    """
    lines = parse_key_values(read_log(spark, data_dir), {})
    is_malformed = col("line_status") == MALFORMED
    counts = lines.groupBy(
        "collector", agent_class("log_line").alias("line_class")
    ).agg(
        count("*").alias("line_ct"),
        count_if(is_malformed).alias("malformed_ct"),
        count_if(is_malformed & has_split_agent()).alias("split_agent_ct"),
    )
    return counts.withColumn("malformed_share", col("malformed_ct") / col("line_ct"))
