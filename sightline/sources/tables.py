"""Schemas and readers for the input tables, each a file or folder named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "ad_log": "log_offset bigint, collector string, received_at timestamp, log_line string",
    "category_lines": "line_no bigint, csv_line string",
    "category_changes": (
        "change_id bigint, changed_at timestamp, placement string, change_kind string, "
        "category string"
    ),
    "category_tree": "category string, parent_category string",
    "creatives": "creative string, campaign string, ad_format string, width_px int, height_px int",
    "publisher_claims": (
        "claim_id bigint, sent_at timestamp, claim_day date, placement string, "
        "claimed_views string, claimed_imps string"
    ),
    "viewer_audits": "audit_id bigint, audited_at timestamp, uid string, is_invalid boolean",
    "agent_rules": "rule_no bigint, os_text string, browser_text string, agent_label string",
    "event_codes": "event_code string, event_name string",
}
# Output table of log ingestion.
EVENT_TABLE = "ad_events"
EVENT_SCHEMA = (
    "log_offset bigint, collector string, received_at timestamp, event_time timestamp, "
    "event_day date, placement string, event_code string, clean_ua string, creative string, "
    "iid string, uid string, cost bigint, view_ms bigint, user_agent string, acct string, "
    "geo string, slot string, ref string, received_day date"
)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw log for parsing.

    Parsing is far more expensive than reading, so a log with too few input splits to use the
    available cores is repartitioned first. Larger logs are parsed without a shuffle.
    """
    log_df = read_table(spark, data_dir, "ad_log")
    num_cores = spark.sparkContext.defaultParallelism
    if log_df.rdd.getNumPartitions() * 2 <= num_cores:
        return log_df.repartition(num_cores, "log_offset")
    return log_df
