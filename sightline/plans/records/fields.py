"""Parsing, filtering, labelling and reshaping log records. None of these shuffles the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sightline.functions.agents import agent_class
from sightline.functions.rates import format_unbounded_percent
from sightline.functions.values import MISSING_MARKERS, parse_decimal
from sightline.operators.event_table import read_events
from sightline.operators.events import VIEW
from sightline.operators.parsing import OK, parse_key_values
from sightline.operators.quality import drop_incomplete
from sightline.sources.tables import read_log, read_table

RECORD_KEYS = {"p": "p", "user_agent": "userAgent", "event_code": "eventCode"}


def parse_kv_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's parse status and raw placement, creative, user agent and event code."""
    parsed = parse_key_values(read_log(spark, data_dir), {**RECORD_KEYS, "c": "c"})
    return parsed.select(
        "log_offset", "line_status", "p", "c", "user_agent", "event_code"
    )


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop records whose placement, user agent or event code is null, empty or a dash."""
    parsed = parse_key_values(read_log(spark, data_dir), RECORD_KEYS)
    complete = drop_incomplete(parsed, list(RECORD_KEYS), MISSING_MARKERS)
    return complete.select("log_offset", *RECORD_KEYS)


def classify_user_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OS/browser class of each well-formed line, or null if it has no user agent."""
    parsed = parse_key_values(read_log(spark, data_dir), {"user_agent": "userAgent"})
    well_formed = parsed.filter(col("line_status") == OK)
    return well_formed.select("log_offset", agent_class("user_agent").alias("clean_ua"))


def filter_event(spark: SparkSession, data_dir: str, code: str = VIEW) -> DataFrame:
    """Filter events by exact event code. ``View`` and ``106`` do not count as views."""
    events = read_events(spark, data_dir, code=code)
    return events.select("log_offset", "placement", "user_agent", "event_code")


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the event columns used by the report, plus the agent class."""
    events = read_events(spark, data_dir)
    return events.select(
        "log_offset", "placement", "user_agent", "event_code", "clean_ua"
    )


def rate_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view rate of each publisher claim, or null if its counts cannot be parsed."""
    views, impressions = (
        parse_decimal(col(name)) for name in ("claimed_views", "claimed_imps")
    )
    claims = read_table(spark, data_dir, "publisher_claims")
    return claims.select(
        "claim_id", format_unbounded_percent(views, impressions).alias("view_rate")
    )
