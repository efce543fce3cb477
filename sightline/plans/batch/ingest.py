"""Jobs that ingest the raw log into typed tables and recover rejected lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, exists, isnull

from sightline.operators.event_table import EventTable
from sightline.operators.events import (
    FIELDS,
    REQUIRED_FIELDS,
    filter_events,
    get_log_rejects,
)
from sightline.operators.lookup import read_lookup
from sightline.operators.parsing import parse_key_values, repair_key_values
from sightline.operators.quality import write_rejects
from sightline.plans.batch.report import build_report
from sightline.sources.tables import read_log
from sightline.sources.workspace import cached, read_with_schema_of, new_scratch_path

# Columns stored in the event table for other jobs but omitted from the ingest job's result.
CONTEXT_COLUMNS = ("user_agent", "acct", "geo", "slot", "ref")


def ingest_log_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the log into a typed event table that downstream jobs can read without parsing.

    The log must contain whole received days, as their stored events and rejects are overwritten.
    """
    table = EventTable(spark, output_dir or new_scratch_path(spark, "ingest"))
    table.load(read_log(spark, data_dir))
    return table.events().drop("received_day", *CONTEXT_COLUMNS)


def report_received_days(
    events: DataFrame,
    lookup: DataFrame,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Build the view rate report, scanning only three event table columns for the given days."""
    events_in_range = events.filter(
        col("received_day").between(str(first_day), str(last_day))
    )
    return build_report(events_in_range, lookup)


def event_table_view_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the event table and build the report over all of its days.

    Only new or changed days are parsed, so the report covers the full history without reparsing
    unchanged days. It always uses the current lookup.
    """
    table = EventTable(spark, output_dir or new_scratch_path(spark, "ingest"))
    log = read_log(spark, data_dir)
    table.load(log, table.stale_days(log))
    return report_received_days(table.events(), read_lookup(spark, data_dir))


def recover_events(rejects: DataFrame, event_path: str, reject_path: str) -> DataFrame:
    """Reparse rejected log lines leniently, then write and return the recovered events.

    Unrecoverable rejects are written to ``reject_path`` unchanged.
    """
    field_keys = {name: FIELDS[name].key for name in REQUIRED_FIELDS}
    with cached(repair_key_values(rejects, field_keys, "record")) as repaired:
        events = filter_events(repaired).drop("stage", "record", "reason")
        events.write.parquet(event_path)
        is_incomplete = exists(array(*REQUIRED_FIELDS), isnull)
        write_rejects(
            reject_path, repaired.filter(is_incomplete).select(*rejects.columns)
        )
    return read_with_schema_of(events, event_path)


def replay_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed lines, then recover those split on a comma inside the user agent."""
    output_dir = output_dir or new_scratch_path(spark, "recovery")
    rejects = get_log_rejects(
        parse_key_values(read_log(spark, data_dir), {}), "log_offset"
    )
    write_rejects(f"{output_dir}/rejects", rejects)
    quarantined = read_with_schema_of(rejects, f"{output_dir}/rejects")
    events = recover_events(
        quarantined, f"{output_dir}/recovered", f"{output_dir}/unrecovered"
    )
    return events.withColumnRenamed("placement", "p")
