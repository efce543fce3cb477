"""Read events from the raw log or, when configured, from a table of pre-parsed events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    lit,
    timestamp_millis,
    unix_millis,
    when,
    xxhash64,
)

from sightline.functions.agents import agent_class
from sightline.functions.times import to_utc_date, millis_to_utc_date, is_on_days
from sightline.operators.events import (
    FIELDS,
    IMPRESSION,
    ORIGIN_COLUMNS,
    REQUIRED_FIELDS,
    is_complete,
    prefilter_by_event_code,
    parse_log_events,
    get_log_rejects,
    only,
    parse_log,
)
from sightline.operators.parsing import MALFORMED
from sightline.sources.stores import DayPartitionedTable
from sightline.sources.tables import EVENT_SCHEMA, EVENT_TABLE, read_log, table_path

# Spark config key for the directory that the log has been ingested into.
EVENT_TABLE_CONFIG_KEY = "spark.sightline.eventTableDir"


class EventTable:
    """The parsed log, partitioned by received day, with each line marked event, reject or skipped.

    A hash is stored for every line, so missing or stale days can be identified exactly.
    Partitioning uses the received day because device clocks can be off by years.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{EVENT_SCHEMA}, log_line string, line_hash bigint"
        statuses = ("event", "reject", "skipped")
        self._lines = DayPartitionedTable(
            spark, table_path(folder, EVENT_TABLE), schema, statuses
        )

    def events(self) -> DataFrame:
        """Return all stored events."""
        return self._lines.read("event").drop("status", "log_line", "line_hash")

    def rejects(self) -> DataFrame:
        """Return the quarantined lines with their rejection reasons."""
        malformed = self._lines.read("reject").withColumn("line_status", lit(MALFORMED))
        return get_log_rejects(malformed, *ORIGIN_COLUMNS, "received_day")

    def load(self, log: DataFrame, days: Sequence[date] | None = None) -> None:
        """Overwrite partitions for ``days`` (default: all in ``log``), parsing each line once."""
        if days is None:
            days = [
                day
                for (day,) in log.select(to_utc_date("received_at"))
                .distinct()
                .collect()
            ]
        is_malformed = col("line_status") == MALFORMED
        fields = [
            name for name in FIELDS if name not in (*REQUIRED_FIELDS, "event_day")
        ]
        derived_cols = {
            "status": when(is_complete(), "event")
            .when(is_malformed, "reject")
            .otherwise("skipped"),
            "received_day": to_utc_date("received_at"),
            "clean_ua": agent_class("user_agent"),
            "event_time": timestamp_millis("event_ms"),
            "event_day": millis_to_utc_date(col("event_ms")),
            "log_line": when(is_malformed, col("log_line")),
            "line_hash": _line_hash(),
        }
        parsed = parse_log(log.filter(is_on_days("received_at", days)), *fields)
        self._lines.replace(parsed.withColumns(derived_cols), days)

    def stale_days(self, log: DataFrame) -> list[date]:
        """Return the received days in ``log`` whose partitions are missing or out of date."""
        stored_checksums = compute_daily_checksums(self._lines.read(), col("line_hash"))
        return [
            day
            for day, checksum in compute_daily_checksums(log, _line_hash()).items()
            if stored_checksums.get(day) != checksum
        ]


def compute_daily_checksums(
    lines: DataFrame, line_hash: Column
) -> dict[date, list[int]]:
    """Return the line count and XOR checksum for each received day."""
    checksums = lines.groupBy(to_utc_date("received_at")).agg(
        count("*"), bit_xor(line_hash)
    )
    return {day: checksum for day, *checksum in sorted(checksums.collect())}


def read_events(
    spark: SparkSession, data_dir: str, *fields: str, code: str | None = None
) -> DataFrame:
    """Read events, optionally filtered by event ``code``.

    The result has the origin columns, required fields, ``clean_ua`` and ``fields``. Events are
    parsed from the raw log by default. If ``EVENT_TABLE_CONFIG_KEY`` is set on the session, they
    are read from that table instead, and only missing or stale days are parsed.
    """
    columns = list(
        dict.fromkeys([*ORIGIN_COLUMNS, *REQUIRED_FIELDS, "clean_ua", *fields])
    )

    def parse(lines: DataFrame) -> DataFrame:
        lines = lines if code is None else prefilter_by_event_code(lines, code)
        return parse_log_events(
            lines, *(name for name in fields if name in FIELDS)
        ).select(*columns)

    log = read_log(spark, data_dir)
    if table_dir := spark.conf.get(EVENT_TABLE_CONFIG_KEY, None):
        table = EventTable(spark, table_dir)
        stale_days = table.stale_days(log)
        stored = table.events().filter(~col("received_day").isin(stale_days))
        stored = stored.withColumn("event_ms", unix_millis("event_time")).select(
            *columns
        )
        events = stored.union(parse(log.filter(is_on_days("received_at", stale_days))))
    else:
        events = parse(log)
    return events if code is None else only(events, code)


def read_timed_events(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read events with a non-null timestamp, including ``event_ms`` and ``event_day``."""
    events = read_events(spark, data_dir, "event_ms", *fields).dropna(subset="event_ms")
    return events.withColumn("event_day", millis_to_utc_date(col("event_ms")))


def read_impressions(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read impression events."""
    return read_events(spark, data_dir, *fields, code=IMPRESSION)


def _line_hash() -> Column:
    return xxhash64(*ORIGIN_COLUMNS, "log_line")
