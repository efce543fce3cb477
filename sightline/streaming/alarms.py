"""Streaming alerts for malformed log lines and low view rates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    unix_millis,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from sightline.functions.times import millis_to_utc_hour
from sightline.operators.counts import sums
from sightline.operators.events import (
    IMPRESSION,
    VIEW,
    is_event,
    parse_log_events,
    only,
)
from sightline.operators.parsing import MALFORMED, parse_key_values
from sightline.operators.skew import get_latest_records, with_running_totals
from sightline.sources.stores import SnapshotTable
from sightline.sources.workspace import cached, materialize, temporary_scratch
from sightline.streaming.job import StreamJob


class RejectMonitor(StreamJob):
    """Tracks each collector's malformed line rate over six-hour windows that slide hourly.

    Each batch merges its counts into the ``windows`` table, so alarms fire without waiting for a
    window to close and late data is counted regardless of age.
    """

    SCHEMA = (
        "collector string, window_start timestamp, line_ct bigint, malformed_ct bigint, "
        "is_alarm boolean"
    )
    # An alarm requires at least 3 malformed lines and a malformed rate above 10%.
    MIN_MALFORMED = 3
    TOLERATED_ONE_IN = 10

    def writer(self, log_df: DataFrame) -> DataStreamWriter:
        is_malformed = (col("line_status") == MALFORMED).alias("is_malformed")
        lines_df = parse_key_values(log_df, {}).select(
            "collector", "received_at", is_malformed
        )
        return lines_df.writeStream.foreachBatch(
            partial(self._add_batch, self._table())
        )

    def result(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.output_dir}/windows", self.SCHEMA)

    def _add_batch(
        self, table: SnapshotTable, batch_df: DataFrame, batch_id: int
    ) -> None:
        if batch_id <= table.note.get("batch_id", -1):
            return
        hour = millis_to_utc_hour(unix_millis("received_at")).alias("hour")
        batch_counts_df = (
            batch_df.groupBy("collector", hour)
            .agg(
                count("*").alias("line_ct"),
                count_if("is_malformed").alias("malformed_ct"),
            )
            .withColumn("window_start", window("hour", "6 hours", "1 hour")["start"])
        )
        windows_df = (
            batch_counts_df.unionByName(table.read(), allowMissingColumns=True)
            .groupBy("collector", "window_start")
            .agg(*sums("line_ct", "malformed_ct"))
        )
        is_alarm = (col("malformed_ct") >= self.MIN_MALFORMED) & (
            col("malformed_ct") * self.TOLERATED_ONE_IN > col("line_ct")
        )
        table.commit(windows_df.withColumn("is_alarm", is_alarm), batch_id=batch_id)


class LowViewAlerts(StreamJob):
    """Appends to ``alerts`` the first event at which a placement's view rate is below threshold.

    Finding that event requires running counts in arrival order. A stateful function would send
    all of a hot placement's events to one task, so each batch uses a distributed running sum.
    Each batch appends updated counts for its own placements to ``totals``. A full snapshot is
    written every ``FULL_EVERY`` batches, after which older partitions are no longer read.
    """

    SCHEMA = "placement string, log_offset bigint, received_at timestamp, view_ct bigint, imp_ct bigint"
    TOTALS_SCHEMA = "placement string, views bigint, imps bigint, is_alerted boolean"
    # An alert requires at least 20 impressions and a view rate below 25%.
    MIN_IMPRESSIONS = 20
    REQUIRED_ONE_IN = 4
    FULL_EVERY = 32

    def writer(self, log_df: DataFrame) -> DataStreamWriter:
        events_df = only(parse_log_events(log_df), VIEW, IMPRESSION).select(
            "placement",
            "received_at",
            "log_offset",
            is_event(VIEW).cast("bigint").alias("views"),
            is_event(IMPRESSION).cast("bigint").alias("imps"),
        )
        return events_df.writeStream.foreachBatch(self._add_batch)

    def result(self) -> DataFrame:
        return self.read_output("alerts", self.SCHEMA)

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        snapshot_batch_id = max(batch_id - 1, 0) // self.FULL_EVERY * self.FULL_EVERY
        stored_df = self.read_batches(
            "totals", self.TOTALS_SCHEMA, range(snapshot_batch_id, batch_id)
        )
        with temporary_scratch(self.spark), cached(batch_df):
            if batch_id % self.FULL_EVERY:
                stored_df = stored_df.join(
                    batch_df.select("placement").distinct(), "placement", "semi"
                )
            previous_df = materialize(
                get_latest_records(stored_df, ["placement"], ["views", "imps"]),
                "earlier",
            )
            # Previous totals have a null received_at, so they sort before their placement's events.
            combined_df = batch_df.unionByName(previous_df, allowMissingColumns=True)
            previous_views = when(col("received_at").isNull(), col("views")).otherwise(
                0
            )
            totals_df = combined_df.groupBy("placement").agg(
                *sums("views", "imps"),
                coalesce(F.max("is_alerted"), lit(False)).alias("is_alerted"),
                # Assume the worst case: all of the batch's impressions arrived before its views.
                self._is_too_low(F.sum(previous_views), F.sum("imps")).alias(
                    "is_at_risk"
                ),
            )
            totals_df = materialize(totals_df, "totals")
            candidates_df = totals_df.filter(col("is_at_risk") & ~col("is_alerted"))
            alerts_df = self._first_alerts(
                combined_df.join(candidates_df, "placement", "semi")
            )
            stored_alerts_df = self.append_batch("alerts", alerts_df, batch_id)
            is_alerted = (col("is_alerted") | col("log_offset").isNotNull()).alias(
                "is_alerted"
            )
            flagged_df = totals_df.join(stored_alerts_df, "placement", "left").select(
                "placement", "views", "imps", is_alerted
            )
            self.append_batch("totals", flagged_df, batch_id)

    def _first_alerts(self, df: DataFrame) -> DataFrame:
        order_cols = ["received_at", "log_offset"]
        count_cols = {"view_ct": "views", "imp_ct": "imps"}
        return (
            with_running_totals(
                df.drop("is_alerted"), ["placement"], order_cols, count_cols
            )
            .filter(self._is_too_low(col("view_ct"), col("imp_ct")))
            .groupBy("placement")
            .agg(F.min(struct(*order_cols, *count_cols)).alias("first"))
            .select("placement", "first.*")
        )

    def _is_too_low(self, view_ct: Column, imp_ct: Column) -> Column:
        return (imp_ct >= self.MIN_IMPRESSIONS) & (
            view_ct * self.REQUIRED_ONE_IN < imp_ct
        )


def stream_reject_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the log and return malformed counts and alarms per collector and sliding window."""
    return RejectMonitor(spark, output_dir).replay(data_dir)


def stream_low_view_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the log and return the earliest alert for each placement with a low view rate."""
    return LowViewAlerts(spark, output_dir).replay(data_dir)
