"""The view rate report: views, impressions and their ratio per agent class and category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sightline.operators.counts import (
    count_events_by_category,
    filter_nonzero_counts,
    with_view_rate,
)
from sightline.operators.events import counted_log
from sightline.operators.lookup import read_lookup_file, validate_lookup
from sightline.operators.quality import write_rejects, write_text_rejects
from sightline.sources.folders import check_paths_unused
from sightline.sources.tables import read_log, read_table
from sightline.sources.text import (
    read_lines,
    read_delimited,
    with_block_start,
    write_delimited,
    write_lines,
)
from sightline.sources.workspace import materialize, new_scratch_path, temporary_scratch

# Output column names for the report's two grouping keys.
REPORT_COLUMN_NAMES = {"clean_ua": "clean_ua_view", "category": "category_view"}


def finalize_report(counts: DataFrame) -> DataFrame:
    """Convert counts per ``clean_ua`` and ``category`` into report rows.

    Only groups with both a view and an impression are included. Views are not matched to
    individual impressions here, so a rate can exceed 100%.
    """
    return with_view_rate(filter_nonzero_counts(counts)).withColumnsRenamed(
        REPORT_COLUMN_NAMES
    )


def build_report(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Build the report from events and a ``placement`` to ``category`` lookup."""
    return finalize_report(count_events_by_category(events, lookup, "clean_ua"))


def run_report(
    spark: SparkSession,
    log_path: str,
    category_path: str,
    report_path: str,
    reject_path: str,
    *,
    missing_markers: Sequence[str] = (),
    single_file: bool = False,
    text_rejects: bool = False,
) -> DataFrame:
    """Write a tab-separated report from log and lookup text files, and return the written rows.

    Malformed lines do not fail the job. They are written to ``reject_path`` with their source file
    and block, as Parquet or, with ``text_rejects``, as text. Both outputs must be new directories;
    an existing report is never overwritten. Events whose placement, user agent or code is in
    ``missing_markers`` are excluded. ``single_file`` writes the report as one sorted file.
    """
    check_paths_unused(spark, report_path, reject_path)
    lookup = read_lookup_file(spark, category_path)
    lines = with_block_start(read_lines(spark, log_path))
    lineage_cols = ["source_file", "block_start"]
    reject_writer = write_text_rejects if text_rejects else write_rejects
    with counted_log(
        lines, origin=lineage_cols, missing_markers=missing_markers
    ) as log:
        reject_writer(reject_path, log.rejects, lookup.rejects)
        report = build_report(log.accepted, lookup.accepted)
        if single_file:
            report = report.repartition(1).sortWithinPartitions(
                *REPORT_COLUMN_NAMES.values()
            )
        write_delimited(report, report_path)
    return read_delimited(spark, report_path, report.schema)


def view_rate_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the log and lookup tables as text files and run the report job on them end to end."""
    output_dir = output_dir or new_scratch_path(spark, "report")
    with temporary_scratch(spark):
        log_path = new_scratch_path(spark, "log")
        category_path = new_scratch_path(spark, "categories")
        write_lines(read_table(spark, data_dir, "ad_log"), "log_line", log_path)
        write_lines(
            read_table(spark, data_dir, "category_lines"), "csv_line", category_path
        )
        return run_report(
            spark,
            log_path,
            category_path,
            f"{output_dir}/report",
            f"{output_dir}/rejects",
        )


def creative_view_rate_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the report broken down by creative, including each creative's campaign if known."""
    output_dir = output_dir or new_scratch_path(spark, "creative-report")
    lines = read_log(spark, data_dir).withColumnRenamed("log_offset", "line_id")
    category_lines = read_table(spark, data_dir, "category_lines")
    lookup = validate_lookup(category_lines, col("line_no").alias("line_id"))
    check_paths_unused(spark, f"{output_dir}/report", f"{output_dir}/rejects")
    with counted_log(lines, "creative", origin=["line_id"]) as log:
        write_rejects(f"{output_dir}/rejects", log.rejects, lookup.rejects)
        events = log.accepted.filter(col("creative").isNotNull())
        counts = count_events_by_category(
            events, lookup.accepted, "creative", "clean_ua"
        )
        enriched_counts = (
            filter_nonzero_counts(counts)
            .join(read_table(spark, data_dir, "creatives"), "creative", "left")
            .select("creative", "clean_ua", "category", "campaign", "view_ct", "imp_ct")
        )
        report = materialize(with_view_rate(enriched_counts), "creative-rows")
    write_delimited(report, f"{output_dir}/report")
    return report
