"""Jobs that move records between tables and files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from sightline.functions.times import to_utc_date
from sightline.operators.event_table import read_events
from sightline.operators.events import (
    IMPRESSION,
    VIEW,
    parse_log_events,
    get_log_rejects,
    only,
)
from sightline.operators.lookup import LOOKUP_COLUMNS, read_lookup_file, validate_lookup
from sightline.operators.parsing import parse_key_values
from sightline.operators.quality import write_rejects
from sightline.plans.records.joins import join_counts
from sightline.sources.tables import read_log, read_table
from sightline.sources.text import (
    read_partitioned_lines,
    read_delimited,
    write_delimited,
    write_partitioned_lines,
    write_lines,
)
from sightline.sources.workspace import read_with_schema_of, new_scratch_path


def scan_text_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the log as text partitioned by collector and received day, and return a summary."""
    archive_path = output_dir or new_scratch_path(spark, "archive")
    partition_cols = ["collector", "received_day"]
    log = read_table(spark, data_dir, "ad_log").withColumn(
        "received_day", to_utc_date("received_at")
    )
    # Rebalance to compact small partitions into few files and split large ones across tasks.
    write_partitioned_lines(
        log.hint("rebalance", *partition_cols), "log_line", archive_path, partition_cols
    )
    return summarize_archive(spark, archive_path)


def summarize_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Count lines and bytes per ``collector=.../received_day=...`` partition of a text archive."""
    lines = read_partitioned_lines(
        spark, archive_path, "collector string, received_day date"
    )
    line_bytes = octet_length("log_line").cast("bigint")
    # A collector is never null, but Spark reads an empty partition value back as null.
    collector = coalesce("collector", lit("")).alias("collector")
    return lines.groupBy(collector, "received_day").agg(
        count("*").alias("line_ct"),
        count_if(line_bytes == 0).alias("blank_ct"),
        F.sum(line_bytes).alias("byte_ct"),
        F.max(line_bytes).alias("longest_bytes"),
    )


def scan_delimited(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the lookup from a comma-separated file, rejecting lines with the wrong field count."""
    output_dir = output_dir or new_scratch_path(spark, "lookup")
    lookup_path = f"{output_dir}/categories"
    write_lines(read_table(spark, data_dir, "category_lines"), "csv_line", lookup_path)
    lookup = read_lookup_file(spark, lookup_path)
    write_rejects(f"{output_dir}/rejects", lookup.rejects)
    return lookup.accepted.select(*LOOKUP_COLUMNS)


def sink_delimited(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the counts per placement as tab-separated text, and read them back."""
    output_dir = output_dir or new_scratch_path(spark, "export")
    counts = join_counts(spark, data_dir)
    write_delimited(counts, output_dir)
    return read_delimited(spark, output_dir, counts.schema)


def quarantine_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write unparseable log and lookup lines with their reject reason, partitioned by stage."""
    output_dir = output_dir or new_scratch_path(spark, "rejects")
    lines = parse_key_values(read_log(spark, data_dir), {})
    log_rejects = get_log_rejects(lines, col("log_offset").alias("line_id"))
    category_lines = read_table(spark, data_dir, "category_lines")
    lookup_rejects = validate_lookup(
        category_lines, col("line_no").alias("line_id")
    ).rejects
    write_rejects(output_dir, log_rejects, lookup_rejects)
    return read_with_schema_of(log_rejects, output_dir)


def split_by_event(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write views and impressions to separate partitions in a single pass over the log."""
    output_dir = output_dir or new_scratch_path(spark, "branches")
    events = only(read_events(spark, data_dir), VIEW, IMPRESSION).select(
        "log_offset",
        col("event_code").alias("branch"),
        col("placement").alias("p"),
        "user_agent",
    )
    events.write.partitionBy("branch").parquet(output_dir)
    return read_with_schema_of(events, output_dir)


def sample_whole_impressions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.1,
) -> DataFrame:
    """Sample ``ad_log`` by impression ID, then write and return all events for the sampled IDs.

    Sampling depends only on a hash of the ``iid``, so it is deterministic and rates in the
    sample are unbiased.
    """
    output_dir = output_dir or new_scratch_path(spark, "sample")
    log = read_log(spark, data_dir)
    normalized_hash = shiftrightunsigned(xxhash64("iid"), 11) / 2.0**53
    sampled_events = parse_log_events(log, "iid").filter(
        col("iid").isNotNull() & (normalized_hash < fraction)
    )
    sampled_events.select(*log.columns).write.parquet(f"{output_dir}/ad_log.parquet")
    written_events = parse_log_events(read_table(spark, output_dir, "ad_log"), "iid")
    return written_events.select("log_offset", "iid", "event_code", "clean_ua")
