"""Rejected lines with their source file and byte offset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    replace,
    struct,
    url_decode,
    when,
)

from sightline.functions.times import to_utc_date
from sightline.operators.events import get_log_rejects
from sightline.operators.lookup import validate_lookup
from sightline.operators.parsing import OK, parse_key_values
from sightline.operators.quality import read_text_rejects, write_text_rejects
from sightline.operators.skew import with_running_totals, aggregate_for_skew_join
from sightline.sources.tables import read_table
from sightline.sources.text import BYTE_ORDER_MARK
from sightline.sources.workspace import materialize, new_scratch_path, temporary_scratch


def locate_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write unparseable lines as searchable text, each with its source file and byte offset.

    The tables are first exported in the layout that collectors deliver: one file per collector
    and received day, and one for the lookup.
    """
    output_dir = output_dir or new_scratch_path(spark, "located")
    log_path = f"{output_dir}/log"
    category_path = f"{output_dir}/categories"
    partition_cols = ["collector", "received_day"]
    log = read_table(spark, data_dir, "ad_log").withColumn(
        "received_day", to_utc_date("received_at")
    )
    sorted_log = log.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "log_offset"
    )
    sorted_log.select("log_line", *partition_cols).write.partitionBy(
        *partition_cols
    ).text(log_path)
    lookup = read_table(spark, data_dir, "category_lines").repartition(1)
    lookup.sortWithinPartitions("line_no").select("csv_line").write.text(category_path)

    rejects = locate_rejects(spark, log_path, category_path, f"{output_dir}/rejects")
    partition_pattern = r"/collector=(?:__HIVE_DEFAULT_PARTITION__|([^/]*))/received_day=([^/]*)/[^/]*\z"
    collector, day = (
        when(
            col("stage") == "log",
            regexp_extract("source_file", partition_pattern, group),
        )
        for group in (1, 2)
    )
    # Partition values are percent-encoded twice: once by the writer and again in the file URI.
    return rejects.select(
        "stage",
        _percent_decode(_percent_decode(collector)).alias("collector"),
        day.cast("date").alias("received_day"),
        col("byte_offset").cast("bigint").alias("byte_offset"),
        "record",
        "reason",
    )


def locate_rejects(
    spark: SparkSession, log_path: str, category_path: str, reject_path: str
) -> DataFrame:
    """Validate UTF-8 log and lookup files, write the rejects as text, and read them back."""
    log = parse_key_values(_read_lines_with_position(spark, log_path, "log_line"), {})
    lookup = _read_lines_with_position(spark, category_path, "csv_line")
    with temporary_scratch(spark):
        # Include empty lines: they are malformed if preceded by a byte order mark.
        log = _with_byte_offsets(log, "log_line", col("line_status") != OK)
        lookup = _with_byte_offsets(lookup, "csv_line", lit(True))
        source_cols = ("source_file", "byte_offset")
        log_rejects = get_log_rejects(parse_key_values(log, {}), *source_cols)
        write_text_rejects(
            reject_path, log_rejects, validate_lookup(lookup, *source_cols).rejects
        )
    return read_text_rejects(spark, reject_path, *source_cols)


def _read_lines_with_position(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Read lines split on LF only, with a ``place`` sort key that preserves in-file order."""
    position = struct("_metadata.file_block_start", monotonically_increasing_id())
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("value").alias(column),
        col("_metadata.file_path").alias("source_file"),
        "_metadata.file_size",
        position.alias("place"),
    )


def _with_byte_offsets(lines: DataFrame, column: str, predicate: Column) -> DataFrame:
    """Return matching lines with their ``byte_offset``, shuffling only the length of the rest."""
    line_bytes = (octet_length(column) + 1).alias("size")
    text = when(predicate, col(column)).alias(column)
    sized_lines = materialize(
        lines.select("source_file", "file_size", "place", line_bytes, text), "lines"
    )
    line_offsets = with_running_totals(
        sized_lines, ["source_file"], ["place"], {"end": "size"}
    ).dropna(subset=column)
    file_totals = aggregate_for_skew_join(
        sized_lines, "source_file", F.sum("size").alias("read_size")
    )
    # The reader strips a leading byte order mark. Detect it by comparing bytes read to file size.
    stripped_bom = when(col("read_size") < col("file_size"), BYTE_ORDER_MARK).otherwise(
        ""
    )
    start_offset = col("end") - col("size")
    return line_offsets.join(file_totals, "source_file").select(
        "source_file",
        when(start_offset > 0, start_offset + octet_length(stripped_bom))
        .otherwise(0)
        .alias("byte_offset"),
        when(start_offset > 0, col(column))
        .otherwise(concat(stripped_bom, column))
        .alias(column),
    )


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
