"""Readers and writers for line-oriented text and headerless delimited files.

Spark's CSV source trims, unquotes and unescapes values and skips blank lines. To preserve every
character, delimited files use the text source instead.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    row_number,
    substring,
    when,
)
from pyspark.sql.types import StructType

from sightline.sources.folders import Folder

BYTE_ORDER_MARK = "\ufeff"


def read_lines(spark: SparkSession, path: str, column: str = "log_line") -> DataFrame:
    """Read a file, glob or directory tree as one row per line, with a ``source_file`` column.

    Compression is detected from the file extension.
    """
    lines_df = spark.read.text(path, recursiveFileLookup=True).withColumnRenamed(
        "value", column
    )
    return with_source_file(lines_df)


def read_partitioned_lines(
    spark: SparkSession, path: str, partition_schema: str, column: str = "log_line"
) -> DataFrame:
    """Read lines like ``read_lines``, adding columns for Hive-style ``name=value`` partitions.

    ``partition_schema`` is a DDL string such as ``"collector string, received_day date"``.
    Filters on these columns benefit from partition pruning.
    """
    schema = f"{column} string, {partition_schema}"
    if not any("=" in name for name in Folder(spark, path).names()):
        return spark.createDataFrame([], f"{schema}, source_file string")
    return with_source_file(spark.read.schema(schema).text(path))


def with_source_file(df: DataFrame) -> DataFrame:
    """Add ``source_file``, the path of each row's input file. Requires a file source."""
    return df.withColumn("source_file", col("_metadata.file_path"))


def with_block_start(df: DataFrame) -> DataFrame:
    """Add ``block_start``, the starting byte offset of the file block containing each line."""
    return df.withColumn("block_start", col("_metadata.file_block_start"))


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one column as UTF-8 lines that round-trip unchanged."""
    partition_row_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    lines_df = df.select(column, (partition_row_index == 0).alias("opens_file"))
    lines_df.select(_escape_leading_bom(column, col("opens_file"))).write.text(path)


def write_partitioned_lines(
    df: DataFrame, column: str, path: str, partition_cols: Sequence[str]
) -> None:
    """Write lines like ``write_lines``, partitioned by ``partition_cols``."""
    lines_df = df.select(column, *partition_cols)
    has_bom = col(column).startswith(BYTE_ORDER_MARK)
    lines_df.filter(~has_bom).write.partitionBy(*partition_cols).text(path)
    # The first line of each file is unknown above, so rare BOM-prefixed lines go in separate files.
    bom_df = lines_df.filter(has_bom)
    if not bom_df.isEmpty():
        is_first_line = (
            row_number().over(Window.partitionBy(*partition_cols).orderBy(column)) == 1
        )
        escaped_df = bom_df.select(
            _escape_leading_bom(column, is_first_line), *partition_cols
        )
        escaped_df.write.mode("append").partitionBy(*partition_cols).text(path)


def write_delimited(df: DataFrame, path: str, delimiter: str = "\t") -> None:
    """Write headerless delimited text, encoding nulls as empty fields.

    Values containing the delimiter or a line break are double-quoted, with embedded quotes
    escaped by doubling. All other values are written verbatim.
    """
    fields = [_encode_field(df[name].cast("string"), delimiter) for name in df.columns]
    write_lines(df.select(concat_ws(delimiter, *fields).alias("line")), "line", path)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, delimiter: str = "\t"
) -> DataFrame:
    """Read files written by ``write_delimited``. Multiline values are not supported."""
    sep = re.escape(delimiter)
    quoted_pattern = f'"(?:[^"{sep}]|"")*+{sep}(?:[^"]|"")*+"'
    record_pattern = (
        r"\A" + sep.join([f"([^{sep}]*+|{quoted_pattern})"] * len(schema)) + r"\z"
    )
    columns = [
        _decode_field(regexp_extract("line", record_pattern, group_index), delimiter)
        .cast(field.dataType)
        .alias(field.name)
        for group_index, field in enumerate(schema, start=1)
    ]
    return read_lines(spark, path, "line").select(*columns)


def _escape_leading_bom(column: str, is_first_line: Column) -> Column:
    """Double a leading byte order mark (BOM) on a file's first line, since readers strip one."""
    line = col(column)
    needs_escape = is_first_line & line.startswith(BYTE_ORDER_MARK)
    return when(needs_escape, concat(lit(BYTE_ORDER_MARK), line)).otherwise(line)


def _encode_field(value: Column, delimiter: str) -> Column:
    quote = lit('"')
    quoted = concat(quote, replace(value, quote, lit('""')), quote)
    needs_quotes = value.rlike(rf"[\r\n]|{re.escape(delimiter)}")
    return coalesce(when(needs_quotes, quoted), value, lit(""))


def _decode_field(text: Column, delimiter: str) -> Column:
    unquoted = replace(substring(text, 2, length(text) - 2), lit('""'), lit('"'))
    return when(text.contains(delimiter), unquoted).when(text != "", text)
