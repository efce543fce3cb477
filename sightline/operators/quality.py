"""Data quality helpers that quarantine invalid records without failing the job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_extract,
    split,
    when,
)


class ValidationResult(NamedTuple):
    """The accepted and rejected rows of a validation step."""

    accepted: DataFrame
    rejects: DataFrame


def split_valid_and_rejected(
    df: DataFrame,
    stage: str,
    reject_rules: Mapping[str, Column],
    record: Column,
    origin: Sequence[Column | str] = (),
) -> ValidationResult:
    """Split ``df`` into valid and rejected rows.

    ``reject_rules`` maps each rejection reason to its condition; the first match is reported.
    Rejected rows contain ``stage``, the ``origin`` columns, ``record`` and ``reason``.
    """
    reason = coalesce(
        *(when(condition, label) for label, condition in reject_rules.items())
    )
    rejects = df.filter(reason.isNotNull()).select(
        lit(stage).alias("stage"),
        *origin,
        record.alias("record"),
        reason.alias("reason"),
    )
    return ValidationResult(df.filter(reason.isNull()), rejects)


def write_rejects(path: str, *rejects: DataFrame) -> None:
    """Write rejected rows from multiple stages as Parquet, partitioned by ``stage``."""
    _union_rejects(rejects).write.partitionBy("stage").parquet(path)


def write_text_rejects(path: str, *rejects: DataFrame) -> None:
    """Write rejected rows as tab-separated origin, reason and record, partitioned by ``stage``.

    The record is written last and unquoted, so its original text remains searchable.
    """
    df = _union_rejects(rejects)
    columns = [*df.drop("stage", "record").columns, "record"]
    fields = (coalesce(col(name).cast("string"), lit("")) for name in columns)
    df.select("stage", concat_ws("\t", *fields)).write.partitionBy("stage").text(path)


def read_text_rejects(spark: SparkSession, path: str, *origin: str) -> DataFrame:
    """Read the output of ``write_text_rejects``, with the ``origin`` columns as strings."""
    columns = [*origin, "reason", "record"]
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    stage = regexp_extract("_metadata.file_path", r"/stage=([^/]*)/[^/]*\z", 1).alias(
        "stage"
    )
    fields = split("value", "\t", len(columns))
    return lines.select(
        stage, *(fields[i].alias(name) for i, name in enumerate(columns))
    )


def _union_rejects(rejects: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rejects)


def drop_incomplete(
    df: DataFrame, columns: Sequence[str] | None = None, markers: Sequence[str] = ()
) -> DataFrame:
    """Drop rows where any of ``columns`` (default: all) is null or a sentinel in ``markers``."""
    for name in df.columns if columns is None else columns:
        has_value = df[name].isNotNull()
        if markers:
            has_value &= ~df[name].cast("string").isin(*markers)
        df = df.filter(has_value)
    return df
