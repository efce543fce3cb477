"""Read and validate the manually maintained ``placement,category`` lookup.

Placements are compared as strings, so ``01`` does not match ``1``. A placement can appear more
than once, and a null category counts as a separate category. The lookup grows over time, so it is
broadcast only when its measured size allows, and shuffled otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from sightline.operators.parsing import split_delimited
from sightline.operators.quality import ValidationResult
from sightline.operators.skew import aggregate_for_skew_join
from sightline.sources.tables import read_table
from sightline.sources.text import read_lines, with_block_start

LOOKUP_COLUMNS = ("placement", "category")


def validate_lookup(lines: DataFrame, *origin: Column | str) -> ValidationResult:
    """Parse ``csv_line`` into lookup rows, rejecting invalid lines under the ``category`` stage."""
    return split_delimited(lines, "csv_line", LOOKUP_COLUMNS, "category", origin=origin)


def read_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of the ``category_lines`` table."""
    return validate_lookup(read_table(spark, data_dir, "category_lines")).accepted


def read_lookup_file(spark: SparkSession, path: str) -> ValidationResult:
    """Read a comma-separated lookup file and return its valid and rejected rows."""
    lines = with_block_start(read_lines(spark, path, "csv_line"))
    return validate_lookup(lines, "source_file", "block_start")


def count_lookup_entries(lookup: DataFrame) -> DataFrame:
    """Count rows per placement and category as ``row_ct``, excluding null placements."""
    entries = lookup.filter(col("placement").isNotNull())
    return entries.groupBy(*LOOKUP_COLUMNS).agg(count("*").alias("row_ct"))


def get_unambiguous_categories(lookup: DataFrame) -> DataFrame:
    """Return placements with exactly one distinct non-null category, and that ``category``."""
    bounds = aggregate_for_skew_join(
        lookup,
        "placement",
        F.min("category").alias("category"),
        F.max("category").alias("last"),
    )
    return bounds.filter(col("category") == col("last")).drop("last")
