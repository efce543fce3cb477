"""Jobs that maintain the placement lookup and its change history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sightline.operators.edits import DELETE, build_category_periods, validate_edits
from sightline.operators.lookup import (
    LOOKUP_COLUMNS,
    count_lookup_entries,
    validate_lookup,
)
from sightline.operators.skew import get_latest_records
from sightline.sources.stores import SnapshotTable
from sightline.sources.tables import SCHEMAS, read_table
from sightline.sources.workspace import new_scratch_path

HISTORY_SCHEMA = (
    "placement string, category string, valid_from timestamp, valid_to timestamp"
)
REJECT_SCHEMA = "stage string, line_id bigint, record string, reason string"


class StoredLookup:
    """A persisted lookup table that is updated by merging edits.

    The latest edit per placement is retained, with deletes kept as tombstones. An older edit that
    arrives late is therefore ignored, so the result is independent of edit order and batching.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotTable(spark, path, SCHEMAS["category_changes"])

    def load(self, lookup: DataFrame) -> None:
        """Initialize the table with the lookup's distinct rows if it does not exist yet."""
        if not self._table.exists:
            entries = count_lookup_entries(lookup).select(*LOOKUP_COLUMNS)
            self._table.commit(
                self._table.read().unionByName(entries, allowMissingColumns=True)
            )

    def merge(self, edits: DataFrame) -> None:
        """Apply a batch of valid edits as placement upserts and deletes."""
        existing = self._table.read()
        all_edits = existing.filter(col("change_id").isNotNull()).unionByName(edits)
        latest_edits = get_latest_records(
            all_edits, ["placement"], ["changed_at", "change_id"]
        )
        unedited = existing.filter(col("change_id").isNull()).join(
            latest_edits, "placement", "anti"
        )
        self._table.commit(unedited.unionByName(latest_edits))

    def current(self) -> DataFrame:
        """Return the active placements and categories, each with its latest edit, if any."""
        active = self._table.read().filter(~col("change_kind").eqNullSafe(DELETE))
        return active.select(*LOOKUP_COLUMNS, "change_id", "changed_at")


def category_lookup_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored lookup and return its current state."""
    output_dir = output_dir or new_scratch_path(spark, "lookup")
    lookup, edits = _load_valid_inputs(spark, data_dir, f"{output_dir}/rejects")
    stored_lookup = StoredLookup(spark, f"{output_dir}/lookup")
    stored_lookup.load(lookup)
    stored_lookup.merge(edits)
    return stored_lookup.current()


def category_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each placement's category history (SCD Type 2) so past reports can be reproduced."""
    output_dir = output_dir or new_scratch_path(spark, "history")
    lookup, edits = _load_valid_inputs(spark, data_dir, f"{output_dir}/rejects")
    history = SnapshotTable(spark, f"{output_dir}/history", HISTORY_SCHEMA)
    history.commit(build_category_periods(lookup, edits))
    return history.read()


def _load_valid_inputs(
    spark: SparkSession, data_dir: str, reject_path: str
) -> tuple[DataFrame, DataFrame]:
    """Return the valid lookup rows and edits, and quarantine the rejects."""
    category_lines = read_table(spark, data_dir, "category_lines")
    lookup = validate_lookup(category_lines, col("line_no").alias("line_id"))
    edits = validate_edits(read_table(spark, data_dir, "category_changes"))
    rejects = lookup.rejects.unionByName(edits.rejects)
    SnapshotTable(spark, reject_path, REJECT_SCHEMA).commit(rejects)
    return lookup.accepted, edits.accepted
