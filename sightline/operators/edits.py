"""Change data capture (CDC) feed for the placement lookup.

Effective from its ``changed_at``, a ``set`` replaces a placement's categories with a single one
and a ``delete`` removes them all. Edits can be late or duplicated; among edits with the same
timestamp, the highest ``change_id`` takes precedence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, every, lit, max_by, struct, to_json, when

from sightline.operators.lookup import count_lookup_entries
from sightline.operators.quality import ValidationResult, split_valid_and_rejected
from sightline.operators.skew import get_latest_records, with_previous_values

SET = "set"
DELETE = "delete"


def validate_edits(changes: DataFrame) -> ValidationResult:
    """Split changes into valid edits and JSON-encoded rejects for the ``edit`` stage."""
    change_kind = col("change_kind")
    reject_rules = {
        "no placement": col("placement").isNull(),
        "no time": col("changed_at").isNull(),
        "unknown kind of change": change_kind.isNull() | ~change_kind.isin(SET, DELETE),
    }
    record_json = to_json(struct(*changes.columns), {"timeZone": "UTC"})
    return split_valid_and_rejected(
        changes, "edit", reject_rules, record_json, [col("change_id").alias("line_id")]
    )


def _build_state_history(edits: DataFrame) -> DataFrame:
    """Deduplicate edits by placement and ``changed_at``, and return each resulting ``state``."""
    is_set = col("change_kind") == SET
    category = when(is_set, col("category"))
    state = struct(is_set.alias("is_listed"), category.alias("category"))
    latest_edits = get_latest_records(edits, ["placement", "changed_at"], ["change_id"])
    return latest_edits.select("placement", "changed_at", state.alias("state"))


def with_state_as_of(df: DataFrame, edits: DataFrame, as_of: Column) -> DataFrame:
    """Add ``edited``: the state of each row's placement from the last edit at or before ``as_of``.

    The column is a struct of ``is_listed`` and ``category``, or null if there is no such edit. This
    as-of join unions rows and edits in time order instead of joining them, so the cost for a hot
    placement with many edits scales with rows + edits rather than rows * edits.
    """
    probes = df.withColumns({"changed_at": as_of, "_is_probe": lit(True)})
    changes = _build_state_history(edits).withColumn("_is_probe", lit(False))
    combined = probes.unionByName(changes, allowMissingColumns=True)
    order_by = ["changed_at", "_is_probe"]
    filled = with_previous_values(
        combined, ["placement"], order_by, {"edited": "state"}
    )
    return filled.filter("_is_probe").select(*df.columns, "edited")


def build_category_periods(lookup: DataFrame, edits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per contiguous period of a placement's category.

    ``valid_from`` is inclusive, and null if the period starts with the initial lookup. ``valid_to``
    is exclusive, and null if the period is still open.
    """
    keys = ["placement"]
    history = with_previous_values(
        _build_state_history(edits), keys, ["changed_at"], {"before": "state"}
    )
    transitions = history.filter(~col("state").eqNullSafe(col("before")))
    intervals = with_previous_values(
        transitions, keys, [desc("changed_at")], {"valid_to": "changed_at"}
    )

    is_first = col("before").isNull()
    first_edits = intervals.filter(is_first).select(
        "placement", col("changed_at").alias("valid_to")
    )
    lookup_periods = (
        count_lookup_entries(lookup)
        .join(first_edits, "placement", "left")
        .select("placement", "category", "valid_to")
    )
    edit_periods = intervals.filter("state.is_listed").select(
        "placement",
        "state.category",
        col("changed_at").alias("valid_from"),
        "valid_to",
        when(~is_first, col("changed_at")).alias("period"),
    )
    # If the first edit sets a category already in the lookup, it extends the lookup's period.
    # Both rows have a null `period`, so the groupBy merges them.
    periods = edit_periods.unionByName(lookup_periods, allowMissingColumns=True)
    is_edit = col("valid_from").isNotNull()
    return (
        periods.groupBy("placement", "category", "period")
        .agg(
            when(every(is_edit), F.min("valid_from")).alias("valid_from"),
            max_by("valid_to", is_edit).alias("valid_to"),
        )
        .drop("period")
    )
