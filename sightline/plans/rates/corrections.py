"""View rate reports corrected for log data quality issues, with the size of each correction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from sightline.operators.counts import (
    event_count_increments,
    count_rows,
    count_events_by_category,
    filter_nonzero_counts,
    with_view_rate,
)
from sightline.operators.events import (
    FIELDS,
    IMPRESSION,
    REQUIRED_FIELDS,
    VIEW,
    filter_events,
    line_digest,
    parse_log_events,
    only,
    parse_log,
)
from sightline.operators.lookup import read_lookup
from sightline.operators.parsing import MALFORMED, repair_key_values
from sightline.sources.tables import read_log


def repaired_view_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report including events recovered from malformed lines.

    Lines with a comma in the user agent string fail to parse. ``recovered_view_ct`` and
    ``recovered_imp_ct`` hold the counts missing from the base report.
    """
    is_malformed = col("line_status") == MALFORMED
    lines = parse_log(read_log(spark, data_dir))
    lines = lines.withColumn("broken_line", when(is_malformed, col("log_line")))
    repair_keys = {f"repaired_{name}": FIELDS[name].key for name in REQUIRED_FIELDS}
    coalesced_cols = {
        name: coalesce(name, f"repaired_{name}") for name in REQUIRED_FIELDS
    }
    events = filter_events(
        repair_key_values(lines, repair_keys, "broken_line").withColumns(coalesced_cols)
    )
    recovered_increments = event_count_increments("recovered_", is_malformed)
    counts = count_events_by_category(
        events, read_lookup(spark, data_dir), "clean_ua", also=recovered_increments
    )
    return with_view_rate(filter_nonzero_counts(counts))


def view_rate_without_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report after deduplicating identical log lines.

    ``retried_view_ct`` and ``retried_imp_ct`` hold the counts duplicates add to the base report.
    """
    events = only(parse_log_events(read_log(spark, data_dir)), VIEW, IMPRESSION)
    distinct_lines = count_rows(
        events, [line_digest(), "placement", "event_code", "clean_ua"], "copy_ct"
    )
    retry_increments = event_count_increments("retried_", col("copy_ct") - 1)
    counts = count_events_by_category(
        distinct_lines, read_lookup(spark, data_dir), "clean_ua", also=retry_increments
    )
    return with_view_rate(filter_nonzero_counts(counts))
