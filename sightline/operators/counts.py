"""View and impression aggregations, with and without a join to the placement lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, count_if, lit, when

from sightline.functions.rates import format_percent
from sightline.operators.events import IMPRESSION, VIEW, is_event, only
from sightline.operators.lookup import count_lookup_entries
from sightline.session import get_broadcast_threshold
from sightline.sources.folders import fits_file_limits

COUNT_EVENT_CODES = {"view_ct": VIEW, "imp_ct": IMPRESSION}
COUNT_COLUMNS = tuple(COUNT_EVENT_CODES)
# If any placement has more categories than this, events are pre-aggregated before the join.
MAX_DIRECT_MATCHES = 8


def count_rows(
    df: DataFrame, keys: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Count rows per group as ``output_col``. Null keys form their own group."""
    return df.groupBy(*keys).agg(count("*").alias(output_col))


def event_count_aggs() -> list[Column]:
    """Return aggregate expressions that compute ``view_ct`` and ``imp_ct`` from events."""
    return [
        count_if(is_event(code)).alias(name) for name, code in COUNT_EVENT_CODES.items()
    ]


def event_count_increments(
    prefix: str = "", worth: Column | None = None
) -> list[Column]:
    """Return each event's contribution to ``<prefix>view_ct`` and ``<prefix>imp_ct``.

    A matching event contributes ``worth``, which defaults to 1.
    """
    worth = (lit(1) if worth is None else worth).cast("bigint")
    return [
        when(is_event(code), worth).otherwise(0).alias(prefix + name)
        for name, code in COUNT_EVENT_CODES.items()
    ]


def sums(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]


def aggregate_event_counts(
    events: DataFrame, *keys: Column | str, also: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate views and impressions by ``keys`` into ``view_ct``, ``imp_ct`` and ``also``."""
    return only(events, VIEW, IMPRESSION).groupBy(*keys).agg(*event_count_aggs(), *also)


def to_count_rows(
    events: DataFrame, *keys: Column | str, also: Sequence[Column] = ()
) -> DataFrame:
    """Project each view and impression to ``placement``, ``keys``, count columns and ``also``.

    Each row has weight 1, or ``event_ct`` if the events are pre-aggregated.
    """
    weight = col("event_ct") if "event_ct" in events.columns else None
    return only(events, VIEW, IMPRESSION).select(
        "placement", *keys, *event_count_increments(worth=weight), *also
    )


def join_for_aggregation(
    df: DataFrame,
    lookup: DataFrame,
    sum_cols: Sequence[str] = COUNT_COLUMNS,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to an aggregated lookup on placement, in preparation for summing ``sum_cols``.

    A small lookup is broadcast to avoid shuffling ``df``. Otherwise ``df`` is pre-aggregated per
    placement. The map-side partial aggregation limits skew: even a placement with a third of the
    traffic contributes only a few rows to the join.
    """
    if _can_join_directly(lookup):
        return df.join(broadcast(lookup), "placement", how)
    keys = [name for name in df.columns if name not in sum_cols]
    return df.groupBy(*keys).agg(*sums(*sum_cols)).join(lookup, "placement", how)


def _can_join_directly(lookup: DataFrame) -> bool:
    """Check that the lookup is within both the broadcast threshold and the join fan-out limit."""
    if not fits_file_limits(lookup, get_broadcast_threshold(lookup.sparkSession)):
        return False
    match_counts = count_rows(
        lookup.coalesce(1).dropna(subset="placement"), ["placement"], "match_ct"
    )
    return match_counts.filter(col("match_ct") > MAX_DIRECT_MATCHES).isEmpty()


def listing_weighted_sums(*columns: str) -> list[Column]:
    """Return ``sums`` weighted by ``row_ct``, using weight 1 for rows with no lookup match."""
    weight = coalesce("row_ct", lit(1))
    return [F.sum(col(name) * weight).alias(name) for name in columns]


def with_categories(counts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join placement counts to their categories, weighted by the number of matching lookup rows."""
    weighted_cols = {name: col(name) * col("row_ct") for name in COUNT_COLUMNS}
    return (
        counts.join(count_lookup_entries(lookup), "placement")
        .withColumns(weighted_cols)
        .drop("row_ct")
    )


def count_events_by_category(
    events: DataFrame, lookup: DataFrame, *keys: str, also: Sequence[Column] = ()
) -> DataFrame:
    """Count views and impressions by ``keys`` and category.

    ``also`` takes additional ``event_count_increments`` to sum. An event is counted once per lookup
    row for its placement, so placements missing from the lookup are dropped.
    """
    increments = to_count_rows(events, *keys, also=also)
    sum_cols = increments.columns[1 + len(keys) :]
    joined = join_for_aggregation(increments, count_lookup_entries(lookup), sum_cols)
    return joined.groupBy(*keys, "category").agg(*listing_weighted_sums(*sum_cols))


def filter_nonzero_counts(counts: DataFrame) -> DataFrame:
    """Keep groups with at least one view and one impression."""
    return counts.filter((col("view_ct") > 0) & (col("imp_ct") > 0))


def with_view_rate(counts: DataFrame) -> DataFrame:
    """Add ``view_rate``: views / impressions as a percentage string, or null if no impressions."""
    return counts.withColumn("view_rate", format_percent("view_ct", "imp_ct"))
