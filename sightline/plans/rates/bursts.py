"""View rates excluding cookies with bot-like bursts of impressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lag, row_number

from sightline.functions.rates import format_percent
from sightline.functions.times import MINUTE_MS, period_index
from sightline.operators.counts import (
    COUNT_COLUMNS,
    event_count_increments,
    count_events_by_category,
)
from sightline.operators.event_table import read_events
from sightline.operators.events import IMPRESSION, VIEW, only
from sightline.operators.lookup import read_lookup
from sightline.operators.skew import aggregate_for_skew_join
from sightline.sources.workspace import keeps_only_result, materialize


def find_bursty_viewers(
    events: DataFrame, burst_size: int = 10, span_ms: int = MINUTE_MS
) -> DataFrame:
    """Return ``first_burst_ms`` for each ``uid`` with ``burst_size`` impressions in ``span_ms``.

    Impressions are bucketed into overlapping blocks of twice that span, so every burst falls
    within one block. Any ``2 * burst_size - 1`` impressions in a block must contain a burst, so
    later rows cannot change the result and are pruned before the shuffle.
    """
    block_index = period_index(col("event_ms"), span_ms)
    block_window = Window.partitionBy("uid", "block").orderBy("event_ms")
    bursts = (
        only(events, IMPRESSION)
        .dropna(subset=["uid", "event_ms"])
        .select(
            "uid",
            "event_ms",
            explode(array(block_index, block_index + 1)).alias("block"),
        )
        .withColumn("no", row_number().over(block_window))
        .filter(col("no") < 2 * burst_size)
        .withColumn("start_ms", lag("event_ms", burst_size - 1).over(block_window))
        .filter(col("event_ms") - col("start_ms") <= span_ms)
    )
    return aggregate_for_skew_join(
        bursts, "uid", F.min("start_ms").alias("first_burst_ms")
    )


@keeps_only_result
def view_rate_without_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's view rate before and after excluding all bursty cookies' events."""
    events = only(read_events(spark, data_dir, "uid", "event_ms"), VIEW, IMPRESSION)
    events = materialize(
        events.select("placement", "event_code", "uid", "event_ms"), "events"
    )
    flagged_events = events.join(
        materialize(find_bursty_viewers(events), "bursty"), "uid", "left"
    )
    net_increments = event_count_increments("net_", col("first_burst_ms").isNull())
    return count_events_by_category(
        flagged_events, read_lookup(spark, data_dir), also=net_increments
    ).select(
        "category",
        *COUNT_COLUMNS,
        format_percent("view_ct", "imp_ct").alias("view_rate"),
        "net_view_ct",
        "net_imp_ct",
        format_percent("net_view_ct", "net_imp_ct").alias("net_view_rate"),
    )
