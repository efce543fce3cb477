"""Joins, aggregations and window operations that stay parallel under key skew."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    call_function,
    coalesce,
    col,
    explode,
    last,
    lead,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from sightline.functions.values import typed_literal
from sightline.sources.workspace import materialize

# The share of rows at which a key is considered hot, and the number of salt buckets per hot key.
HOT_KEY_SHARE = 0.01
SALT_BUCKETS = 256
GRID_SALT_BUCKETS = 32


def aggregate_for_skew_join(df: DataFrame, key: str, *aggs: Column) -> DataFrame:
    """Aggregate by ``key`` without blocking skew handling for a join on the same key.

    A plain ``groupBy(key)`` shares its shuffle with the join. Adaptive query execution then cannot
    split the join's skewed partitions, and one task processes all rows of a hot key. Grouping
    by a struct of the key forces a separate shuffle for each step.
    """
    grouped = df.groupBy(struct(key).alias("_key")).agg(*aggs)
    return grouped.select(f"_key.{key}", *grouped.columns[1:])


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    row_id: str,
    how: str,
    broadcast: bool = False,
) -> DataFrame:
    """Inner or left join to a lookup table too large to broadcast, salting hot keys.

    A first pass over ``df`` finds up to ``1 / HOT_KEY_SHARE`` hot keys. Only their ``lookup``
    rows are replicated to every salt bucket. Set ``broadcast`` if the table is known to be small
    enough to broadcast, which skips hot key detection.
    """
    hot_keys = [] if broadcast else df.freqItems([key], HOT_KEY_SHARE).first()[0]
    salt_ct = when(col(key).isNull() | col(key).isin(hot_keys), SALT_BUCKETS).otherwise(
        1
    )
    salted = df.withColumn("_lane", pmod(F.hash(row_id), salt_ct))
    replicated = lookup.withColumn("_lane", explode(sequence(lit(0), salt_ct - 1)))
    return salted.join(
        F.broadcast(replicated) if broadcast else replicated, [key, "_lane"], how
    ).drop("_lane")


def frequent_items_agg(key: Column) -> Column:
    """Build a fixed-size aggregate of a key's non-null count and approximate top-k value counts."""
    max_items = lit(round(10 / HOT_KEY_SHARE))
    top_k = call_function("approx_top_k", key, max_items, max_items)
    return struct(F.count(key).alias("value_ct"), top_k.alias("top"))


def find_hot_keys(partials: Sequence[Row]) -> list:
    """Merge partial ``frequent_items_agg`` results and return the hot key values."""
    counts = Counter()
    for partial in partials:
        counts.update(dict(partial.top))
    min_count = HOT_KEY_SHARE * sum(partial.value_ct for partial in partials)
    return [
        value
        for value, count in counts.items()
        if value is not None and count >= min_count
    ]


def grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys_by_side: Sequence[list],
) -> DataFrame:
    """Inner join two DataFrames when either or both may be skewed on the first join key.

    ``hot_keys_by_side`` holds each side's ``find_hot_keys`` output. Hot rows are salted, and the
    other side's matching rows are replicated to every bucket. The lists only affect performance.
    """
    key, salt_cts = keys[0], []
    for side, hot_keys in zip((left, right), hot_keys_by_side):
        hot_array = typed_literal(
            hot_keys, f"array<{side.schema[key].dataType.simpleString()}>"
        )
        salt_cts.append(
            when(array_contains(hot_array, col(key)), GRID_SALT_BUCKETS).otherwise(1)
        )

    def add_salts(df: DataFrame, idx: int) -> DataFrame:
        salt = pmod(F.hash(*df.columns), salt_cts[idx]).alias(f"_lane{idx}")
        other_salt = explode(sequence(lit(0), salt_cts[1 - idx] - 1)).alias(
            f"_lane{1 - idx}"
        )
        return df.select("*", salt, other_salt)

    salt_cols = ["_lane0", "_lane1"]
    return (
        add_salts(left, 0)
        .join(add_salts(right, 1), [*keys, *salt_cols])
        .drop(*salt_cols)
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``. Each task shuffles one candidate per key."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(F.max(struct(*order_by, *other_cols)).alias("_row"))
    return latest.select(*keys, "_row.*")


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Mapping[str, str],
) -> DataFrame:
    """Add running totals per key, up to and including the current row.

    ``columns`` maps each output column to the column to sum. Keys must not be null.
    """

    def add_carry(carry: Column, block_value: Column) -> Column:
        return coalesce(carry, lit(0)) + block_value

    return _prefix_scan(
        df, keys, order_by, columns, F.sum, add_carry, Window.currentRow
    )


def with_previous_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Mapping[str, str],
) -> DataFrame:
    """Add the last non-null value from the preceding rows with the same key.

    ``columns`` maps each output column to its source column. Keys must not be null.
    """

    def get_last_non_null(name: str) -> Column:
        return last(name, ignorenulls=True)

    def forward_fill(carry: Column, block_value: Column) -> Column:
        return coalesce(block_value, carry)

    return _prefix_scan(
        df, keys, order_by, columns, get_last_non_null, forward_fill, -1
    )


def _prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Mapping[str, str],
    agg_fn: Callable[[str], Column],
    combine_fn: Callable[[Column, Column], Column],
    frame_end: int,
) -> DataFrame:
    """Compute a running aggregate per key without shuffling a hot key into a single task.

    Rows are range-partitioned into blocks of similar size, so a hot key spans many. Each block is
    scanned independently, then combined with the aggregate of the key's preceding blocks. Range
    partitioning samples ``df``, so it should be cheap to reread: stored, cached or just shuffled.
    """
    blocks = df.repartitionByRange(*keys, *order_by).withColumn(
        "_block", spark_partition_id()
    )
    block_keys = [*keys, "_block"]
    block_window = Window.partitionBy(*block_keys).orderBy(*order_by)
    running_window = block_window.rowsBetween(Window.unboundedPreceding, frame_end)
    inclusive = block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    block_agg = struct(
        *(agg_fn(src).over(inclusive).alias(dst) for dst, src in columns.items())
    )
    scanned = blocks.select(
        "*",
        *(agg_fn(src).over(running_window).alias(dst) for dst, src in columns.items()),
        when(lead("_block").over(block_window).isNull(), block_agg).alias("_closing"),
    )
    # Range boundaries are sampled, so materialize to ensure both reads below see the same blocks.
    scanned = materialize(scanned, "blocks")

    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = struct(
        *(agg_fn(f"_closing.{dst}").over(preceding).alias(dst) for dst in columns)
    )
    carry_by_block = (
        scanned.filter(col("_closing").isNotNull())
        .select(
            *block_keys,
            carry.alias("_opening"),
            F.count("*").over(preceding).alias("_earlier_ct"),
        )
        .filter(col("_earlier_ct") > 0)
    )
    combined = [
        combine_fn(col(f"_opening.{dst}"), col(dst)).alias(dst) for dst in columns
    ]
    return scanned.join(carry_by_block, block_keys, "left").select(
        *df.columns, *combined
    )
