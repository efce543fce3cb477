"""Join helpers that handle large lookup tables and skewed join keys."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from sightline.operators.skew import salted_join
from sightline.session import get_broadcast_threshold

BROADCAST_ROWS = 300_000
# 16 bits per key gives the Bloom filter a false positive rate of about 0.1%.
_BLOOM_WORDS_PER_BLOCK = 8
_BLOOM_KEYS_PER_BLOCK = 32


def hash_group_key(*columns: str) -> Column:
    """Hash the given columns into a null-safe 64-bit key."""
    return xxhash64(to_json(struct(*columns))) if columns else lit(0).cast("bigint")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialized table of fixed-width columns can be broadcast."""
    return (
        get_broadcast_threshold(df.sparkSession) >= 0 and df.count() <= BROADCAST_ROWS
    )


def broadcast_or_salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, row_id_col: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a materialized lookup table of fixed-width columns.

    Broadcasts the lookup table if it is small. Otherwise, hot keys are salted by ``row_id_col``.
    """
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, key, row_id_col, how)


def distinct_semi_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Semi-join ``df`` to the materialized ``lookup_df`` and deduplicate on ``key``.

    Unless broadcasting is disabled, unmatched rows are filtered out before the shuffle.
    """
    keys_df = lookup_df.select(key)
    if is_broadcastable(keys_df):
        return df.join(broadcast(keys_df), key, "semi").dropDuplicates([key])
    if get_broadcast_threshold(df.sparkSession) >= 0:
        df = _apply_bloom_filter(df, keys_df, key)
    return df.dropDuplicates([key]).join(keys_df.distinct(), key, "semi")


def _apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` with a blocked Bloom filter, keeping all matches and a few false positives.

    Each key sets one bit in every 64-bit word of its block. The block count is capped at
    ``BROADCAST_ROWS``, so the false positive rate rises beyond roughly ten million keys.
    """
    cast_key = col(key).try_cast(df.schema[key].dataType)
    num_blocks = min(math.ceil(keys_df.count() / _BLOOM_KEYS_PER_BLOCK), BROADCAST_ROWS)
    block = pmod(F.hash(cast_key), lit(num_blocks))
    words = []
    might_contain = block == col("_block")
    for word_idx in range(_BLOOM_WORDS_PER_BLOCK):
        bit_idx = (
            shiftright(xxhash64(cast_key), 6 * word_idx).bitwiseAND(63).cast("int")
        )
        bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_idx)
        words.append(bit_or(bit_mask).alias(f"_word{word_idx}"))
        might_contain &= getbit(f"_word{word_idx}", bit_idx) == 1
    return df.join(
        broadcast(keys_df.groupBy(block.alias("_block")).agg(*words)),
        might_contain,
        "semi",
    )
