"""Deterministic, size-bounded sampling of training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import approx_count_distinct, col, row_number

from sightline.llm.joins import hash_group_key, broadcast_or_salted_join
from sightline.sources.workspace import materialize

_DIGEST_RANGE = 2.0**64


def sample_distinct(
    df: DataFrame, group_cols: list[str], digest: Column, sample_size: int
) -> DataFrame:
    """Return one row for each of the ``sample_size`` smallest digests per group, with its rank as ``draw``.

    When ``digest`` is a 64-bit content hash, this is a uniform bottom-k sample of distinct values,
    unaffected by duplicates or partitioning. A first pass estimates a digest cutoff with a wide
    safety margin, so only a few rows per group are shuffled.
    """
    keyed = df.withColumns({"_group": hash_group_key(*group_cols), "_digest": digest})
    fraction = (2 * sample_size + 100) / approx_count_distinct("_digest")
    cutoffs = keyed.groupBy("_group").agg(
        ((fraction - 0.5) * _DIGEST_RANGE).alias("_cutoff")
    )
    sample_rank = row_number().over(Window.partitionBy("_group").orderBy("_digest"))
    return (
        broadcast_or_salted_join(
            keyed, materialize(cutoffs, "cutoffs"), "_group", "_digest", "inner"
        )
        .filter(col("_digest") <= col("_cutoff"))
        .dropDuplicates(["_group", "_digest"])
        .select(*df.columns, sample_rank.alias("draw"))
        .filter(col("draw") <= sample_size)
    )
