"""Build an inverted index of keys shared by multiple nodes, where most keys are unique."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh32_intdigest

from sightline.llm.arrays import (
    RaggedArray,
    to_ragged_bytes,
    mark_run_starts,
    split_text_batches,
)
from sightline.llm.tasks import Batches, map_batches, map_groups
from sightline.session import SHUFFLE_PARTITIONS

# Maximum number of (key, node) entries that a task sorts at once.
SORT_ENTRIES = 1 << 20
_BUCKETS_PER_PARTITION = 4


def build_shared_postings(
    texts_df: DataFrame, key_fn: Callable[[pa.Array], RaggedArray], num_entries: int
) -> DataFrame:
    """Return the distinct (``key``, ``node``) pairs for keys shared by two or more nodes.

    ``texts_df`` must have ``node`` and ``text``. ``key_fn`` returns uniformly distributed 64-bit
    keys for each text, about ``num_entries`` in total. Entries are bucketed by key range and
    shuffled as packed binary payloads, at 16 bytes per entry. To avoid skew from hot keys, a key
    that repeats within a task sends only one entry to its bucket; the rest go to a separate bucket.
    """
    num_partitions = int(texts_df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    num_buckets = max(
        math.ceil(num_entries / SORT_ENTRIES), _BUCKETS_PER_PARTITION * num_partitions
    )

    def partition_entries(batches: Batches) -> Batches:
        for entries in _iter_entry_batches(batches, key_fn):
            distinct_entries, shared_entries = _split_distinct_and_shared(entries)
            bucket_ids = (
                distinct_entries[:, 0] // np.uint64(2**64 // num_buckets)
            ).astype(np.int64)
            starts = np.flatnonzero(mark_run_starts(bucket_ids))
            payloads = RaggedArray(
                distinct_entries.ravel(), 2 * np.append(starts, len(bucket_ids))
            ).to_binary()
            yield pa.record_batch(
                {"bucket": bucket_ids[starts], "parcel": payloads.cast(pa.binary())}
            )
            if payload := shared_entries.tobytes():
                yield pa.record_batch(
                    {"bucket": [~xxh32_intdigest(payload)], "parcel": [payload]}
                )

    def filter_shared_entries(bucket: pa.Table) -> pa.Table:
        packed = to_ragged_bytes(bucket["parcel"].combine_chunks()).values
        _, shared_entries = _split_distinct_and_shared(
            packed.view(np.uint64).reshape(-1, 2)
        )
        keys, nodes = shared_entries.view(np.int64).T
        return pa.table({"key": keys, "node": nodes})

    payloads_df = map_batches(
        texts_df.select("node", "text"),
        partition_entries,
        "bucket bigint, parcel binary",
    )
    return map_groups(
        payloads_df, ["bucket"], filter_shared_entries, "key bigint, node bigint"
    ).distinct()


def _iter_entry_batches(
    batches: Batches, key_fn: Callable[[pa.Array], RaggedArray]
) -> Iterator[np.ndarray]:
    buffer, num_buffered = [], 0
    for batch in split_text_batches(batches):
        keys = key_fn(batch["text"])
        nodes = np.repeat(batch["node"].to_numpy().view(np.uint64), keys.lengths)
        buffer.append(np.column_stack([keys.values, nodes]))
        num_buffered += len(nodes)
        if num_buffered >= SORT_ENTRIES:
            yield np.concatenate(buffer)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield np.concatenate(buffer)


def _split_distinct_and_shared(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one entry per key, and all entries of keys with multiple nodes, both sorted by key."""
    entries = entries.take(np.argsort(entries[:, 0]), axis=0)
    is_new_key = mark_run_starts(entries[:, 0])
    run_ids = np.cumsum(is_new_key) - 1
    is_shared = np.zeros(len(entries), bool)
    is_shared[run_ids[mark_run_starts(entries[:, 1]) & ~is_new_key]] = True
    return entries.compress(is_new_key, axis=0), entries.compress(
        is_shared[run_ids], axis=0
    )
