"""Helpers for running this package's Arrow and NumPy code in Spark tasks."""

from __future__ import annotations

import ctypes
import platform
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from sightline.llm.arrays import compute_slice_bounds
from sightline.shipping import ship_library

Batches = Iterator[pa.RecordBatch]

PARTIAL_SUM_SCHEMA = "segment int, addend binary"
_SEGMENT_LENGTH = 4096
# Several copies of each batch are held off-heap, and larger batches are no faster here.
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of Arrow batches."""
    _prepare_session(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller is responsible for bounding the group size."""
    _prepare_session(df.sparkSession)

    def process_group(group: pa.Table) -> pa.Table:
        if group.nbytes > 4 * _BATCH_BYTES:
            _release_memory()
        return func(group)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps a slice of texts to one value per text."""
    _prepare_session(SparkSession.active())

    def apply_by_slice(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[bounds]) for bounds in compute_slice_bounds(texts)]
        )

    return arrow_udf(apply_by_slice, return_type)


def to_partial_sum_batch(values: np.ndarray) -> pa.RecordBatch:
    """Serialize one task's partial array sum as ``PARTIAL_SUM_SCHEMA`` rows."""
    flat = values.astype(np.float64).ravel()
    segments = np.split(flat, range(_SEGMENT_LENGTH, len(flat), _SEGMENT_LENGTH))
    segment_ids = np.arange(len(segments), dtype=np.int32)
    return pa.record_batch(
        {"segment": segment_ids, "addend": [part.tobytes() for part in segments]}
    )


def reduce_partial_sums(partial_sums: DataFrame, length: int) -> np.ndarray:
    """Sum the tasks' arrays by segment on the executors, so the driver collects only one copy."""

    def sum_segments(batches: Batches) -> Batches:
        sums = defaultdict(float)
        for batch in batches:
            for segment_id, partial_sum in zip(
                batch["segment"].to_pylist(), batch["addend"]
            ):
                sums[segment_id] += np.frombuffer(partial_sum.as_buffer())
        for segment_id, values in sums.items():
            yield pa.record_batch(
                {"segment": np.int32([segment_id]), "addend": [values.tobytes()]}
            )

    total = np.zeros(length)
    by_segment = partial_sums.select("segment", "addend").repartition("segment")
    for segment_id, values in map_batches(
        by_segment, sum_segments, PARTIAL_SUM_SCHEMA
    ).collect():
        total[segment_id * _SEGMENT_LENGTH :][:_SEGMENT_LENGTH] = np.frombuffer(values)
    return total


def _release_memory() -> None:
    """Return unused memory to the OS, so reused workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library to executors, and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    ship_library(spark.sparkContext)
