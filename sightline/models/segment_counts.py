"""Daily segment counts that avoid shuffling one row per cell for each of dozens of grouping sets.

Spark partitions the cells so that each segment's cells are co-located, and a single task then
aggregates all grouping sets (shapes).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sightline.operators.counts import COUNT_COLUMNS
from sightline.shipping import ship_library

Batches = Iterator[pa.RecordBatch]


class Shape(NamedTuple):
    """A grouping set's ID and the minimum log-likelihood ratio its segments must reach."""

    no: int
    least_ratio: float


class Cause(NamedTuple):
    """A root cause, covering the cells that match ``values`` on the given ``days``."""

    values: Mapping[str, str]
    days: Sequence[date]


Shapes = Mapping[frozenset[str], Shape]


def compute_partial_daily_counts(
    cells: DataFrame, dims: list[str], shapes: Shapes, chunk_size: int
) -> DataFrame:
    """Compute partial daily counts per segment for each chunk of about ``chunk_size`` cells."""

    def aggregate_partition(batches: Batches) -> Batches:
        for batch in batches:
            chunk, cell_ct = [batch], len(batch)
            while cell_ct < chunk_size and (batch := next(batches, None)) is not None:
                chunk.append(batch)
                cell_ct += len(batch)
            encoded = _encode_cells(pa.Table.from_batches(chunk))
            codes = _get_value_codes(encoded, dims)
            for i in range(len(dims)):
                yield from _aggregate_segment_days(encoded, codes, dims[i:], shapes)

    ship_library(cells.sparkSession.sparkContext)
    return cells.select("event_day", *COUNT_COLUMNS, *dims).mapInArrow(
        aggregate_partition, _daily_counts_schema(dims)
    )


def pack_groups(keyed_cells: DataFrame) -> DataFrame:
    """Serialize each (``anchor``, ``lane``) group to one row so later passes reuse one shuffle.

    A group must contain every cell that shares its values for the dimension at index ``anchor``.
    ``rare`` is a bitmask of the dimensions in which a cell has a rare value.
    """

    def serialize_group(group: pa.Table) -> pa.Table:
        cells = _encode_cells(group.drop_columns(["anchor", "lane"]))
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, cells.schema, options=options) as stream:
            stream.write_batch(cells)
        return pa.table(
            {"anchor": group["anchor"][:1], "cells": [sink.getvalue().to_pybytes()]}
        )

    ship_library(keyed_cells.sparkSession.sparkContext)
    return keyed_cells.groupBy("anchor", "lane").applyInArrow(
        serialize_group, "anchor int, cells binary"
    )


def uneven_days(
    groups: DataFrame, dims: list[str], shapes: Shapes, causes: Sequence[Cause]
) -> DataFrame:
    """Return daily counts for segments that could reach their log-likelihood ratio threshold.

    Cells explained by ``causes`` are excluded. Each segment is counted only in the group for its
    first rare value.
    """

    def find_candidates(batches: Batches) -> Batches:
        for batch in batches:
            for anchor, payload in zip(batch["anchor"].to_pylist(), batch["cells"]):
                cells = pa.ipc.open_stream(payload.as_py()).read_next_batch()
                cells = _filter_unexplained(cells, causes)
                codes = _get_value_codes(cells, dims)
                rare_mask = cells["rare"].to_numpy()
                for i, dim in enumerate(dims[:anchor]):
                    codes[dim] = np.where(rare_mask >> i & 1, -1, codes[dim])
                ordered_dims = [dims[anchor], *dims[:anchor], *dims[anchor + 1 :]]
                yield from _aggregate_segment_days(cells, codes, ordered_dims, shapes)

    return groups.mapInArrow(find_candidates, _daily_counts_schema(dims))


def _daily_counts_schema(dims: list[str]) -> str:
    dim_fields = ", ".join(f"{dim} string" for dim in dims)
    return f"{dim_fields}, event_day date, shape int, view_ct bigint, imp_ct bigint"


def _encode_cells(cells: pa.Table) -> pa.RecordBatch:
    columns = {name: cells[name].combine_chunks() for name in cells.column_names}
    for name in columns.keys() - {"rare", *COUNT_COLUMNS}:
        columns[name] = columns[name].dictionary_encode()
    return pa.record_batch(columns)


def _get_value_codes(cells: pa.RecordBatch, dims: list[str]) -> dict[str, np.ndarray]:
    """Return the dictionary indices for each dimension and ``event_day``, with -1 for null."""
    return {
        name: cells[name].indices.fill_null(-1).to_numpy()
        for name in (*dims, "event_day")
    }


def _filter_unexplained(
    cells: pa.RecordBatch, causes: Sequence[Cause]
) -> pa.RecordBatch:
    def is_in(column: pa.DictionaryArray, values: Sequence) -> pa.Array:
        value_set = pa.array(values, column.dictionary.type)
        return pc.is_in(column.dictionary, value_set).take(column.indices)

    for cause in causes:
        is_explained = is_in(cells["event_day"], cause.days)
        for dim, value in cause.values.items():
            is_explained = pc.and_(is_explained, is_in(cells[dim], [value]))
        cells = cells.filter(pc.invert(is_explained.fill_null(False)))
    return cells


def _aggregate_segment_days(
    cells: pa.RecordBatch, codes: dict[str, np.ndarray], dims: list[str], shapes: Shapes
) -> Batches:
    """Yield values and daily counts for segments defined by ``dims[0]`` and any subset of the rest.

    A segment is skipped if it cannot reach its log-likelihood ratio threshold even with a separate
    rate per day. The ratio is bounded above by impressions * log(2). Adding a dimension never
    raises that bound or lowers the threshold, so a segment that fails the bound is pruned along
    with all its sub-segments.
    """
    views, imps = (cells[name].to_numpy().astype(float) for name in COUNT_COLUMNS)

    def split_groups(
        row_ids: np.ndarray, group_ids: np.ndarray, name: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split groups by a column. Return each row's subgroup ID and each subgroup's parent ID."""
        cardinality = len(cells[name].dictionary)
        subgroups = pa.array(
            group_ids * cardinality + codes[name][row_ids]
        ).dictionary_encode()
        return (
            subgroups.indices.to_numpy().astype(np.int64),
            subgroups.dictionary.to_numpy() // cardinality,
        )

    stack = [
        (dims[:1], dims[1:], np.arange(len(cells)), np.zeros(len(cells), np.int64))
    ]
    while stack:
        group_dims, remaining_dims, row_ids, parent_ids = stack.pop()
        if (shape := shapes.get(frozenset(group_dims))) is None:
            continue
        non_null_idx = np.flatnonzero(codes[group_dims[-1]][row_ids] >= 0)
        row_ids = row_ids[non_null_idx]
        segment_ids, _ = split_groups(row_ids, parent_ids[non_null_idx], group_dims[-1])
        is_candidate = (
            np.bincount(segment_ids, imps[row_ids]) * math.log(2) >= shape.least_ratio
        )
        if not is_candidate.any():
            continue
        if not is_candidate.all():
            candidate_idx = np.flatnonzero(is_candidate[segment_ids])
            row_ids, segment_ids = row_ids[candidate_idx], segment_ids[candidate_idx]
        stack += [
            ([*group_dims, dim], remaining_dims[i + 1 :], row_ids, segment_ids)
            for i, dim in enumerate(remaining_dims)
        ]

        day_ids, day_to_segment = split_groups(row_ids, segment_ids, "event_day")
        daily_views = np.bincount(day_ids, views[row_ids])
        daily_imps = np.bincount(day_ids, imps[row_ids])
        capped_views = np.minimum(daily_views, daily_imps)
        pooled_ll = _log_likelihood(
            np.bincount(day_to_segment, capped_views),
            np.bincount(day_to_segment, daily_imps),
        )
        max_ratio = (
            np.bincount(day_to_segment, _log_likelihood(capped_views, daily_imps))
            - pooled_ll
        )
        if len(
            output_idx := np.flatnonzero(
                (max_ratio >= shape.least_ratio)[day_to_segment]
            )
        ):
            representative_rows = np.empty(len(daily_imps), np.int64)
            representative_rows[day_ids] = row_ids
            columns = {
                name: pa.nulls(len(output_idx), cells[name].dictionary.type)
                for name in codes
            }
            for name in (*group_dims, "event_day"):
                columns[name] = (
                    cells[name]
                    .take(representative_rows[output_idx])
                    .dictionary_decode()
                )
            columns["shape"] = np.full(len(output_idx), shape.no, np.int32)
            counts = (
                daily_views[output_idx].astype(np.int64),
                daily_imps[output_idx].astype(np.int64),
            )
            yield pa.record_batch(columns | dict(zip(COUNT_COLUMNS, counts)))


def _log_likelihood(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
    def xlogx(count: np.ndarray) -> np.ndarray:
        return count * np.log(np.maximum(count, 1))

    return xlogx(successes) + xlogx(trials - successes) - xlogx(trials)
