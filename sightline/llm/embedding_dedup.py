"""Near-duplicate embedding detection via the epsilon grid order join (Böhm et al., SIGMOD 2001)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from sightline.llm.arrays import lengths_to_offsets
from sightline.llm.tasks import (
    PARTIAL_SUM_SCHEMA,
    Batches,
    reduce_partial_sums,
    to_partial_sum_batch,
    map_batches,
    map_groups,
)
from sightline.llm.union_find import LINK_RESULT_SCHEMA, label_components, union_sets
from sightline.operators.skew import with_running_totals
from sightline.sources.workspace import keeps_only_result, materialize

GRID_AXES = 8
# PCA uses at most this many leading dimensions, which bounds the size of the covariance matrix.
MAX_COVARIANCE_WIDTH = 1024
# Maximum number of values per vector block, and number of sub-intervals per interval of blocks.
BLOCK_VALUES = 1 << 20
FAN_OUT = 16
LEAF_ROWS = 512
# Tolerance added to pruning bounds for rounding error. The final similarity check does not use it.
_DISTANCE_TOLERANCE = 1e-3


@keeps_only_result
def link_embeddings(
    vectors: DataFrame, threshold: float = 0.9, block_rows: int = 4096
) -> DataFrame:
    """Link all vectors whose double-precision cosine similarity is at least ``threshold``.

    Unit vectors meet the threshold if and only if they are within distance epsilon, and projection
    never increases that distance. Distinct vectors are sorted by their cell in a grid of width
    epsilon over the leading principal axes. Intervals of that order are joined recursively, first
    as DataFrames and then within tasks, pruning pairs whose bounding boxes are more than epsilon
    apart. The result is exact. Pruning effectiveness depends on the data: without a dominant
    axis, nearly all block pairs are compared.

    ``vectors`` must have ``vec_id`` and ``embedding``. Returns one row per input row: ``vec_id``,
    ``n_links`` (directly linked rows), ``component_id`` (smallest id in the connected component)
    and ``kept``. Vectors that are null, empty, all zero, or contain a null or non-finite value are
    never linked, nor are vectors of different lengths. Rows with null or duplicate ids are matched
    on their own vectors. Other columns are ignored, and empty input returns no rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    epsilon = math.sqrt(2 - 2 * threshold) + _DISTANCE_TOLERANCE
    vector_hash = xxhash64(size("embedding"), "embedding")
    node = when(_is_valid_vector(col("embedding")), vector_hash).alias("node")
    records = materialize(vectors.select("vec_id", node, "embedding"), "vectors")
    distinct = records.dropna(subset="node").groupBy("node", "embedding").count()
    distinct = materialize(distinct.withColumnRenamed("count", "copies"), "distinct")

    blocks = materialize(
        _build_grid_ordered_blocks(
            _project_onto_principal_axes(distinct), epsilon, block_rows
        ),
        "blocks",
    )
    candidates = _find_candidate_block_pairs(blocks, epsilon).withColumn(
        "block", explode(array_distinct(array("left", "right")))
    )
    pair_members = candidates.join(
        blocks.select("width", "block", "members").hint("merge"), ["width", "block"]
    )
    join_blocks = partial(_join_blocks, threshold=threshold, epsilon=epsilon)
    links = map_groups(
        pair_members, ["width", "left", "right"], join_blocks, LINK_RESULT_SCHEMA
    )
    labels = label_components(
        records.drop("embedding"), "vec_id", materialize(links, "findings")
    )
    return labels.drop("node")


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & exists(vector, lambda value: value != 0)


def _project_onto_principal_axes(vectors: DataFrame) -> DataFrame:
    """Add ``width`` (the vector's dimension) and ``point`` (its unit vector's PCA projection)."""
    row_count, max_width = vectors.agg(count("*"), F.max(size("embedding"))).first()
    width = max(min(max_width or 0, MAX_COVARIANCE_WIDTH), GRID_AXES)

    def compute_moments(batches: Batches) -> Batches:
        sums = np.zeros((width + 1, width))
        for batch in batches:
            normalized = _normalize_vectors(batch["embedding"], width)
            sums += np.vstack([normalized.T @ normalized, normalized.sum(axis=0)])
        yield to_partial_sum_batch(sums)

    sums = reduce_partial_sums(
        map_batches(vectors.select("embedding"), compute_moments, PARTIAL_SUM_SCHEMA),
        (width + 1) * width,
    )
    *second_moments, mean = sums.reshape(width + 1, width) / max(row_count, 1)
    axes = np.linalg.eigh(second_moments - np.outer(mean, mean)).eigenvectors[:, ::-1][
        :, :GRID_AXES
    ]

    def project(batches: Batches) -> Batches:
        for batch in batches:
            points = (_normalize_vectors(batch["embedding"], width) - mean) @ axes
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * GRID_AXES
            yield batch.append_column(
                "point", pa.ListArray.from_arrays(offsets, points.ravel())
            )

    projected = map_batches(
        vectors, project, f"{vectors.schema.toDDL()}, point array<double>"
    )
    return materialize(projected.withColumn("width", size("embedding")), "points")


def _normalize_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """L2-normalize the vectors, then truncate or zero-pad them to ``width`` dimensions."""
    lengths = pc.list_value_length(vectors).to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]
    values = vectors.flatten().to_numpy().astype(np.float64)
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), lengths)
    if (lengths == width).all():
        return values.reshape(-1, width)
    normalized = np.zeros((len(vectors), width))
    is_within_width = np.arange(len(values)) - np.repeat(starts, lengths) < width
    normalized[np.arange(width) < lengths[:, None]] = values[is_within_width]
    return normalized


def _build_grid_ordered_blocks(
    points: DataFrame, epsilon: float, block_rows: int
) -> DataFrame:
    """Split grid-ordered points into numbered blocks of ``members``, each with a bounding box."""
    cell = transform("point", lambda coordinate: floor(coordinate / epsilon))
    with_cells = points.withColumns({"cell": cell, "one": lit(1)})
    ranked = with_running_totals(
        with_cells, ["width"], ["cell", "point", "node"], {"rank": "one"}
    )
    block_size = least(ceil(BLOCK_VALUES / col("width")), lit(block_rows))
    member = struct("rank", "node", "copies", "point", "embedding")
    return ranked.groupBy(
        "width", floor((col("rank") - 1) / block_size).alias("block")
    ).agg(
        sort_array(collect_list(member)).alias("members"),
        *_bounding_box("point", "point"),
    )


def _bounding_box(low_col: str, high_col: str) -> list[Column]:
    return [
        array(*(F.min(col(low_col)[axis]) for axis in range(GRID_AXES))).alias("low"),
        array(*(F.max(col(high_col)[axis]) for axis in range(GRID_AXES))).alias("high"),
    ]


def _find_candidate_block_pairs(blocks: DataFrame, epsilon: float) -> DataFrame:
    """Return the block pairs (``left`` <= ``right``) that may contain matching vectors.

    Starts with the full range of blocks paired with itself. Each iteration splits both intervals
    of every pair and prunes sub-interval pairs whose bounding boxes are more than epsilon apart.
    """
    (last_block,) = blocks.agg(F.max("block")).first()
    span = 1
    while span <= (last_block or 0):
        span *= FAN_OUT
    roots = blocks.filter(col("block") == 0)
    pairs = roots.select(
        "width", col("block").alias("left"), col("block").alias("right")
    )
    while span := span // FAN_OUT:
        interval = floor(col("block") / span).alias("interval")
        boxes = blocks.groupBy("width", interval).agg(*_bounding_box("low", "high"))
        for side in ("left", "right"):
            parent = floor(col("interval") / FAN_OUT).alias(side)
            children = boxes.select("width", parent, struct("*").alias(f"{side}_part"))
            pairs = pairs.join(children, ["width", side])
        a, b = col("left_part"), col("right_part")
        gaps = (
            greatest(
                a["low"][axis] - b["high"][axis],
                b["low"][axis] - a["high"][axis],
                lit(0),
            )
            for axis in range(GRID_AXES)
        )
        is_within_epsilon = sum(gap * gap for gap in gaps) <= epsilon**2
        pairs = pairs.filter(
            (a["interval"] <= b["interval"]) & is_within_epsilon
        ).select("width", a["interval"].alias("left"), b["interval"].alias("right"))
        pairs = materialize(pairs, "intervals")
    return pairs


def _join_blocks(pair: pa.Table, threshold: float, epsilon: float) -> pa.Table:
    """Return the links within one block or between two blocks as ``LINK_RESULT_SCHEMA`` rows."""
    blocks = pair["members"].combine_chunks()
    members = blocks.flatten()
    nodes = members.field("node").to_numpy()
    copies = members.field("copies").to_numpy()
    coords = members.field("point").flatten().to_numpy().reshape(-1, GRID_AXES).T.copy()
    normalized = _normalize_vectors(
        members.field("embedding"), pair["width"][0].as_py()
    )
    normalized_f32 = normalized.astype(np.float32)
    left_range = range(len(blocks[0]))
    right_range = (
        left_range if len(blocks) == 1 else range(len(left_range), len(members))
    )

    link_counts = np.zeros(len(members), np.int64)
    parent = np.arange(len(members))
    for left, right in find_candidate_interval_pairs(
        coords, left_range, right_range, epsilon
    ):
        cosines = (
            normalized_f32[left.start : left.stop]
            @ normalized_f32[right.start : right.stop].T
        )
        is_candidate = cosines >= threshold - _DISTANCE_TOLERANCE
        if left == right:
            is_candidate = np.triu(is_candidate, 1)
        if not is_candidate.any():
            continue
        rows = left.start + np.flatnonzero(is_candidate.any(axis=1))
        columns = right.start + np.flatnonzero(is_candidate.any(axis=0))
        is_linked = (normalized[rows] @ normalized[columns].T >= threshold) & (
            rows[:, None] < columns
        )
        link_counts[rows] += is_linked @ copies[columns]
        link_counts[columns] += copies[rows] @ is_linked
        row_indices, column_indices = np.nonzero(is_linked)
        parent = union_sets(parent, rows[row_indices], columns[column_indices])
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "root": nodes[parent[has_links]],
            "links": link_counts[has_links],
        }
    )


def find_candidate_interval_pairs(
    coords: np.ndarray, left: range, right: range, epsilon: float
) -> Iterator[tuple[range, range]]:
    """Recursively bisect two identical or disjoint intervals and yield candidate leaf pairs.

    Pairs more than ``epsilon`` apart are pruned. ``coords`` has one row of coordinates per axis.
    """
    a = coords[:, left.start : left.stop]
    b = coords[:, right.start : right.stop]
    gaps = np.maximum(
        a.min(axis=1) - b.max(axis=1), b.min(axis=1) - a.max(axis=1)
    ).clip(min=0)
    if gaps @ gaps > epsilon**2:
        return
    if max(len(left), len(right)) <= LEAF_ROWS:
        yield left, right
        return
    for left_half in _split_interval(left):
        for right_half in _split_interval(right):
            if left_half.start <= right_half.start:
                yield from find_candidate_interval_pairs(
                    coords, left_half, right_half, epsilon
                )


def _split_interval(interval: range) -> list[range]:
    middle = len(interval) // 2
    return (
        [interval[:middle], interval[middle:]]
        if len(interval) > LEAF_ROWS
        else [interval]
    )
