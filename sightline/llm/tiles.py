"""Exact Jaccard comparison of candidates as a blocked sparse matrix product.

Texts are the rows of an incidence matrix and shingles are its columns. Multiplying the matrix by
its transpose gives every intersection size, but only tiles that contain candidates are computed.
Candidate pairs are never materialized: a row is shuffled once to each tile it belongs to, and a
tile emits one result per linked row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from sightline.llm.arrays import RaggedArray, mark_run_starts, split_text_batches
from sightline.llm.joins import broadcast_or_salted_join
from sightline.llm.tasks import Batches, map_batches
from sightline.llm.union_find import LINK_RESULT_SCHEMA, union_find, union_sets
from sightline.session import session_settings
from sightline.sources.workspace import (
    SHUFFLE_CLEANUP_SETTINGS,
    keeps_only_result,
    materialize,
)

_PANEL_COLUMNS = 4096
_TILES_PER_BATCH = 256
_TILE_KEY_COLUMNS = ["pair", "left_part", "right_part"]
# Minimum number of full parts worth a separate shuffle.
_WAVE_PARTS = 512


@keeps_only_result
def pair_blocks(postings: DataFrame, size_ratio: Fraction = Fraction(0)) -> DataFrame:
    """Group rows into blocks, and emit each row for every block pair it is a candidate in.

    ``postings`` is a materialized table of ``key``, ``node``, the node's ``size``, and ``needed``,
    the number of keys it must share with a match. A row's blocking key is its most frequent key,
    which keeps a cluster of near-duplicates in a few blocks. A row is compared with a block only
    if they share at least ``needed`` keys, excluding keys whose rows in that block are all too
    large or too small according to ``size_ratio``.

    Returns ``pair``, ``diagonal`` (a block with itself), the row's ``side``, ``node`` and ``size``.
    """
    frequent_keys = postings.groupBy("key").count().filter(col("count") > 2)
    with_counts = broadcast_or_salted_join(
        postings, materialize(frequent_keys, "popular"), "key", "node"
    )
    most_frequent = F.max(struct("count", "key")).over(Window.partitionBy("node"))
    rows = materialize(
        with_counts.withColumn("block", most_frequent["key"]).drop("count"), "rows"
    )
    key_block_stats = rows.groupBy("key", col("block").alias("other")).agg(
        count("*").alias("holders"),
        F.min("size").alias("least"),
        F.max("size").alias("most"),
    )
    block = col("block")
    other_block = col("other")
    size = col("size")
    numerator, denominator = size_ratio.as_integer_ratio()
    shared_key_counts = (
        broadcast_or_salted_join(
            rows, materialize(key_block_stats, "columns"), "key", "node", "inner"
        )
        .filter((block != other_block) | (col("holders") > 1))
        .filter(
            (col("most") * denominator >= size * numerator)
            & (size * denominator >= col("least") * numerator)
        )
        .groupBy("node", "size", "needed", "block", "other")
        .count()
    )
    return shared_key_counts.filter(col("count") >= col("needed")).select(
        concat_ws(":", least(block, other_block), greatest(block, other_block)).alias(
            "pair"
        ),
        (block == other_block).alias("diagonal"),
        (block > other_block).cast("int").alias("side"),
        "node",
        "size",
    )


@dataclass(frozen=True)
class TiledJaccardJoin:
    """Links texts whose ``shingles`` have a Jaccard similarity of at least ``threshold``.

    The methods take the output of ``pair_blocks`` and a materialized table of its nodes' ``text``
    and ``copies``. Blocks are split into parts of about ``part_rows`` rows or ``part_size``
    shingles, so each tile fits in memory and large clusters are spread across many tasks.
    """

    shingles: Callable[[pa.Array], RaggedArray]
    threshold: Fraction
    part_rows: int = 512
    part_size: int = 500_000

    def all_links(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Compare all candidates and return ``LINK_RESULT_SCHEMA`` rows.

        Link counts are exact because each candidate pair falls in exactly one tile.
        """
        return self._multiply(self._cut(members), texts)

    def components(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the exact ``union_find`` components, using far fewer tiles for large clusters.

        Each part is first compared only with the first part of the opposite block, which connects
        nearly all of a cluster. Connected rows need no further comparison, so only rows outside
        their block pair's largest component are then compared with all others.
        """
        parts = self._cut(members)
        roots = union_find(
            self._multiply(parts, texts, first_only=True).select("node", "root")
        )
        unresolved = parts.filter(array_min("part_cts") > 1)
        if unresolved.isEmpty():
            return roots
        labeled = unresolved.join(roots, "node", "left").select(
            "pair", "node", "size", coalesce("root", "node").alias("root")
        )
        sizes = labeled.groupBy("pair", "root").count()
        largest = sizes.groupBy("pair").agg(
            F.max(struct("count", "root"))["root"].alias("main")
        )
        sides = sequence((col("root") == col("main")).cast("int"), lit(1))
        second_pass = broadcast_or_salted_join(
            labeled, materialize(largest, "largest"), "pair", "node"
        ).select(
            "pair",
            lit(False).alias("diagonal"),
            explode(sides).alias("side"),
            "node",
            "size",
        )
        results = self._multiply(self._cut(materialize(second_pass, "rest")), texts)
        return union_find(roots.union(results.select("node", "root")))

    def _cut(self, members: DataFrame) -> DataFrame:
        """Add both sides' ``part_cts`` and the row's ``part``; drop pairs with an empty side."""

        def count_parts(side: int) -> Column:
            size = when(col("diagonal") | (col("side") == side), col("size"))
            load = greatest(count(size) / self.part_rows, F.sum(size) / self.part_size)
            return ceil(load).cast("int")

        pairs = members.groupBy("pair").agg(
            array(count_parts(0), count_parts(1)).alias("part_cts")
        )
        pairs = materialize(pairs.filter(array_min("part_cts") > 0), "pairs")
        part = pmod(F.hash("node"), col("part_cts")[col("side")])
        return broadcast_or_salted_join(
            members, pairs, "pair", "node", "inner"
        ).withColumn("part", part)

    def _multiply(
        self, parts: DataFrame, texts: DataFrame, first_only: bool = False
    ) -> DataFrame:
        """Pair the parts into tiles and compute each tile's link results.

        Texts in large clusters are replicated to many tiles, so tiles are processed in waves to
        limit their disk usage to about two copies of the texts.
        """
        part, partner = col("part"), col("partner")
        last_partner = col("part_cts")[1 - col("side")] - 1
        if first_only:
            last_partner = when(part == 0, last_partner).otherwise(0)
        is_right = when(col("diagonal"), part > partner).otherwise(col("side") == 1)
        rows = (
            parts.join(texts.hint("merge"), "node")
            .withColumn("partner", explode(sequence(lit(0), last_partner)))
            .select(
                "pair",
                when(is_right, partner).otherwise(part).alias("left_part"),
                when(is_right, part).otherwise(partner).alias("right_part"),
                (col("diagonal") & (part == partner)).alias("with_itself"),
                is_right.alias("is_right"),
                *("node", "copies", "text"),
            )
        )
        num_waves = self._wave_ct(parts, last_partner + 1)
        results = []
        for wave in range(num_waves):
            wave_rows = rows.filter(
                pmod(xxhash64(*_TILE_KEY_COLUMNS), lit(num_waves)) == wave
            )
            tiles = wave_rows.repartition(*_TILE_KEY_COLUMNS).sortWithinPartitions(
                *_TILE_KEY_COLUMNS, "is_right"
            )
            # Materialize, as a second Python step in this stage would double the worker processes.
            results.append(
                materialize(
                    map_batches(tiles, self._findings, LINK_RESULT_SCHEMA), "findings"
                )
            )
        return reduce(DataFrame.union, results)

    def _wave_ct(self, parts: DataFrame, num_tiles: Column) -> int:
        min_wave_size = _WAVE_PARTS * self.part_size
        with session_settings(parts.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
            (shuffle_size,) = parts.agg(
                F.sum(col("size").cast("bigint") * num_tiles)
            ).first()
            if (shuffle_size or 0) <= min_wave_size:
                return 1
            (stored_size,) = (
                parts.select("node", "size").distinct().agg(F.sum("size")).first()
            )
        return math.ceil(shuffle_size / max(2 * stored_size, min_wave_size))

    def _findings(self, batches: Batches) -> Batches:
        tiles = groupby(self._shingled_rows(batches), itemgetter(0, 1, 2))
        results = (self._compare(*list(zip(*rows))[3:]) for _, rows in tiles)
        while chunk := list(islice(results, _TILES_PER_BATCH)):
            yield pa.record_batch(
                list(np.concatenate(chunk, axis=1)), ["node", "root", "links"]
            )

    def _shingled_rows(self, batches: Batches) -> Iterator[tuple]:
        for batch in split_text_batches(batches):
            fields = (
                column.to_pylist() for column in batch.drop_columns("text").columns
            )
            yield from zip(
                *fields, map(sorted_set, self.shingles(batch["text"]).rows())
            )

    def _compare(
        self,
        is_diagonal: tuple,
        is_right: tuple,
        nodes: tuple,
        copies: tuple,
        sets: tuple,
    ) -> np.ndarray:
        """Return one tile's nodes, roots and link counts as a three-row array.

        The input must list left rows before right rows.
        """
        left = slice(0, is_right.count(False))
        right = left if is_diagonal[0] else slice(left.stop, len(sets))
        sizes = np.array([len(shingles) for shingles in sets])
        overlap = compute_intersection_sizes(sets, left, right)
        union = sizes[left, None] + sizes[right] - overlap
        linked = (
            overlap * self.threshold.denominator >= union * self.threshold.numerator
        )
        if is_diagonal[0]:
            np.fill_diagonal(linked, False)
        nodes, copies, link_counts = np.array([nodes, copies, [0] * len(sets)])
        link_counts[left] = linked @ copies[right]
        link_counts[right] = copies[left] @ linked
        rows, columns = np.nonzero(linked)
        roots = nodes[union_sets(np.arange(len(sets)), rows, columns + right.start)]
        return np.array([nodes, roots, link_counts])[:, link_counts > 0]


def sorted_set(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    ordered = np.sort(values)
    return ordered[mark_run_starts(ordered)]


def compute_intersection_sizes(
    sets: tuple[np.ndarray, ...], left: slice, right: slice
) -> np.ndarray:
    """Return the intersection size of each left set with each right set.

    Columns with a single entry cannot contribute to an intersection of two rows and are skipped.
    The rest are multiplied one panel at a time, accumulating the counts.
    """
    entries = np.concatenate(sets)
    order = np.argsort(entries, kind="stable")
    is_column_start = mark_run_starts(entries[order])
    is_shared = ~is_column_start
    is_shared[:-1] |= ~is_column_start[1:]
    rows = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])[
        order[is_shared]
    ]
    columns = np.cumsum(is_column_start[is_shared]) - 1
    num_columns = columns[-1] + 1 if len(columns) else 0
    counts = np.zeros((left.stop - left.start, right.stop - right.start), np.int64)
    panel_bounds = np.searchsorted(
        columns, range(0, num_columns + _PANEL_COLUMNS, _PANEL_COLUMNS)
    )
    for start, end in pairwise(panel_bounds):
        panel = np.zeros((len(sets), min(num_columns, _PANEL_COLUMNS)), np.float32)
        panel[rows[start:end], columns[start:end] % _PANEL_COLUMNS] = 1
        counts += (panel[left] @ panel[right].T).astype(np.int64)
    return counts


def as_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction, so ties are not lost to float rounding."""
    fraction = Fraction(threshold).limit_denominator(10_000)
    if not 0 < fraction <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return fraction
