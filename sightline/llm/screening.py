"""Bitmap prefilter that prunes false-positive candidates before any text is shuffled.

A text's sketch has about one bit per shingle, and each shingle flips one of the bits. Shared
shingles cancel out, so the Hamming distance of two sketches is a lower bound on the size of the
sets' symmetric difference (Sandes, Teodoro and Melo, 2020). This prunes nearly all dissimilar
pairs with no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from sightline.llm.arrays import (
    RaggedArray,
    to_ragged_bytes,
    lengths_to_offsets,
    mark_run_starts,
    split_text_batches,
)
from sightline.llm.joins import broadcast_or_salted_join
from sightline.llm.tasks import Batches, map_batches
from sightline.llm.tiles import sorted_set
from sightline.llm.union_find import FOREST_SCHEMA, union_find, union_sets
from sightline.sources.workspace import materialize

# Unrelated sketches differ in half their bits, which must far exceed the limit for similar texts.
_BITS_PER_DIFFERENCE = 3
_SPARE_BITS = 48
# Per-row shuffle overhead excluding the sketch, and the minimum size worth a separate shuffle.
_ROW_BYTES = 32
_WAVE_BYTES = 128 << 20


@dataclass(frozen=True)
class SimilarityPrefilter:
    """Finds candidate texts whose ``shingles`` may reach a Jaccard similarity of ``threshold``.

    Each key's postings are split into parts of about ``part_rows`` rows or ``part_bytes`` of
    sketches.
    """

    shingles: Callable[[pa.Array], RaggedArray]
    threshold: Fraction
    part_rows: int = 4096
    part_bytes: int = 8 << 20

    def narrow(self, postings: DataFrame, texts: DataFrame) -> DataFrame:
        """Split each key by connected component of candidates, and drop singleton keys.

        Takes materialized tables of (``key``, ``node``) and (``node``, ``text``). Two similar texts
        that shared a key still share one in the result.
        """
        schema = "node bigint, size bigint, sketch binary"
        sketches = map_batches(texts.select("node", "text"), self._sketches, schema)
        roots = self._families(postings, materialize(sketches, "sketches"))
        members = roots.select(
            explode(array("node", "root")).alias("node"), "root"
        ).distinct()
        rekeyed = postings.join(members.hint("merge"), "node")
        rekeyed = materialize(
            rekeyed.select(xxhash64("key", "root").alias("key"), "node"), "keys"
        )
        shared_keys = (
            rekeyed.groupBy("key").count().filter(col("count") > 1).select("key")
        )
        return broadcast_or_salted_join(
            rekeyed, materialize(shared_keys, "shared"), "key", "node", "inner"
        )

    def _families(self, postings: DataFrame, sketches: DataFrame) -> DataFrame:
        """Return the ``union_find`` components of the pairs that share a key and may be similar.

        Each part is first compared only with itself, which connects nearly all of a large cluster.
        For keys with several parts, rows outside the largest component are then compared with all
        of the key's rows.
        """
        row_bytes = sketches.select(
            "node", (length("sketch") + _ROW_BYTES).alias("bytes")
        )
        rows = materialize(postings.join(row_bytes.hint("merge"), "node"), "weighed")
        hot_keys = rows.groupBy("key").agg(self._part_ct(col("bytes")).alias("part_ct"))
        hot_keys = materialize(hot_keys.filter(col("part_ct") > 1), "crowded")
        part = _part(coalesce("part_ct", lit(1)))
        diagonal_rows = broadcast_or_salted_join(
            rows, hot_keys, "key", "node"
        ).withColumn("tile", xxhash64("key", part))
        roots = union_find(self._links(diagonal_rows, sketches))
        if hot_keys.isEmpty():
            return roots

        labeled = broadcast_or_salted_join(rows, hot_keys, "key", "node", "inner").join(
            roots, "node", "left"
        )
        labeled = materialize(
            labeled.withColumn("root", coalesce("root", "node")), "rooted"
        )
        sizes = labeled.groupBy("key", "root").count()
        largest = sizes.groupBy("key").agg(
            F.max(struct("count", "root"))["root"].alias("main")
        )
        labeled = broadcast_or_salted_join(
            labeled, materialize(largest, "largest"), "key", "node"
        )
        is_residual = col("root") != col("main")
        num_residual_parts = self._part_ct(when(is_residual, col("bytes"))).alias(
            "stray_ct"
        )
        unresolved_keys = materialize(
            labeled.groupBy("key").agg(num_residual_parts).filter("stray_ct > 0"),
            "strays",
        )
        posting_tiles = transform(
            sequence(lit(0), col("stray_ct") - 1),
            lambda other_part: xxhash64("key", other_part, _part(col("part_ct"))),
        )
        residual_tiles = transform(
            sequence(lit(0), col("part_ct") - 1),
            lambda other_part: xxhash64("key", _part(col("stray_ct")), other_part),
        )
        tiles = when(is_residual, array_union(posting_tiles, residual_tiles)).otherwise(
            posting_tiles
        )
        second_pass = broadcast_or_salted_join(
            labeled, unresolved_keys, "key", "node", "inner"
        ).withColumn("tile", explode(tiles))
        return union_find(roots.union(self._links(second_pass, sketches)))

    def _part_ct(self, weight: Column) -> Column:
        return ceil(
            greatest(count(weight) / self.part_rows, F.sum(weight) / self.part_bytes)
        )

    def _links(self, rows: DataFrame, sketches: DataFrame) -> DataFrame:
        """Return a spanning forest of the candidate pairs within each ``tile``.

        A sketch is replicated to many tiles, so tiles are processed in waves to limit disk usage
        to about two copies of all sketches.
        """
        (shuffle_bytes,) = rows.agg(F.sum("bytes")).first()
        num_waves = 1
        if (shuffle_bytes or 0) > _WAVE_BYTES:
            (stored_bytes,) = sketches.agg(F.sum(length("sketch") + _ROW_BYTES)).first()
            num_waves = math.ceil(shuffle_bytes / max(2 * stored_bytes, _WAVE_BYTES))
        forests = []
        for wave in range(num_waves):
            wave_rows = rows.filter(pmod("tile", lit(num_waves)) == wave).select(
                "tile", "node"
            )
            wave_rows = wave_rows.join(sketches.hint("merge"), "node")
            by_tile = wave_rows.repartition("tile").sortWithinPartitions("tile", "size")
            forests.append(
                materialize(map_batches(by_tile, self._forests, FOREST_SCHEMA), "links")
            )
        return reduce(DataFrame.union, forests)

    def _sketches(self, batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            sets = [sorted_set(row) for row in self.shingles(batch["text"]).rows()]
            sizes = np.array([len(shingles) for shingles in sets])
            max_distance = self._most_apart(sizes + self._largest_partner(sizes))
            min_bits = _BITS_PER_DIFFERENCE * max_distance + _SPARE_BITS
            widths = np.maximum(1 << np.ceil(np.log2(min_bits)).astype(np.int64), 64)
            offsets = lengths_to_offsets(widths)
            bit_indices = np.concatenate(sets).view(np.int64) & np.repeat(
                widths - 1, sizes
            )
            flips = np.bincount(
                bit_indices + np.repeat(offsets[:-1], sizes), minlength=offsets[-1]
            )
            sketches = RaggedArray(
                np.packbits(flips.astype(np.uint8) & 1), offsets // 8
            ).to_binary()
            columns = [batch["node"], sizes, sketches.cast(pa.binary())]
            yield pa.record_batch(columns, ["node", "size", "sketch"])

    def _forests(self, batches: Batches) -> Batches:
        """Yield forests for complete tiles, buffering the last tile as it may span batches."""
        pending = None
        for batch in batches:
            rows = batch if pending is None else pa.concat_batches([pending, batch])
            tiles = rows["tile"].to_numpy()
            if last_tile_start := int(np.searchsorted(tiles, tiles[-1])):
                yield self._forest(rows[:last_tile_start])
            pending = rows[last_tile_start:]
        if pending is not None:
            yield self._forest(pending)

    def _forest(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Compare each row with the later rows in its tile that pass the size filter."""
        nodes = rows["node"].to_numpy()
        sizes = rows["size"].to_numpy()
        widths = to_ragged_bytes(rows["sketch"]).lengths // 8
        max_sizes = self._largest_partner(sizes)
        tile_offsets = np.cumsum(mark_run_starts(rows["tile"].to_numpy())) * (
            max_sizes.max() + 1
        )
        ends = np.searchsorted(tile_offsets + sizes, tile_offsets + max_sizes, "right")
        parent = np.arange(len(rows))
        num_candidates = ends - parent - 1
        for width in np.unique(widths[num_candidates > 0]):
            window_ends = np.maximum.accumulate(np.where(widths == width, ends, 0))
            selected = np.flatnonzero(window_ends > np.arange(len(rows)))
            words = _fold_sketches(rows["sketch"].take(selected), width)
            left = np.flatnonzero(widths[selected] == width)
            step = 1
            while len(left := left[num_candidates[selected[left]] >= step]):
                unlinked = left[parent[selected[left]] != parent[selected[left] + step]]
                diff_bits = words.take(unlinked, axis=0) ^ words.take(
                    unlinked + step, axis=0
                )
                first = selected[unlinked]
                second = selected[unlinked] + step
                max_distance = self._most_apart(sizes[first] + sizes[second])
                is_candidate = (
                    np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64)
                    <= max_distance
                )
                parent = union_sets(parent, first[is_candidate], second[is_candidate])
                step += 1
        linked = nodes != nodes[parent]
        return pa.record_batch({"node": nodes[linked], "root": nodes[parent][linked]})

    def _largest_partner(self, size: np.ndarray) -> np.ndarray:
        return size * self.threshold.denominator // self.threshold.numerator

    def _most_apart(self, total_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference of two similar sets, given their total size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return total_size * (denominator - numerator) // (denominator + numerator)


def _part(num_parts: Column) -> Column:
    """Assign a part by hashing both key and node, so a cluster's parts overlap across keys."""
    return pmod(xxhash64("key", "node"), num_parts)


def _fold_sketches(sketches: pa.Array, width: int) -> np.ndarray:
    """XOR-fold sketches of at least ``width`` 64-bit words, as if built at that width."""
    packed = to_ragged_bytes(sketches)
    segments = packed.values.view(np.uint64).reshape(-1, width)
    return np.bitwise_xor.reduceat(segments, packed.offsets[:-1] // (8 * width), axis=0)
