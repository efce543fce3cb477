"""Corpus-wide removal of exact and near-duplicate lines using MinHash LSH."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    octet_length,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from sightline.llm.arrays import RaggedArray, character_shingles, mix_bits
from sightline.llm.joins import distinct_semi_join, broadcast_or_salted_join
from sightline.llm.postings import build_shared_postings
from sightline.llm.screening import SimilarityPrefilter
from sightline.llm.tiles import TiledJaccardJoin, as_fraction, pair_blocks
from sightline.sources.workspace import keeps_only_result, materialize, temporary_table

_EMPTY_SENTINEL = np.uint32(2**32 - 1)
# A sketch uses about one bit per byte of text.
_SKETCHES_PER_TEXT = 8


@dataclass(frozen=True)
class MinHash:
    """MinHash signatures of ``bands * rows`` values over shingles of ``chars`` characters.

    Two lines of similarity s share a band with probability 1 - (1 - s ** rows) ** bands: by
    default 99.2% at 0.8 and 99.95% at 0.85.
    """

    chars: int = 5
    bands: int = 16
    rows: int = 6

    def band_keys(self, lines: pa.Array) -> RaggedArray:
        """Return one LSH key per band for each line. Lines must be non-empty."""
        signatures = self.signatures(lines).reshape(len(lines), self.rows, self.bands)
        multipliers = mix_bits(
            np.arange(1, self.rows + self.bands + 1, dtype=np.uint64)
        )
        keys = np.tile(multipliers[self.rows :], (len(lines), 1))
        for row in range(self.rows):
            keys += signatures[:, row] * multipliers[row]
        return RaggedArray(
            mix_bits(keys.ravel()), np.arange(len(lines) + 1) * self.bands
        )

    def signatures(self, lines: pa.Array) -> np.ndarray:
        """Compute one-permutation MinHash with optimal densification (Shrivastava, 2017).

        Each shingle is hashed once into a signature bin, and each bin keeps its minimum hash.
        An empty bin copies the first non-empty bin in its own random probe sequence.
        """
        num_bins = self.bands * self.rows
        shingles = character_shingles(lines, self.chars)
        hash_halves = shingles.values.view(np.uint32)
        bins = (hash_halves[1::2] >> np.uint32(12)) * np.uint32(num_bins) >> np.uint32(
            20
        )
        flat_idx = np.repeat(np.arange(len(lines)) * num_bins, shingles.lengths) + bins
        min_hashes = np.full(len(lines) * num_bins, _EMPTY_SENTINEL)
        np.minimum.at(min_hashes, flat_idx, hash_halves[::2] >> np.uint32(1))

        signatures = min_hashes.copy()
        empty_idx = np.flatnonzero(min_hashes == _EMPTY_SENTINEL)
        empty_bins = empty_idx % num_bins
        probe_hashes = mix_bits(
            np.arange(1, num_bins**2 + 1, dtype=np.uint64)
        ).reshape(num_bins, num_bins)
        for probe_offsets in np.argsort(probe_hashes, axis=0) - np.arange(num_bins):
            signatures[empty_idx] = probed_values = min_hashes[
                empty_idx + probe_offsets[empty_bins]
            ]
            still_empty = np.flatnonzero(probed_values == _EMPTY_SENTINEL)
            empty_idx = empty_idx[still_empty]
            empty_bins = empty_bins[still_empty]
        return signatures.reshape(len(lines), num_bins)


def dedup_lines(
    documents: DataFrame,
    threshold: float = 0.8,
    minhash: MinHash = MinHash(),
    part_rows: int = 512,
) -> DataFrame:
    """Deduplicate lines across the corpus, keeping one line per near-duplicate cluster.

    Text is split on ``\\n``. Lines that share a MinHash band match if the Jaccard similarity of
    their character shingles is at least ``threshold``: a ``SimilarityPrefilter`` prunes pairs that
    cannot reach it, and the rest are compared exactly. Union-find groups matches into connected
    components, each of which keeps its first line by ``doc_id`` and position. Lines are identified
    by a 64-bit hash.

    Returns every input row with its ``text`` cleaned, ``n_lines`` (excluding blank lines) and
    ``n_removed``; these overwrite columns of the same name, and other columns pass through. Blank
    lines are always kept, null text stays null, and a line shorter than a shingle matches only
    exact duplicates. Null ids sort first. Rows with the same id and text count as one document and
    get the same result. Empty input produces empty output.
    """
    retained_df = _surviving_lines(documents, threshold, minhash, part_rows)
    keyed_df = documents.select(
        _document_key().alias("document"), struct("*").alias("row")
    )
    joined_df = keyed_df.join(retained_df.hint("merge"), "document", "left")
    lines_df = joined_df.select(
        "row",
        coalesce("kept", array()).alias("kept"),
        explode(array(split("row.text", "\n"))).alias("lines"),
    )
    blank_positions = array_compact(
        transform("lines", lambda line, i: when(~_is_non_blank(line), i))
    )
    positions_df = lines_df.withColumn(
        "staying", explode(array(sort_array(concat("kept", blank_positions))))
    )
    num_removed = coalesce(array_size("lines") - array_size("staying"), lit(0)).cast(
        "bigint"
    )
    cleaned_text = array_join(transform("staying", lambda i: col("lines")[i]), "\n")
    cleaned_row = (
        col("row")
        .withField("text", cleaned_text)
        .withField("n_lines", num_removed + size("kept"))
        .withField("n_removed", num_removed)
    )
    return positions_df.select(cleaned_row.alias("row")).select("row.*")


@keeps_only_result
def _surviving_lines(
    documents: DataFrame, threshold: float, minhash: MinHash, part_rows: int
) -> DataFrame:
    """Return the ``kept`` line positions for each ``document`` that retains at least one line."""
    exploded_lines = posexplode(split("text", "\n")).alias("position", "text")
    lines_df = documents.select(_document_key().alias("document"), exploded_lines)
    lines_df = lines_df.filter(_is_non_blank(col("text"))).withColumn(
        "node", xxhash64("text")
    )
    occurrences_df = materialize(lines_df.drop("text"), "places")

    postings_df = build_shared_postings(
        lines_df, minhash.band_keys, occurrences_df.count() * minhash.bands
    )
    postings_df = materialize(postings_df, "postings")
    # Random band collisions grow quadratically with corpus size, so prune them before tiling.
    shingle_fn = partial(character_shingles, width=minhash.chars)
    prefilter = SimilarityPrefilter(
        shingle_fn, as_fraction(threshold), _SKETCHES_PER_TEXT * part_rows
    )
    with temporary_table(
        _lookup_node_texts(postings_df, lines_df), "texts"
    ) as candidate_texts_df:
        postings_df = keeps_only_result(prefilter.narrow)(
            postings_df, candidate_texts_df
        )
        texts_df = materialize(
            _lookup_node_texts(postings_df, candidate_texts_df), "texts"
        )
    stat_cols = {"size": octet_length("text"), "needed": lit(1), "copies": lit(1)}
    texts_df = texts_df.withColumns(stat_cols)
    sized_postings_df = postings_df.join(
        texts_df.select("node", "size", "needed"), "node"
    )
    members_df = pair_blocks(materialize(sized_postings_df, "postings"))
    components_df = TiledJaccardJoin(
        shingle_fn, as_fraction(threshold), part_rows
    ).components(members_df, texts_df)

    first_occurrences_df = (
        broadcast_or_salted_join(occurrences_df, components_df, "node", "document")
        .groupBy(coalesce("root", "node"))
        .agg(F.min(struct("document", "position")).alias("first"))
    )
    by_document = first_occurrences_df.select("first.*").groupBy("document")
    return by_document.agg(collect_list("position").alias("kept"))


def _lookup_node_texts(postings_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Look up the ``text`` of each distinct ``node`` in the postings."""
    candidates_df = materialize(postings_df.select("node").distinct(), "candidates")
    return distinct_semi_join(lines_df.select("node", "text"), candidates_df, "node")


def _document_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("digest"))


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")
