"""Exact Jaccard self-join of documents on word n-grams, using a blocked sparse matrix product."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)

from sightline.llm import arrays
from sightline.llm.arrays import RaggedArray
from sightline.llm.joins import distinct_semi_join
from sightline.llm.postings import build_shared_postings
from sightline.llm.tasks import (
    PARTIAL_SUM_SCHEMA,
    Batches,
    reduce_partial_sums,
    to_partial_sum_batch,
    map_batches,
)
from sightline.llm.tiles import TiledJaccardJoin, as_fraction, pair_blocks, sorted_set
from sightline.llm.union_find import label_components
from sightline.sources.workspace import keeps_only_result, materialize

# Words are counted in 2 ** _WORD_BITS hash buckets. The counts are only used to order n-grams.
_WORD_BITS = 20
_RARITY_BITS = 12
# Extend prefixes by one n-gram per this many, so a single shared passage does not pass the filter.
_PREFIX_EXTENSION = 16


@dataclass(frozen=True)
class SizeBounds:
    """Prefix filtering bounds derived from set size (Wang, Li and Feng, SIGMOD 2012).

    Two matching sets share at least a ``threshold`` fraction of either set. Under any fixed n-gram
    order, ``needed`` of the shared n-grams therefore fall within the first ``prefix`` of both.
    """

    threshold: Fraction

    def overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap with a matching set, which is also that set's minimum size."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def prefix(self, size: np.ndarray) -> np.ndarray:
        """Return the number of leading n-grams used for candidate generation."""
        return size - self.overlap(size) + self._extension(size)

    def needed(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap between the prefix and any matching set's prefix."""
        return self._extension(self.overlap(size))

    def _extension(self, size: np.ndarray) -> np.ndarray:
        return -(-self.overlap(size) // _PREFIX_EXTENSION)


@keeps_only_result
def jaccard_join(
    documents: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    part_rows: int = 512,
) -> DataFrame:
    """Link all documents with Jaccard similarity >= ``threshold`` on ``words``-word shingles.

    Overlaps are the product of the document-by-n-gram incidence matrix and its transpose. Exact
    duplicates share one matrix row. The product is first computed over each row's rarest n-grams,
    and rows and blocks that fail their ``SizeBounds`` are pruned. The remaining tiles are then
    multiplied in full. There are no false negatives, and common n-grams generate no candidates.

    Returns one row per input row: ``doc_id``, ``node`` (text hash), ``n_shingles``, ``n_links``
    (directly linked rows), ``component_id`` (smallest id in the connected component) and ``kept``.
    Counting links compares all distinct texts in a near-duplicate cluster; with
    ``count_links=False``, ``n_links`` is omitted and each cluster takes roughly linear time. Texts
    and shingles are identified by 64-bit hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``words``
    words is one shingle; a text that is null or has no words is never linked. Rows with null or
    duplicate ids are matched on their own text. Other columns are ignored, and empty input returns
    no rows.
    """
    bounds = SizeBounds(as_fraction(threshold))
    texts = documents.select("doc_id", xxhash64("text").alias("node"), "text")
    doc_stats, word_counts = _profile_texts(texts, words, bounds)
    records = doc_stats.select(
        "doc_id",
        when(col("size") > 0, col("node")).alias("node"),
        col("size").alias("n_shingles"),
    )
    nodes = doc_stats.groupBy("node", "size", "needed").agg(count("*").alias("copies"))
    nodes = materialize(nodes, "rows")

    log_counts = np.ceil(4 * np.log2(word_counts + 1)).astype(np.uint8)
    log_counts_bc = documents.sparkSession.sparkContext.broadcast(log_counts)
    (posting_count,) = doc_stats.agg(F.sum("prefix")).first()
    postings = (
        build_shared_postings(
            texts,
            lambda t: _compute_prefix_keys(t, words, bounds, log_counts_bc.value),
            posting_count or 0,
        )
        .join(nodes.drop("copies"), "node")
        .withColumn("shared_ct", count("*").over(Window.partitionBy("node")))
        .filter(col("shared_ct") >= col("needed"))
    )
    members = pair_blocks(
        materialize(postings.drop("shared_ct"), "postings"), bounds.threshold
    )

    member_texts = distinct_semi_join(texts.drop("doc_id"), members, "node")
    member_texts = materialize(
        member_texts.join(nodes.select("node", "copies"), "node"), "texts"
    )
    tiled_join = TiledJaccardJoin(
        partial(arrays.word_shingles, width=words), bounds.threshold, part_rows
    )
    if count_links:
        return label_components(
            records, "doc_id", tiled_join.all_links(members, member_texts)
        )
    roots = tiled_join.components(members, member_texts)
    endpoints = roots.select(explode(array("node", "root")).alias("node"), "root")
    return label_components(
        records, "doc_id", endpoints.withColumn("links", lit(0))
    ).drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_join`` component, with all its columns.

    Rows with the same id and text are deduplicated, even if they have no words.
    """
    dedup_key = xxhash64("doc_id", "text").alias("identity")
    keyed_docs = documents.select(struct("doc_id", dedup_key).alias("doc_id"), "text")
    labels = jaccard_join(keyed_docs, words, threshold, count_links=False)
    retained_keys = labels.filter("kept").select("doc_id.identity")
    rows = documents.select(dedup_key, struct("*").alias("row")).dropDuplicates(
        ["identity"]
    )
    return rows.join(retained_keys.hint("merge"), "identity", "semi").select("row.*")


def _profile_texts(
    texts: DataFrame, words: int, bounds: SizeBounds
) -> tuple[DataFrame, np.ndarray]:
    """Compute per-document shingle set sizes and bounds, and global word counts, in one pass."""

    def profile(batches: Batches) -> Batches:
        counts = np.zeros(1 << _WORD_BITS)
        document_type = None
        partial_sum_type = to_partial_sum_batch(counts[:1]).to_struct_array().type
        for batch in arrays.split_text_batches(batches):
            hashes = arrays.hash_words(batch["text"])
            np.add.at(counts, _counter_index(hashes.values), 1.0)
            size = np.array(
                [len(sorted_set(row)) for row in arrays.shingles(hashes, words).rows()]
            )
            stats = {
                "size": size,
                "prefix": bounds.prefix(size),
                "needed": bounds.needed(size),
            }
            stats_batch = pa.record_batch(
                {"doc_id": batch["doc_id"], "node": batch["node"]} | stats
            )
            document_type = stats_batch.to_struct_array().type
            columns = [
                stats_batch.to_struct_array(),
                pa.nulls(len(batch), partial_sum_type),
            ]
            yield pa.record_batch(columns, ["document", "counts"])
        if document_type is not None:
            partial_sums = to_partial_sum_batch(counts).to_struct_array()
            columns = [pa.nulls(len(partial_sums), document_type), partial_sums]
            yield pa.record_batch(columns, ["document", "counts"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    doc_schema = (
        f"doc_id {id_type}, node bigint, size bigint, prefix bigint, needed bigint"
    )
    profiled = map_batches(
        texts,
        profile,
        f"document struct<{doc_schema}>, counts struct<{PARTIAL_SUM_SCHEMA}>",
    )
    profiled = materialize(profiled, "profile")
    doc_stats, partial_sums = (
        profiled.dropna(subset=name).select(f"{name}.*") for name in profiled.columns
    )
    return doc_stats, reduce_partial_sums(partial_sums, 1 << _WORD_BITS)


def _counter_index(word_hashes: np.ndarray) -> np.ndarray:
    return (word_hashes >> np.uint64(64 - _WORD_BITS)).view(np.int64)


def _compute_prefix_keys(
    texts: pa.Array, words: int, bounds: SizeBounds, log_counts: np.ndarray
) -> RaggedArray:
    """Return a key for each n-gram in each text's prefix. N-grams of rare words sort first."""
    hashes = arrays.hash_words(texts)
    word_scores = RaggedArray(
        log_counts[_counter_index(hashes.values)].astype(np.uint64), hashes.offsets
    )
    columns, is_valid, offsets = arrays.build_sliding_windows(word_scores, words)
    rank = np.minimum(sum(columns)[is_valid], (1 << _RARITY_BITS) - 1) << np.uint64(
        64 - _RARITY_BITS
    )
    sort_keys = rank | arrays.shingles(hashes, words).values >> np.uint64(_RARITY_BITS)
    key_sets = map(sorted_set, RaggedArray(sort_keys, offsets).rows())
    prefixes = [row[: bounds.prefix(len(row))] for row in key_sets]
    lengths = np.array([len(prefix) for prefix in prefixes])
    return RaggedArray(
        arrays.mix_bits(np.concatenate(prefixes)), arrays.lengths_to_offsets(lengths)
    )
