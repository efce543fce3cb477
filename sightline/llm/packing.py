"""Pack tokenized documents into training sequences using best-fit vector bin packing."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from sightline.llm.arrays import RaggedArray, lengths_to_offsets, split_text_batches
from sightline.llm.tasks import Batches, map_batches, map_groups
from sightline.llm.tokenizer import distribute_tokenizer
from sightline.sources.workspace import materialize

PIECE_COLUMNS = "piece int, start bigint, length bigint, ids binary"


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits for one training sequence.

    ``attention`` limits the sum of squared piece lengths (the cost of attention with per-document
    masking) as a fraction of ``tokens`` squared. ``weights`` sets the relative importance of the
    unused fractions of token, document and attention capacity when choosing a sequence.
    """

    tokens: int = 2048
    documents: int = 128
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)

    def __post_init__(self):
        if (
            min(self.tokens, self.documents) < 1
            or self.attention <= 0
            or min(self.weights) < 0
        ):
            raise ValueError(
                "capacities must be positive and weights must not be negative"
            )


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    tokens: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id``, and split into pieces of at most ``tokens``.

    Every piece except a document's first is exactly ``tokens`` long. Returns ``doc_id``, ``piece``
    (zero-based), ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian
    32-bit integers). Null or empty text yields only ``eos_token_id``. Each row is a separate
    document, even if its id is null or duplicated. Other columns are ignored.
    """
    get_tokenizer = distribute_tokenizer(documents.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            encoded = get_tokenizer().encode(batch["text"])
            token_counts = encoded.lengths + 1
            piece_counts = -(-token_counts // tokens)
            row_idx = np.repeat(np.arange(len(batch)), piece_counts)
            piece_idx = (
                np.arange(len(row_idx)) - lengths_to_offsets(piece_counts)[row_idx]
            )
            ends = (
                token_counts[row_idx] - (piece_counts[row_idx] - 1 - piece_idx) * tokens
            )
            lengths = np.minimum(ends, tokens)
            token_ids = RaggedArray(
                np.insert(encoded.values, encoded.offsets[1:], eos_token_id),
                lengths_to_offsets(lengths),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": token_ids.to_binary().cast(pa.binary()),
                }
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(
        documents.select("doc_id", "text"),
        tokenize_batches,
        f"doc_id {id_type}, {PIECE_COLUMNS}",
    )


def pack_pieces(
    pieces_df: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    shard_pieces: int = 8192,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Each ``length`` must be between 1 and ``capacity.tokens``. Pieces are randomly partitioned into
    shards of about ``shard_pieces``, so all shards have the same length distribution regardless of
    input skew. Each shard is packed best-fit decreasing: a piece goes to the sequence that fits it
    under all three limits with the smallest weighted norm of remaining capacity. Ties go to the
    earlier sequence. A piece that exceeds the attention limit by itself gets its own sequence.

    The two output columns overwrite any of the same name, and other columns pass through.
    """
    pieces_df = pieces_df.drop("sequence_id", "offset")
    indexed_df = pieces_df.select(
        struct("*").alias("row"), monotonically_increasing_id().alias("no")
    )
    materialized_df = materialize(indexed_df, "pieces")
    num_shards = max(1, math.ceil(materialized_df.count() / shard_pieces))
    sharded_df = materialized_df.select(
        "row",
        "row.length",
        xxhash64("no").alias("lot"),
        pmod(xxhash64("no"), lit(num_shards)).alias("shard"),
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        # Sort only the lengths, so the wide rows are returned zero-copy in their original batches.
        order = pc.sort_indices(
            shard, [("length", "descending"), ("lot", "ascending")]
        ).to_numpy()
        assignments = np.empty((2, len(order)), np.int64)
        assignments[:, order] = pack_best_fit(
            shard["length"].take(order).to_pylist(), capacity
        )
        local_ids, offsets = assignments
        sequence_ids = local_ids * num_shards + shard["shard"].to_numpy()
        return pa.table(
            {"row": shard["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = f"{materialized_df.select('row').schema.toDDL()}, sequence_id bigint, offset bigint"
    return map_groups(sharded_df, ["shard"], pack_shard, schema).select(
        "row.*", "sequence_id", "offset"
    )


def pack_best_fit(
    lengths: list[int], capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces best-fit in the given order and return their sequence ids and offsets."""
    if not all(length and 0 < length <= capacity.tokens for length in lengths):
        raise ValueError(f"pieces must have 1 to {capacity.tokens} tokens")
    limits = np.array(
        [capacity.tokens, capacity.documents, capacity.attention * capacity.tokens**2]
    )
    weights = np.array(capacity.weights) / limits**2
    free_capacity = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    first_open = num_sequences = 0
    for piece_idx, length in enumerate(lengths):
        demand = np.array([length, 1, length * length], float)
        residual = free_capacity[:, first_open:num_sequences] - demand[:, None]
        feasible = np.flatnonzero(residual.min(axis=0) >= 0)
        if len(feasible):
            sequence_id = (
                first_open + feasible[np.argmin(weights @ residual[:, feasible] ** 2)]
            )
        else:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        sequence_ids[piece_idx], offsets[piece_idx] = (
            sequence_id,
            capacity.tokens - free_capacity[0, sequence_id],
        )
        free_capacity[:, sequence_id] -= demand
        while first_open < num_sequences and free_capacity[0, first_open] == 0:
            first_open += 1
    return sequence_ids, offsets


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus ``doc_ids`` and ``lengths`` for masking."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences_df.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )
