"""Tests for sequence packing: lossless round trips and placement under each capacity limit."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from sightline.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    tokenize_into_pieces,
    pack_pieces,
)
from sightline.llm.queries import packed_pieces
from tests.llm.corpus import documents, reference_token_ids, prose, read_table_rows


def test_best_fit_minimizes_remaining_capacity():
    sequence_ids, offsets = pack_best_fit(
        [8, 7, 6, 3, 4, 2], SequenceCapacity(tokens=10)
    )
    assert (sequence_ids.tolist(), offsets.tolist()) == (
        [0, 1, 2, 1, 2, 0],
        [0, 0, 0, 7, 6, 8],
    )


def test_weights_select_which_remaining_capacity_is_minimized():
    by_tokens, by_attention = (
        pack_best_fit([70, 40, 40, 10], SequenceCapacity(tokens=100, weights=weights))[
            0
        ][-1]
        for weights in [(1, 0, 0), (0, 0, 1)]
    )
    assert (by_tokens, by_attention) == (1, 0)


def test_respects_all_capacity_limits():
    lengths = np.sort(np.random.default_rng(2).integers(1, 101, 500))[::-1]
    sequence_ids, _ = pack_best_fit(
        lengths.tolist(), SequenceCapacity(tokens=100, documents=3, attention=0.4)
    )
    for sequence_id in set(sequence_ids):
        piece_lengths = lengths[sequence_ids == sequence_id]
        assert piece_lengths.sum() <= 100 and len(piece_lengths) <= 3
        assert (piece_lengths**2).sum() <= 4000 or len(piece_lengths) == 1


def test_rejects_oversized_pieces():
    with pytest.raises(ValueError, match="1 to 10 tokens"):
        pack_best_fit([11], SequenceCapacity(tokens=10))


def test_packing_round_trips_edge_case_rows(spark):
    rng = random.Random(3)
    rows = [(n, prose(rng, rng.randrange(60))) for n in range(100)]
    rows += [
        (100, None),
        (101, ""),
        (None, "no id"),
        (102, " a" * 63),
        (103, " a" * 64),
    ]
    rows += [(104, prose(rng, 3000)), *[(105, "repeated row")] * 60]
    pieces = tokenize_into_pieces(documents(spark, rows), tokens=64)
    packed = pack_pieces(
        pieces.withColumn("offset", pieces.start),
        SequenceCapacity(64),
        shard_pieces=100,
    )
    actual = Counter()
    for row in assemble_sequences(packed).collect():
        token_ids = np.frombuffer(row.ids, "<u4")
        assert len(token_ids) == sum(row.lengths) <= 64
        actual.update(
            zip(row.doc_ids, map(tuple, np.split(token_ids, np.cumsum(row.lengths))))
        )
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*reference_token_ids(text), 0]
        expected.update(
            (doc_id, tuple(token_ids[max(end - 64, 0) : end]))
            for end in range(len(token_ids), 0, -64)
        )
    assert actual == expected


def test_long_text_is_encoded_in_chunks(spark):
    text = prose(random.Random(4), 400_000)
    pieces = (
        tokenize_into_pieces(documents(spark, [(1, text)])).orderBy("piece").collect()
    )
    assert (
        b"".join(row.ids for row in pieces)
        == np.array([*reference_token_ids(text), 0], "<u4").tobytes()
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_pieces(tokenize_into_pieces(documents(spark, []))).collect() == []


def test_sample_documents_are_packed_losslessly_and_efficiently(spark, medium_dir):
    tokens_by_doc = {
        d["doc_id"]: [*reference_token_ids(d["text"]), 0]
        for d in read_table_rows(medium_dir, "documents")
    }
    packed_token_counts = Counter()
    sequence_lengths = defaultdict(int)
    for row in packed_pieces(spark, medium_dir).orderBy("offset").collect():
        token_ids = np.array(
            tokens_by_doc[row.doc_id][row.start : row.start + row.length], "<u4"
        )
        assert (row.ids_crc32, row.offset) == (
            zlib.crc32(token_ids),
            sequence_lengths[row.sequence_id],
        )
        sequence_lengths[row.sequence_id] += row.length
        packed_token_counts[row.doc_id] += row.length
    assert packed_token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) <= 2048
    assert len(sequence_lengths) <= 1.005 * math.ceil(
        packed_token_counts.total() / 2048
    )
