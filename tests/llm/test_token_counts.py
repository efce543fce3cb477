"""Tests comparing the compiled tokenizer with the ``tokenizers`` library."""

import json
import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import BPE

from sightline.llm.arrays import to_ragged_bytes
from sightline.llm.merger import BpeMerger
from sightline.llm.queries import token_counts
from sightline.llm.splitter import START
from sightline.llm.token_counts import count_tokens
from sightline.llm.tokenizer import Tokenizer
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    library_tokenizer,
    prose,
    read_table_rows,
)

# Fragments that exercise the pre-tokenization rules.
FRAGMENTS = [
    *("a", "e", "l", "S", "the", "ing", "é", "日本", "́", "1", "00", "Ⅷ"),
    *("'", "'s", "'re", "'ll", "!", "-", "=", ".", "😀", "\0", "\x1c"),
    *(" ", "\n", "\t", "\x85", "\xa0", "　", "<|endoftext|>", "<|", "endoftext|>"),
]
repeated_fragments = st.builds(
    str.__mul__, st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 17])
)
texts = st.lists(repeated_fragments | st.text(max_size=4), max_size=12).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer(json.loads(library_tokenizer().to_str()))


@settings(deadline=None, max_examples=200, database=None)
@given(batch=st.lists(texts, min_size=1, max_size=30))
def test_token_ids_and_counts_match_reference(tokenizer, batch):
    expected = [reference_token_ids(text) for text in batch]
    assert [
        row.tolist() for row in tokenizer.encode(pa.array(batch)).rows()
    ] == expected
    _, counts = tokenizer.count(pa.array(batch), np.full(len(batch), START))
    assert counts.tolist() == [len(ids) for ids in expected]


@settings(deadline=None, max_examples=100, database=None)
@given(text=texts, size=st.sampled_from([1, 5, 40]))
def test_chunk_state_maps_compose_to_total_token_count(tokenizer, text, size):
    state, total = START, 0
    for chunk in tokenizer.chunks(text.encode(), size):
        exit_states, counts = tokenizer.state_map(chunk)
        state, total = exit_states[state], total + counts[state]
    assert total == len(reference_token_ids(text))


def test_chunk_token_count_depends_on_entry_state(tokenizer):
    assert set(tokenizer.state_map(b"'s")[1].tolist()) == {1, 2}


def test_overlapping_merges_match_reference_after_state_eviction():
    rules = [("a", "a"), ("a", "b"), ("b", "a"), ("aa", "aa"), ("ab", "a"), ("b", "ab")]
    vocab = {token: n for n, token in enumerate(["a", "b", *map("".join, rules)])}
    merges = [(left.encode(), right.encode()) for left, right in rules]
    merger = BpeMerger(
        {token.encode(): n for token, n in vocab.items()}, merges, max_states=3
    )
    for length in range(1, 11):
        words = ["".join(letters) for letters in product("ab", repeat=length)]
        expected = [
            [token.id for token in BPE(vocab, rules).tokenize(word)] for word in words
        ]
        assert [
            row.tolist()
            for row in merger.encode(to_ragged_bytes(pa.array(words))).rows()
        ] == expected


def test_rejects_unsupported_tokenizer_spec():
    spec = json.loads(library_tokenizer().to_str()) | {
        "normalizer": {"type": "Lowercase"}
    }
    with pytest.raises(ValueError, match="byte-level BPE"):
        Tokenizer(spec)


@pytest.mark.parametrize(("chunk_bytes", "words"), [(7, 60), (32_768, 250_000)])
def test_counts_tokens_in_edge_case_rows(spark, chunk_bytes, words):
    rng = random.Random(1)
    fuzz_text = "".join(rng.choices(FRAGMENTS, k=400))
    rows = [
        (1, None),
        (2, ""),
        (None, "it's"),
        (3, fuzz_text),
        (3, fuzz_text),
        (3, "other"),
    ]
    rows += [(4, prose(rng, words)), (5, "a" * words), (6, "x<|endoftext|>y")]
    counts_df = count_tokens(documents(spark, rows), chunk_bytes=chunk_bytes)
    expected = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(text)))
        for doc_id, text in rows
    ]
    assert Counter(map(tuple, counts_df.drop("running_tokens").collect())) == Counter(
        expected
    )


def test_returns_running_token_total_per_chunk(spark):
    (row,) = count_tokens(
        documents(spark, [(1, " word" * 11)]), chunk_bytes=5
    ).collect()
    assert row.running_tokens == list(range(1, 12))


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, [])).collect() == []


def test_stored_corpus_token_counts_match_reference(spark, medium_dir):
    expected_counts = {
        d["doc_id"]: len(reference_token_ids(d["text"]))
        for d in read_table_rows(medium_dir, "documents")
    }
    actual = {
        r.doc_id: (r.n_tokens, r.over_limit)
        for r in token_counts(spark, medium_dir).collect()
    }
    assert actual == {
        doc_id: (count, count > 1024) for doc_id, count in expected_counts.items()
    }
