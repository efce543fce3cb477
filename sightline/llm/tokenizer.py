"""A byte-level BPE tokenizer file, compiled into a cascade of two deterministic transducers."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from sightline.llm.arrays import SLICE_BYTES, RaggedArray, to_ragged_bytes
from sightline.llm.merger import BpeMerger
from sightline.llm.splitter import CONTRACTIONS, START, STATES, PreTokenizer

DEFAULT_FILE = "byte_bpe_50k.json"
MAX_FILE_BYTES = 64 << 20
# Runs from different entry states usually converge within this many bytes.
_LEAD_BYTES = 16
# The ideographic space is the highest whitespace code point.
_MAX_WHITESPACE_CODE_POINT = 0x3000


def distribute_tokenizer(
    spark: SparkSession, path: str | None = None
) -> Callable[[], Tokenizer]:
    """Broadcast a tokenizer file and return a function that tasks call to get the tokenizer.

    ``path`` defaults to ``DEFAULT_FILE`` in the ``TOKENIZER_DIR`` directory. A file that cannot be
    compiled is rejected on the driver, before any task starts.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{file} is too large for a tokenizer")
    source = file.read_bytes()
    _get_cached_tokenizer(source)
    broadcast_source = spark.sparkContext.broadcast(source)
    return lambda: _get_cached_tokenizer(broadcast_source.value)


@lru_cache(maxsize=1)
def _get_cached_tokenizer(source: bytes) -> Tokenizer:
    """Return a tokenizer cached per process, so tasks reuse its compiled transitions."""
    return Tokenizer(json.loads(source))


class Tokenizer:
    """Produces the same tokens as the tokenizers library with ``add_special_tokens=False``."""

    def __init__(self, spec: dict):
        _check_supported(spec)
        alphabet = _byte_alphabet()

        def to_bytes(token: str) -> bytes:
            return token.translate(alphabet).encode("latin-1")

        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        vocabulary = spec["model"]["vocab"]
        merges = spec["model"]["merges"]
        rules = (rule.split(" ") if isinstance(rule, str) else rule for rule in merges)
        ids = {
            to_bytes(token): id_
            for token, id_ in vocabulary.items()
            if token not in added_tokens
        }
        self._special = {token.encode(): id_ for token, id_ in added_tokens.items()}
        self._merger = BpeMerger(
            ids | self._special, [(to_bytes(a), to_bytes(b)) for a, b in rules]
        )
        self._splitter = PreTokenizer(self._special)
        self._bound = _find_unsplittable_pairs(
            [*ids, *self._special, *(b"'" + suffix for suffix in CONTRACTIONS)]
        )

    def count(
        self, texts: pa.Array, entry_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's exit state and token count, given its entry state."""
        distinct, pre_tokens, exit_states = self._pieces(texts, entry_states)
        counts = self._merger.count(to_ragged_bytes(distinct))
        counts[self._special_places(distinct).drop_null().to_numpy()] = 1
        return (
            exit_states,
            RaggedArray(counts[pre_tokens.values], pre_tokens.offsets).sums(),
        )

    def state_map(self, chunk: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Run ``count`` on a chunk from every entry state, deduplicating runs that converge."""
        split_at = self._next_cut(chunk, _LEAD_BYTES)
        mid_states, head_counts = self.count(
            pa.array([chunk[:split_at]] * len(STATES)), np.array(STATES)
        )
        unique_states, inverse = np.unique(mid_states, return_inverse=True)
        exit_states, tail_counts = self.count(
            pa.array([chunk[split_at:]] * len(unique_states)), unique_states
        )
        return exit_states[inverse], head_counts + tail_counts[inverse]

    def chunks(self, text: bytes, chunk_bytes: int) -> Iterator[bytes]:
        """Split a text after every ``chunk_bytes`` bytes, at the next offset no token can span.

        Each chunk then depends on earlier chunks only through the pre-tokenizer state.
        """
        start = 0
        while start < len(text):
            end = self._next_cut(text, start + chunk_bytes)
            yield text[start:end]
            start = end

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text in a slice as little-endian 32-bit token ids."""
        if len(texts) > 1:
            return self._encode(texts, np.full(len(texts), START))[1]
        state = np.array([START])
        parts = [np.zeros(0, "<u4")]
        for chunk in self.chunks(to_ragged_bytes(texts).values.tobytes(), SLICE_BYTES):
            state, ids = self._encode(pa.array([chunk]), state)
            parts.append(ids.values)
        return RaggedArray(np.concatenate(parts), np.array([0, sum(map(len, parts))]))

    def _encode(
        self, texts: pa.Array, entry_states: np.ndarray
    ) -> tuple[np.ndarray, RaggedArray]:
        distinct, pre_tokens, exit_states = self._pieces(texts, entry_states)
        encoding_indices = np.arange(len(distinct))
        for i, position in enumerate(self._special_places(distinct).to_pylist()):
            if position is not None:
                encoding_indices[position] = len(distinct) + i
        special_ids = [id_.to_bytes(4, "little") for id_ in self._special.values()]
        bpe_ids = self._merger.encode(to_ragged_bytes(distinct)).to_binary()
        encodings = pa.concat_arrays(
            [bpe_ids, pa.array(special_ids, pa.large_binary())]
        )
        ids = to_ragged_bytes(encodings.take(encoding_indices[pre_tokens.values]))
        return exit_states, RaggedArray(
            ids.values.view("<u4"), ids.offsets[pre_tokens.offsets] // 4
        )

    def _pieces(
        self, texts: pa.Array, entry_states: np.ndarray
    ) -> tuple[pa.Array, RaggedArray, np.ndarray]:
        """Return the distinct pre-tokens, each text's indices into them, and the exit states."""
        data = to_ragged_bytes(texts)
        starts, exit_states = self._splitter.run(data, entry_states)
        pre_tokens = RaggedArray(data.values, np.append(starts, len(data.values)))
        encoded = pre_tokens.to_binary().dictionary_encode()
        by_text = RaggedArray(
            encoded.indices.to_numpy(), np.searchsorted(starts, data.offsets)
        )
        return encoded.dictionary, by_text, exit_states

    def _special_places(self, pre_tokens: pa.Array) -> pa.Array:
        """Return each special token's index in ``pre_tokens``, or null if it is absent."""
        special_tokens = pa.array(list(self._special), pa.large_binary())
        match_indices = pc.indices_nonzero(pc.is_in(pre_tokens, special_tokens))
        return match_indices.take(
            pc.index_in(special_tokens, pre_tokens.take(match_indices))
        )

    def _next_cut(self, text: bytes, position: int) -> int:
        while position < len(text) and self._bound[text[position - 1], text[position]]:
            position += 1
        return min(position, len(text))


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type", "BPE") != "BPE"
        or any(map(model.get, model_options))
        or spec.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers can be compiled")


def _byte_alphabet() -> dict[int, int]:
    """Map a tokenizer file's placeholder characters (U+0100 onward) back to unprintable bytes."""
    unprintable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(unprintable, start=0x100))


def _find_unsplittable_pairs(tokens: list[bytes]) -> np.ndarray:
    """Return a mask of the byte pairs that a chunk boundary must not separate.

    A pair is unsplittable if its bytes are adjacent in one of ``tokens`` or within a character, or
    if the first may end a whitespace character, whose handling depends on what follows.
    """
    unsplittable = np.zeros((256, 256), bool)
    left_bytes = np.frombuffer(b"".join(token[:-1] for token in tokens), np.uint8)
    right_bytes = np.frombuffer(b"".join(token[1:] for token in tokens), np.uint8)
    unsplittable[left_bytes, right_bytes] = True
    unsplittable[:, 0x80:0xC0] = True
    whitespace = filter(str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1)))
    unsplittable[[char.encode()[-1] for char in whitespace]] = True
    return unsplittable
