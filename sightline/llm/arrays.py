"""Texts, words and shingles as flat arrays, for work inside a task.

A batch of variable-length rows is held as one array of ``values`` and the ``offsets`` at which
its rows start, with the total length as the last offset.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Text handled at once. Working arrays take some thirty times as much.
SLICE_BYTES = 1 << 20
# The multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class RaggedArray(NamedTuple):
    """Rows of unequal length."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def rows(self) -> list[np.ndarray]:
        """A view of each row."""
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def sums(self) -> np.ndarray:
        """The total of each row."""
        return np.diff(lengths_to_offsets(self.values)[self.offsets])

    def to_binary(self) -> pa.Array:
        """Each row's bytes, without copying them."""
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of rows with these lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def to_ragged_bytes(texts: pa.Array) -> RaggedArray:
    """The bytes of strings or binary values; null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return RaggedArray(values, offsets - offsets[0])


def compute_slice_bounds(texts: pa.Array) -> list[slice]:
    """Runs of rows with at most ``SLICE_BYTES`` of text. A longer text is a run of its own."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    cuts = [0]
    while cuts[-1] < len(texts):
        fitting = np.searchsorted(offsets, offsets[cuts[-1]] + SLICE_BYTES, "right") - 1
        cuts.append(max(int(fitting), cuts[-1] + 1))
    return [slice(start, end) for start, end in pairwise(cuts)]


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``text`` column is small enough to work on."""
    for batch in batches:
        for rows in compute_slice_bounds(batch["text"]):
            yield batch[rows]


def mark_run_starts(*ordered: np.ndarray) -> np.ndarray:
    """Marks the positions at which any of the arrays differs from the position before."""
    marks = np.zeros(len(ordered[0]), bool)
    marks[:1] = True
    for values in ordered:
        marks[1:] |= values[1:] != values[:-1]
    return marks


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values, one to one."""
    mixed = values * _GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def hash_words(texts: pa.Array) -> RaggedArray:
    """A 64-bit hash for each word. Words lie between ASCII white space; A-Z count as a-z."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    coded = parts.flatten().cast(pa.large_binary()).dictionary_encode()
    vocabulary = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
    return RaggedArray(hashes[coded.indices.to_numpy()[is_word]], offsets)


def build_sliding_windows(
    items: RaggedArray, width: int
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Lay out every run of ``width`` consecutive values of a row.

    A shorter row is one window, padded with zeros, and an empty row has none. Returns the first,
    second, ... value of all windows, a mask of those that lie within one row, and their offsets.
    """
    values, lengths = items.values, items.lengths
    missing = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    if missing.any():
        values = np.insert(values, np.repeat(items.offsets[1:], missing), 0)
    ends = np.cumsum(lengths + missing)[lengths > 0]
    within = np.ones(len(values), bool)
    within[(ends[:, None] - np.arange(1, width)).ravel()] = False
    count = max(len(values) - width + 1, 0)
    columns = [values[shift : shift + count] for shift in range(width)]
    return (
        columns,
        within[:count],
        lengths_to_offsets(np.maximum(lengths + missing - width + 1, 0)),
    )


def shingles(items: RaggedArray, width: int) -> RaggedArray:
    """A 64-bit hash for each window of ``window_columns``, repeats included."""
    columns, within, offsets = build_sliding_windows(items, width)
    hashes = columns[0].astype(np.uint64)
    for column in columns[1:]:
        hashes *= _MIX_MULTIPLIER
        hashes += column
    return RaggedArray(mix_bits(hashes[within]), offsets)


def word_shingles(texts: pa.Array, width: int) -> RaggedArray:
    """The shingles of ``width`` words of each text."""
    return shingles(hash_words(texts), width)


def character_shingles(texts: pa.Array, width: int) -> RaggedArray:
    """The shingles of ``width`` code points of each text."""
    joined = str(to_ragged_bytes(texts).values.data, "utf-8")
    # Zero is the padding, so code points start at one.
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4") + np.uint32(1)
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    return shingles(RaggedArray(code_points, lengths_to_offsets(lengths)), width)
