"""Document-level surface features that are largely language-independent."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from sightline.llm.arrays import (
    RaggedArray,
    to_ragged_bytes,
    mark_run_starts,
    shingles,
    hash_words,
)

# Byte classes whose fraction of the text is used as a feature.
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "line_breaks": "\n",
    "stops": ".,;:",
    "exclamations": "!?",
    "brackets": "()[]{}\"'",
    "symbols": "#*$%&@+=~^",
    "separators": "|<>/\\_",
}
FEATURES = (
    *BYTE_CLASSES,
    "marks",
    "log_words",
    "log_word_length",
    "stutter",
    "repeated_pairs",
    "repeated_phrases",
)
_PHRASE_WORDS = 5
_LARGE_BYTE_SHARE = 0.1
_LARGE_WORD_SHARE = 0.25


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, with zeros for null or empty texts.

    Ratios saturate via tanh, so moderately and extremely low-quality texts get similar values.
    """
    data = to_ragged_bytes(texts)
    words = hash_words(texts)
    histograms = np.array([np.bincount(row, minlength=256) for row in data.rows()])
    classes = [*BYTE_CLASSES.values(), string.punctuation]
    byte_counts = np.array(
        [histograms[:, list(chars.encode())].sum(axis=1) for chars in classes]
    )
    repeats_previous = ~mark_run_starts(words.values)
    repeats_previous[words.offsets[:-1][words.lengths > 0]] = False
    repeat_counts = np.array(
        [
            RaggedArray(repeats_previous, words.offsets).sums(),
            _count_duplicates(shingles(words, 2)),
            _count_duplicates(shingles(words, _PHRASE_WORDS)),
        ]
    )
    num_bytes = np.maximum(data.lengths, 1)
    num_words = np.maximum(words.lengths, 1)
    return np.vstack(
        [
            np.tanh(byte_counts / num_bytes / _LARGE_BYTE_SHARE),
            np.log([num_words, num_bytes / num_words]),
            np.tanh(repeat_counts / num_words / _LARGE_WORD_SHARE),
        ]
    ).T


def _count_duplicates(items: RaggedArray) -> list[int]:
    return [np.count_nonzero(np.diff(np.sort(row)) == 0) for row in items.rows()]
