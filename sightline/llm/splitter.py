"""The pre-tokenizer of byte-level BPE as a deterministic transducer.

It cuts text into pieces: runs of letters, of digits or of other marks, each with at most one space
in front; English contractions; white space; and special tokens. Every byte is one symbol, which
includes the little lookahead that the rules need, and each transition says whether a piece opens.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Collection
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from sightline.llm.arrays import RaggedArray

# Contraction suffixes, without the apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# LAST_BLANK and LAST_SPACE directly precede a non-whitespace character. QUOTE_n starts an n-letter
# contraction. INSIDE is a continuation byte of a character or special token.
SYMBOLS = range(10)
(
    LETTER,
    DIGIT,
    OTHER,
    BLANK,
    LAST_BLANK,
    LAST_SPACE,
    QUOTE_1,
    QUOTE_2,
    SPECIAL,
    INSIDE,
) = SYMBOLS
_UNKNOWN = 255

# In SUFFIX_n, n letters of a contraction remain to be read.
STATES = range(8)
START, LETTERS, DIGITS, OTHERS, BLANKS, SPACED, SUFFIX_1, SUFFIX_2 = STATES


def _transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether the symbol starts a pre-token."""
    if symbol == INSIDE:
        return state, False
    if symbol == LETTER and state in (SUFFIX_1, SUFFIX_2):
        return (START if state == SUFFIX_1 else SUFFIX_1), False
    if symbol in (QUOTE_1, QUOTE_2) and state not in (OTHERS, SPACED):
        return (SUFFIX_1 if symbol == QUOTE_1 else SUFFIX_2), True
    if symbol == BLANK:
        return BLANKS, state != BLANKS
    if symbol in (LAST_SPACE, LAST_BLANK, SPECIAL):
        return (SPACED if symbol == LAST_SPACE else START), True
    next_state = {LETTER: LETTERS, DIGIT: DIGITS}.get(symbol, OTHERS)
    return next_state, state not in (next_state, SPACED)


def _build_state_maps(transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Assign an id to every state-to-state map that a sequence of symbols can produce.

    Returns each symbol's map id and a composition table, where ``[second, first]`` is the result
    of applying ``first`` and then ``second``. A constant map has the id of its target state.
    """
    symbol_maps = [tuple(column) for column in transitions.T.tolist()]
    maps = list(
        dict.fromkeys([(state,) * len(STATES) for state in STATES] + symbol_maps)
    )
    for first in maps:
        extended = {tuple(second[state] for state in first) for second in symbol_maps}
        maps.extend(sorted(extended.difference(maps)))
    composed = np.zeros((256, 256), np.uint8)
    for i, first in enumerate(maps):
        for j, second in enumerate(maps):
            composed[j, i] = maps.index(tuple(second[state] for state in first))
    return (
        np.array([maps.index(state_map) for state_map in symbol_maps], np.uint8),
        composed,
    )


class PreTokenizer:
    """Finds pre-token boundaries for a batch of texts."""

    def __init__(self, special_tokens: Collection[bytes]):
        table = np.array(
            [[_transition(state, symbol) for symbol in SYMBOLS] for state in STATES]
        )
        self._targets = table[..., 0]
        self._opens = table[..., 1].astype(bool)
        self._map_of_symbol, self._composed = _build_state_maps(self._targets)
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            b"|".join(map(re.escape, longest_first)) or rb"\A(?!)"
        )
        self._kinds = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)
        self._kind_of_byte = np.full(256, INSIDE, np.uint8)
        self._kind_of_byte[:128] = self._kinds_of(np.arange(128))

    def run(
        self, texts: RaggedArray, entry_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets where a pre-token or text starts, and each text's exit state."""
        symbols = self._symbols(texts)
        non_empty = texts.lengths > 0
        first_idx = texts.offsets[:-1][non_empty]
        last_idx = texts.offsets[1:][non_empty] - 1
        maps = self._map_of_symbol.take(symbols)
        maps[first_idx] = self._targets[entry_states[non_empty], symbols[first_idx]]
        states = self._prefix_scan(maps)
        is_start = self._opens.take(
            np.roll(states, 1) * np.uint8(len(SYMBOLS)) + symbols
        )
        is_start[first_idx] = True
        exit_states = entry_states.copy()
        exit_states[non_empty] = states[last_idx]
        return np.flatnonzero(is_start), exit_states

    def _prefix_scan(self, maps: np.ndarray) -> np.ndarray:
        """Compose each map with all preceding maps in place, doubling the chunk size per level."""
        if len(maps) > 1:
            maps[1::2] = self._prefix_scan(self._compose_pairs(maps))
            maps[2::2] = self._compose_pairs(maps[1:])
        return maps

    def _compose_pairs(self, maps: np.ndarray) -> np.ndarray:
        return self._composed.take(maps[: len(maps) // 2 * 2].view("<u2"))

    def _symbols(self, texts: RaggedArray) -> np.ndarray:
        data = np.append(texts.values, np.zeros(3, np.uint8))
        symbols = self._kind_of_byte.take(data)
        multibyte_starts = np.flatnonzero(data >= 0xC0)
        symbols[multibyte_starts] = self._kinds_of(
            _decode_code_points(data, multibyte_starts)
        )
        for start, end in pairwise(texts.offsets.tolist()):
            for match in self._special.finditer(data.data, start, end):
                symbols[match.start() : match.end()] = INSIDE
                symbols[match.start()] = SPECIAL
        # Lookahead never crosses the end of a text or enters a special token.
        can_look_ahead = symbols != SPECIAL
        can_look_ahead[texts.offsets] = False

        whitespace_idx = np.flatnonzero(symbols == BLANK)
        next_idx = whitespace_idx + _utf8_widths(data[whitespace_idx])
        last_idx = whitespace_idx[
            can_look_ahead[next_idx] & (symbols[next_idx] != BLANK)
        ]
        symbols[last_idx] = np.where(data[last_idx] == ord(" "), LAST_SPACE, LAST_BLANK)

        quote_idx = np.flatnonzero((data == ord("'")) & (symbols == OTHER))
        for suffix in CONTRACTIONS:
            match = quote_idx
            for offset, letter in enumerate(suffix, start=1):
                match = match[
                    (data[match + offset] == letter) & can_look_ahead[match + offset]
                ]
            symbols[match] = QUOTE_1 if len(suffix) == 1 else QUOTE_2
        return symbols[: len(texts.values)]

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        for code_point in set(
            code_points[self._kinds[code_points] == _UNKNOWN].tolist()
        ):
            self._kinds[code_point] = _classify_character(chr(code_point))
        return self._kinds[code_points]


def _classify_character(character: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode version may differ from Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for char_class, example in ((LETTER, "a"), (DIGIT, "1"), (OTHER, "!")):
        if len(split(example + character)) == 1:
            return char_class
    return BLANK


def _utf8_widths(lead_bytes: np.ndarray) -> np.ndarray:
    """Return the UTF-8 sequence length for each lead byte."""
    return (
        np.uint8(1) + (lead_bytes >= 0xC0) + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    )


def _decode_code_points(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the multibyte UTF-8 characters that begin at ``starts``."""
    widths = _utf8_widths(data[starts])
    code_points = (data[starts] & (0x7F >> widths)).astype(np.int64)
    for offset in (1, 2, 3):
        extended = code_points << 6 | data[starts + offset] & 0x3F
        code_points = np.where(offset < widths, extended, code_points)
    return code_points
