"""BPE merge rules implemented as a deterministic finite-state transducer that counts tokens.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is valid
(Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). When a piece is
scanned byte by byte, several tokens can be partially matched, and exactly one ends at each byte. A
state consists of that last token and the set of partial matches. Each transition emits the change
in token count, which is zero or negative when a byte merges with previously counted tokens.

The full transition table would be huge, so transitions are compiled lazily on first use.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cache, lru_cache

import numpy as np

from sightline.llm.arrays import RaggedArray, lengths_to_offsets

# A transition is (target << _COUNT_BITS) + _COUNT_BIAS + token count delta; zero if not compiled.
_COUNT_BITS = 10
_COUNT_MASK = (1 << _COUNT_BITS) - 1
_COUNT_BIAS = 1 << (_COUNT_BITS - 1)
MAX_TOKEN_BYTES = 256
# Below this many remaining pieces, a plain loop is faster than vectorized operations.
_SMALL_BATCH_PIECES = 16

# A partial match: the prefix read so far, a bitmask of the tokens with that prefix that are valid
# here, and the number of previously counted tokens that the match would replace.
Attempt = tuple[bytes, int, int]
State = tuple[bytes, tuple[Attempt, ...]]


class BpeMerger:
    """Encodes pieces or counts their tokens. Resets its state cache once it exceeds ``max_states``."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        max_states: int = 100_000,
    ):
        self._ids = ids
        self._max_states = max_states
        self._tokens = [bytes([byte]) for byte in range(256)]
        self._origin = dict.fromkeys(self._tokens, (-1, b""))
        self._rules = defaultdict(list)
        for rank, (left, right) in enumerate(merges):
            token = left + right
            is_valid = (
                left in self._origin
                and right in self._origin
                and token not in self._origin
            )
            if not is_valid or len(token) > MAX_TOKEN_BYTES:
                raise ValueError(f"merge {rank} is not one that training BPE produces")
            self._origin[token] = rank, right
            self._rules[left].append((rank, right))
            self._tokens.append(token)
        self._tokens.sort()
        self._span = lru_cache(max_states)(self._find_span)
        self._blocked = cache(self._find_blocked)
        self._forget()

    def count(self, pieces: RaggedArray) -> np.ndarray:
        """Return the number of tokens in each piece."""
        return RaggedArray(
            (self._run(pieces) & _COUNT_MASK) - _COUNT_BIAS, pieces.offsets
        ).sums()

    def encode(self, pieces: RaggedArray) -> RaggedArray:
        """Return the token ids of each piece by backtracking from its end, one token at a time."""
        state_ids = self._run(pieces) >> _COUNT_BITS
        is_token_end = np.zeros(len(state_ids), bool)
        starts = pieces.offsets[:-1]
        positions = pieces.offsets[1:] - 1
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self._last_length[state_ids[positions]]
            in_bounds = positions >= starts
            starts = starts[in_bounds]
            positions = positions[in_bounds]
        return RaggedArray(
            self._last_id[state_ids[is_token_end]],
            lengths_to_offsets(is_token_end)[pieces.offsets],
        )

    def _run(self, pieces: RaggedArray) -> np.ndarray:
        """Return the transition at each byte. Pieces advance in lockstep and must be non-empty."""
        if len(self._states) > self._max_states:
            self._forget()
        trace = np.zeros(len(pieces.values), np.int32)
        positions = pieces.offsets[:-1]
        ends = pieces.offsets[1:]
        state_ids = np.zeros(len(positions), np.int32)
        while len(positions) >= _SMALL_BATCH_PIECES:
            flat_idx = state_ids << 8 | pieces.values[positions]
            transitions = self._table.take(flat_idx)
            uncompiled = np.flatnonzero(transitions == 0)
            transitions[uncompiled] = [
                self._transition(*divmod(idx, 256))
                for idx in flat_idx[uncompiled].tolist()
            ]
            trace[positions] = transitions
            active = np.flatnonzero(positions + 1 < ends)
            positions = positions[active] + 1
            ends = ends[active]
            state_ids = transitions[active] >> _COUNT_BITS
        for start, end, state_id in zip(
            positions.tolist(), ends.tolist(), state_ids.tolist()
        ):
            for position, byte in enumerate(pieces.values[start:end].tobytes(), start):
                trace[position] = transition = self._transition(state_id, byte)
                state_id = transition >> _COUNT_BITS
        return trace

    def _transition(self, state_id: int, byte: int) -> int:
        return self._table.item(state_id, byte) or self._compile(state_id, byte)

    def _compile(self, state_id: int, byte: int) -> int:
        last_token, partial_matches = self._states[state_id]
        symbol = bytes([byte])
        extended_matches = [(symbol, self._followers(last_token, symbol), 0)]
        for prefix, candidate_mask, num_replaced in partial_matches:
            span_start, span_mask = self._span(prefix + symbol)
            remaining_mask = (
                candidate_mask >> (span_start - self._span(prefix)[0])
            ) & span_mask
            extended_matches.append((prefix + symbol, remaining_mask, num_replaced))
        ((token, count_delta),) = (
            (prefix, 1 - num_replaced)
            for prefix, candidate_mask, num_replaced in extended_matches
            if candidate_mask & 1 and prefix in self._origin
        )
        active_matches = tuple(
            (prefix, candidate_mask, num_replaced + count_delta)
            for prefix, candidate_mask, num_replaced in extended_matches
            if candidate_mask > (prefix == token)
        )
        transition = (
            (self._number((token, active_matches)) << _COUNT_BITS)
            + _COUNT_BIAS
            + count_delta
        )
        self._table[state_id, byte] = transition
        return transition

    def _number(self, state: State) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            if state_id == len(self._table):
                for table in (self._table, self._last_id, self._last_length):
                    table.resize((state_id + 4096, *table.shape[1:]), refcheck=False)
            self._last_id[state_id], self._last_length[state_id] = self._ids[
                state[0]
            ], len(state[0])
        return state_id

    def _forget(self) -> None:
        self._states: list[State] = [(b"", ())]
        self._numbers: dict[State, int] = {}
        self._table = np.zeros((1, 256), np.int32)
        self._last_id = np.zeros(1, "<u4")
        self._last_length = np.zeros(1, np.int32)

    def _followers(self, token: bytes, symbol: bytes) -> int:
        """Return a bitmask of the tokens that start with ``symbol`` and can follow ``token``.

        A token is excluded if a merge rule would apply across the token boundary before either
        the left token's suffix or the right token's prefix has been merged into a larger token.
        """
        allowed_mask = self._span(symbol)[1]
        parent_rank = len(self._tokens)
        while token:
            for rank, right in self._rules.get(token, ()):
                if rank >= parent_rank:
                    break
                if right[0] == symbol[0]:
                    allowed_mask &= ~self._blocked(right, rank)
            parent_rank, token = self._origin[token]
        return allowed_mask

    def _find_blocked(self, prefix: bytes, rank: int) -> int:
        """Return a bitmask of the tokens whose first subtoken is still ``prefix`` at merge ``rank``."""
        blocked_mask = 1 << (self._span(prefix)[0] - self._span(prefix[:1])[0])
        for rule_rank, right in self._rules.get(prefix, ()):
            if rule_rank >= rank:
                blocked_mask |= self._blocked(prefix + right, 0)
        return blocked_mask

    def _find_span(self, prefix: bytes) -> tuple[int, int]:
        """Return the start index of the sorted tokens with ``prefix`` and a mask with a bit for each."""
        start = bisect_left(self._tokens, prefix)
        end = bisect_left(self._tokens, prefix + b"\xff" * MAX_TOKEN_BYTES, start)
        return start, (1 << (end - start)) - 1
