"""Byte-pair encoding (BPE) using dynamic programming over prefixes.

A token sequence is the encoding of a word if and only if every adjacent pair is compatible: encoding the
pair on its own yields the same two tokens. A prefix's encoding is therefore that of a shorter prefix plus
one token, the only one ending there that is compatible with the shorter prefix's last token. Storing that
token and a token count per prefix gives the encodings of all prefixes in a single pass.

A byte at the end of a word is a different symbol from the same byte inside it. Each prefix therefore has
an *open* encoding, which longer prefixes extend, and a *closed* encoding, used if the word ends there.
"""

from collections.abc import Mapping
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd

from tableguard.llm.blocks import lengths_to_offsets

# Symbols 0-255 are bytes and 256-511 are end-of-word bytes. Merged tokens follow, ordered by merge rank.
_WORD_END, _SYMBOLS = 256, 512
_NO_TOKEN = -1


class PrefixState(NamedTuple):
    """State for incrementally encoding a word one byte at a time."""

    state: int = 0
    # (last token, token count) for the open encodings of the most recent prefixes, longest first.
    recent: tuple[tuple[int, int], ...] = ((_NO_TOKEN, 0),)
    n_tokens: int = 0


class Vocabulary:
    """Merge rules of a byte-level BPE model with end-of-word markers, and an Aho-Corasick automaton over its tokens."""

    def __init__(self, model: Mapping) -> None:
        alphabet = _byte_alphabet()
        names = alphabet + [name + model["end_of_word_suffix"] for name in alphabet]
        names += [left + right for left, right in model["merges"]]
        token_by_name = {name: token for token, name in enumerate(names)}
        merge_pairs = [(symbol, symbol) for symbol in range(_SYMBOLS)]
        merge_pairs += [
            (token_by_name[left], token_by_name[right])
            for left, right in model["merges"]
        ]
        if len(token_by_name) < len(names) or any(
            max(pair) > token for token, pair in enumerate(merge_pairs)
        ):
            raise ValueError(
                "each token must come from exactly one merge, of tokens that precede it"
            )
        patterns = [chr(symbol) for symbol in range(_SYMBOLS)]
        for left, right in merge_pairs[_SYMBOLS:]:
            patterns.append(patterns[left] + patterns[right])

        self.ids = np.array([model["vocab"][name] for name in names], "<u4")
        self.sizes = np.array([len(pattern) for pattern in patterns])
        self._left, self._right = np.array(merge_pairs).T.copy()
        self._merges = pd.Index((self._left * len(names) + self._right)[_SYMBOLS:])

        # Exclude unreachable tokens, whose own bytes encode differently because an earlier merge takes priority.
        reachable = self._stay_apart(
            self._left, self._right, np.arange(len(names))
        ).tolist()
        for token, (left, right) in enumerate(merge_pairs):
            reachable[token] = reachable[token] and reachable[left] and reachable[right]
        self._build_automaton(
            {
                pattern: token
                for token, pattern in enumerate(patterns)
                if reachable[token]
            }
        )

    def _build_automaton(self, tokens: Mapping[str, int]) -> None:
        prefixes = sorted(
            {pattern[:end] for pattern in tokens for end in range(len(pattern) + 1)},
            key=len,
        )
        state_by_prefix = {prefix: state for state, prefix in enumerate(prefixes)}
        edges = [-1]
        failure_links = [0]
        longest_match = [_NO_TOKEN]
        self._shorter = np.full(len(self.ids), _NO_TOKEN)
        for prefix in prefixes[1:]:
            suffix = prefix[1:]
            while suffix not in state_by_prefix:
                suffix = suffix[1:]
            edges.append(state_by_prefix[prefix[:-1]] * _SYMBOLS + ord(prefix[-1]))
            failure_links.append(state_by_prefix[suffix])
            longest_match.append(
                tokens.get(prefix, longest_match[state_by_prefix[suffix]])
            )
            if prefix in tokens:
                self._shorter[tokens[prefix]] = longest_match[state_by_prefix[suffix]]
        self._edges, self._fallback, self._longest = (
            pd.Index(edges),
            np.array(failure_links),
            np.array(longest_match),
        )

    def follow(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next automaton state for each pair of state and symbol."""
        next_states = np.empty(len(states), np.int64)
        rows = np.arange(len(states))
        while len(rows):
            next_states[rows] = targets = self._edges.get_indexer(
                states * _SYMBOLS + symbols[rows]
            )
            rows = rows[targets < 0]
            states = self._fallback[states[targets < 0]]
        return next_states

    def last_tokens(self, states: np.ndarray, get_previous_tokens) -> np.ndarray:
        """Return the token ending at each state that is compatible with ``get_previous_tokens(rows, token_sizes)``."""
        candidates = self._longest[states]
        rows = np.arange(len(states))
        while len(rows := rows[self._shorter[candidates[rows]] != _NO_TOKEN]):
            previous_tokens = get_previous_tokens(rows, self.sizes[candidates[rows]])
            rows = rows[previous_tokens != _NO_TOKEN]
            previous_tokens = previous_tokens[previous_tokens != _NO_TOKEN]
            rows = rows[
                ~self._stay_apart(previous_tokens, candidates[rows], len(self.ids))
            ]
            candidates[rows] = self._shorter[candidates[rows]]
        return candidates

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray | int
    ) -> np.ndarray:
        """Return a mask of the compatible token pairs.

        Undo each pair's merges in reverse order, checking for a higher-priority merge across the token boundary.
        """
        compatible = np.ones(len(left), bool)
        rows = np.arange(len(left))
        while len(rows):
            merge_ranks = self._merges.get_indexer(left * len(self.ids) + right)
            crosses_boundary = (merge_ranks >= 0) & (
                merge_ranks + _SYMBOLS < rank_limit
            )
            compatible[rows[crosses_boundary]] = False
            unresolved = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left, right) >= _SYMBOLS)
            )
            rows = rows[unresolved]
            left = left[unresolved]
            right = right[unresolved]
            rank_limit = np.maximum(left, right + 1)
            undo_left = left > right
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return compatible

    def extend(self, prefix: PrefixState, byte: int) -> PrefixState:
        """Extend a single prefix by one byte, in time and space independent of its length."""
        state, token, count = self._step(prefix, byte)
        _, _, closed_count = self._step(prefix, byte + _WORD_END)
        return PrefixState(
            state, ((token, count), *prefix.recent[: self._plain.reach]), closed_count
        )

    def _step(self, prefix: PrefixState, symbol: int) -> tuple[int, int, int]:
        tables, state = self._plain, prefix.state
        while (next_state := tables.edges.get(state * _SYMBOLS + symbol)) is None:
            state = tables.fallback[state]
        token = tables.longest[next_state]
        while True:
            previous_token, count = prefix.recent[tables.sizes[token] - 1]
            if previous_token == _NO_TOKEN or tables.stay_apart(previous_token, token):
                return next_state, token, count + 1
            token = tables.shorter[token]

    @cached_property
    def _plain(self) -> "_PlainTables":
        arrays = (
            self._fallback,
            self._longest,
            self._shorter,
            self.sizes,
            self._left,
            self._right,
        )
        edges = {edge: state for state, edge in enumerate(self._edges.tolist())}
        merges = {
            pair: token for token, pair in enumerate(self._merges.tolist(), _SYMBOLS)
        }
        return _PlainTables(
            int(self.sizes.max()), edges, merges, *map(memoryview, arrays)
        )


class _PlainTables(NamedTuple):
    """Vocabulary lookup tables stored as dicts and memoryviews for fast scalar access."""

    reach: int
    edges: dict[int, int]
    merges: dict[int, int]
    fallback: memoryview
    longest: memoryview
    shorter: memoryview
    sizes: memoryview
    left: memoryview
    right: memoryview

    def stay_apart(self, left: int, right: int) -> bool:
        rank_limit = n_tokens = len(self.sizes)
        while self.merges.get(left * n_tokens + right, rank_limit) >= rank_limit:
            if max(left, right) < _SYMBOLS:
                return True
            rank_limit = max(left, right + 1)
            left, right = (
                (self.right[left], right) if left > right else (left, self.left[right])
            )
        return False


class PrefixTable:
    """Dynamic programming table for a batch of words, filled one byte position at a time.

    The words, given as bytes and offsets, must be sorted and non-empty. Adjacent words with a common
    prefix then share its entry, so each distinct prefix is computed once. Entry 0 is the empty prefix.
    """

    def __init__(
        self, vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._vocabulary = vocabulary
        self._data = data
        self._ends = offsets[1:] - 1
        self._entry_at = np.zeros(len(data), np.int32)
        # Per entry: end position in the data, length, automaton state, and the open encoding's last token and count.
        self._place, self._length, self._state, self._token, self._count = np.zeros(
            (5, len(data) + 1), np.int32
        )
        self._token[0], self._n_entries = _NO_TOKEN, 1

        positions = offsets[:-1]
        ends = offsets[1:]
        parents = np.zeros(len(offsets) - 1, np.int64)
        while len(positions):
            is_new = np.diff(parents * _SYMBOLS + data[positions], prepend=-1) != 0
            self._entry_at[positions] = entries = (
                self._n_entries - 1 + np.cumsum(is_new)
            )
            self._solve(entries[is_new], parents[is_new], positions[is_new])
            has_next = positions + 1 < ends
            positions = positions[has_next] + 1
            ends = ends[has_next]
            parents = entries[has_next]

    def _solve(
        self, entries: np.ndarray, parents: np.ndarray, positions: np.ndarray
    ) -> None:
        self._n_entries += len(entries)
        self._place[entries], self._length[entries] = (
            positions,
            self._length[parents] + 1,
        )
        self._state[entries], tokens = self._last_tokens(entries, 0)
        self._token[entries], self._count[entries] = (
            tokens,
            self._count[self._without(entries, tokens)] + 1,
        )

    def _last_tokens(
        self, entries: np.ndarray, symbol_offset: int
    ) -> tuple[np.ndarray, np.ndarray]:
        def get_previous_tokens(
            rows: np.ndarray, token_sizes: np.ndarray
        ) -> np.ndarray:
            return self._token[self._shortened(entries[rows], token_sizes)].astype(
                np.int64
            )

        symbols = self._data[self._place[entries]].astype(np.int64) + symbol_offset
        states = self._vocabulary.follow(
            self._state[self._shortened(entries, 1)].astype(np.int64), symbols
        )
        return states, self._vocabulary.last_tokens(states, get_previous_tokens)

    def _shortened(self, entries: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
        return self._entry_at[self._place[entries] - n_bytes] * (
            self._length[entries] > n_bytes
        )

    def _without(self, entries: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return self._shortened(entries, self._vocabulary.sizes[tokens])

    def counts(self) -> np.ndarray:
        """Return, for each byte, the token count of its word truncated after that byte."""
        entries = np.arange(1, self._n_entries)
        _, final_tokens = self._last_tokens(entries, _WORD_END)
        return (self._count[self._without(entries, final_tokens)] + 1)[
            self._entry_at - 1
        ]

    def encodings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all words and the per-word offsets, backtracking from the end of each word."""
        entries = self._entry_at[self._ends]
        _, tokens = self._last_tokens(entries, _WORD_END)
        offsets = lengths_to_offsets(self._count[self._without(entries, tokens)] + 1)
        ids = np.empty(offsets[-1], "<u4")
        write_positions = offsets[1:] - 1
        while len(entries):
            ids[write_positions] = self._vocabulary.ids[tokens]
            entries = self._without(entries, tokens)
            write_positions = write_positions[entries > 0] - 1
            entries = entries[entries > 0]
            tokens = self._token[entries]
        return ids, offsets


def _byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode mapping: visible bytes map to themselves, the rest to code points from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]
