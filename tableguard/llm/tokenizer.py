"""Batch tokenization by dynamic programming over prefixes, matching the ``tokenizers`` library's output.

Whitespace is discarded, so a text splits into independent *chunks*, and each distinct chunk in a block
of texts is tokenized once. A chunk splits into *words*: runs of letters, single digits and runs of other
symbols. Plain chunks take a vectorized path. The few whose prefixes split or normalize differently from
the full chunk, such as "they're" or a letter with a combining accent, take a per-chunk fallback path.
"""

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tableguard.llm.blocks import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
)
from tableguard.llm.bpe import PrefixState, PrefixTable, Vocabulary

DEFAULT_VOCABULARY = "word_bpe_49k.json"
# Larger blocks benefit more from chunk deduplication, but need about 20x their size in memory.
BLOCK_BYTES = 6 * 2**20

# The normalizer sequence and split pattern that a supported tokenizer must use.
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Length of the longest contraction. This many leading characters determine how a word can continue.
_HEAD = 3

_UNSEEN, _LETTER, _DIGIT, _SIGN, _IRREGULAR = range(5)
# The vectorized path advances all words one position at a time, so the fallback is faster for longer words.
_LONGEST_PLAIN_WORD = 128


class _TokenizedWords(NamedTuple):
    """Plain chunks split into words, with the prefix table for the distinct words."""

    table: PrefixTable
    # Per word: its index among the distinct words. Per chunk: the offsets of its first word and character.
    distinct: np.ndarray
    first_word: np.ndarray
    first_char: np.ndarray
    # Per character: whether it starts a word, and the index of its last byte in the table.
    starts_word: np.ndarray
    last_byte: np.ndarray


class _ChunkState(NamedTuple):
    """Incremental scan state for a chunk: the current word, plus the token count and word preceding it."""

    settled: int = 0
    head: str = ""
    prefix: PrefixState = PrefixState()
    previous_settled: int = 0
    previous_head: str = ""


class WordTokenizer:
    """A lowercasing BPE tokenizer with an end-of-word suffix, built from a ``tokenizers`` JSON string."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        if not is_word_bpe(config):
            raise ValueError(
                "only lower-casing byte-level BPE with an end-of-word suffix is supported"
            )
        self._definition = definition
        self._vocabulary = Vocabulary(config["model"])
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile(
            "|".join(map(re.escape, special_tokens)) or r"[^\s\S]"
        )

    @cached_property
    def _library(self) -> Tokenizer:
        hf_tokenizer = Tokenizer.from_str(self._definition)
        hf_tokenizer.no_truncation()
        hf_tokenizer.no_padding()
        return hf_tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""

        def encode_batch(words: _TokenizedWords) -> pa.Array:
            ids, offsets = get_bytes_and_offsets(
                to_binary_array(*words.table.encodings()).take(words.distinct)
            )
            return to_binary_array(ids, offsets[words.first_word])

        def encode_chunk(chunk: str) -> bytes:
            return np.array(
                self._library.encode(chunk, add_special_tokens=False).ids, "<u4"
            ).tobytes()

        data, offsets = self._by_chunk(texts, encode_batch, encode_chunk)
        return data.view("<u4"), offsets // 4

    def steps(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the change in prefix token count at each code point, and each text's offset."""

        def batch_deltas(words: _TokenizedWords) -> pa.Array:
            counts = words.table.counts()[words.last_byte]
            deltas = np.where(words.starts_word, counts, np.diff(counts, prepend=0))
            return to_binary_array(_as_signed_bytes(deltas), words.first_char)

        def chunk_deltas(chunk: str) -> bytes:
            return _as_signed_bytes(np.diff(self._counts(chunk))).tobytes()

        data, _ = get_bytes_and_offsets(texts)
        lead = data[data & 0xC0 != 0x80]
        deltas = np.zeros(len(lead), np.int8)
        deltas[(lead != 0x20) & ((lead < 0x09) | (lead > 0x0D))] = self._by_chunk(
            texts, batch_deltas, chunk_deltas
        )[0].view("i1")
        return deltas, lengths_to_offsets(pc.utf8_length(texts).to_numpy())

    def _by_chunk(
        self,
        texts: pa.Array,
        batch_fn: Callable[[_TokenizedWords], pa.Array],
        fallback_fn: Callable[[str], bytes],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute a binary result once per distinct chunk, then concatenate the results for each text."""
        chunk_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = chunk_lists.flatten().dictionary_encode()
        chunks = dict_encoded.dictionary
        is_plain = self._are_plain(dict_encoded.dictionary)
        fallback_results = pa.array(
            map(fallback_fn, chunks.filter(~is_plain).to_pylist()), pa.binary()
        )
        results = pa.concat_arrays(
            [batch_fn(self._solve(chunks.filter(is_plain))), fallback_results]
        )
        result_indices = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        data, offsets = get_bytes_and_offsets(
            results.take(result_indices).take(dict_encoded.indices)
        )
        return data, offsets[chunk_lists.offsets.to_numpy()]

    def _are_plain(self, chunks: pa.Array) -> np.ndarray:
        joined, code_points, bounds = _decode_code_points(chunks)
        is_plain = ~pc.match_substring_regex(chunks, self._special.pattern).to_numpy(
            zero_copy_only=False
        )
        char_types, _ = self._describe(code_points)
        starts = np.flatnonzero(_word_start_mask(char_types, bounds))
        long_words = starts[
            np.diff(starts, append=len(code_points)) > _LONGEST_PLAIN_WORD
        ]
        is_plain[
            np.searchsorted(
                bounds,
                np.append(long_words, np.flatnonzero(char_types == _IRREGULAR)),
                "right",
            )
            - 1
        ] = False
        if not unicodedata.is_normalized("NFC", joined):
            is_plain &= [
                unicodedata.is_normalized("NFC", chunk) for chunk in chunks.to_pylist()
            ]
        return is_plain

    def _solve(self, chunks: pa.Array) -> _TokenizedWords:
        _, code_points, bounds = _decode_code_points(chunks)
        char_types, lowercase = self._describe(code_points)
        starts_word = _word_start_mask(char_types, bounds)
        word_bounds = np.append(np.flatnonzero(starts_word), len(code_points))

        data = np.frombuffer(str(lowercase, "utf-32-le").encode(), np.uint8)
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        words = to_binary_array(data, char_offsets[word_bounds]).dictionary_encode()
        order = pc.sort_indices(words.dictionary).to_numpy()
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        word_ids = rank[words.indices.to_numpy()]

        word_bytes, offsets = get_bytes_and_offsets(words.dictionary.take(order))
        byte_shifts = np.repeat(
            offsets[word_ids] - char_offsets[word_bounds[:-1]], np.diff(word_bounds)
        )
        table = PrefixTable(self._vocabulary, word_bytes, offsets)
        first_word = np.searchsorted(word_bounds, bounds)
        return _TokenizedWords(
            table,
            word_ids,
            first_word,
            bounds,
            starts_word,
            char_offsets[1:] - 1 + byte_shifts,
        )

    @cached_property
    def _characters(self) -> tuple[np.ndarray, np.ndarray]:
        return np.zeros(0x110000, np.uint8), np.zeros(0x110000, "<u4")

    def _describe(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each code point's type and lowercase form, using ``tokenizers`` to match its Unicode version."""
        char_types, lowercase = self._characters
        for cp in np.unique(
            code_points[char_types.take(code_points) == _UNSEEN]
        ).tolist():
            char = self._library.normalizer.normalize_str(chr(cp))
            if len(char) != 1 or char in " '" or unicodedata.category(chr(cp)) == "Cn":
                char_types[cp] = _IRREGULAR
            else:
                char_types[cp] = (
                    _LETTER
                    if self._is_word("a" + char)
                    else _SIGN if self._is_word("!" + char) else _DIGIT
                )
                lowercase[cp] = ord(char)
        return char_types.take(code_points), lowercase.take(code_points)

    @cached_property
    def _is_word(self) -> Callable[[str], bool]:
        pre_tokenize = self._library.pre_tokenizer.pre_tokenize_str
        return lru_cache(2**16)(
            lambda text: [span for _, span in pre_tokenize(text)] == [(0, len(text))]
        )

    def _counts(self, chunk: str) -> list[int]:
        """Count the tokens in every prefix of an arbitrary chunk. An incomplete special token is regular text."""
        counts = [0]

        def extend_counts(end: int) -> None:
            base_count = counts[-1]
            counts.extend(
                base_count + count
                for count in self._ordinary_counts(chunk[len(counts) - 1 : end])
            )

        for special_match in self._special.finditer(chunk):
            extend_counts(special_match.end() - 1)
            counts.append(counts[special_match.start()] + 1)
        extend_counts(len(chunk))
        return counts

    def _ordinary_counts(self, text: str) -> Iterator[int]:
        """Yield prefix token counts, backtracking to the cluster start if a combining mark alters earlier text."""
        normalize = self._library.normalizer.normalize_str
        state = cluster_start_state = _ChunkState()
        cluster = consumed = ""
        for char in text:
            if _starts_cluster(cluster, char):
                cluster_start_state = state
                cluster = ""
                consumed = ""
            cluster += char
            normalized = normalize(cluster)
            if not normalized.startswith(consumed):
                state, consumed = cluster_start_state, ""
            for normalized_char in normalized[len(consumed) :]:
                state = self._read(state, normalized_char)
            consumed = normalized
            yield state.settled + state.prefix.n_tokens

    def _read(self, state: _ChunkState, char: str) -> _ChunkState:
        base_count, head, prefix, prev_base_count, prev_head = state
        if prev_head and self._is_word(contraction := prev_head + head + char):
            base_count = prev_base_count
            head = contraction
            prefix = PrefixState()
            prev_head = ""
            pending = contraction
        elif self._is_word(head + char):
            head, pending = (head + char)[:_HEAD], char
        else:
            prev_base_count, prev_head = base_count, head
            base_count = base_count + prefix.n_tokens
            head = char
            prefix = PrefixState()
            pending = char * self._is_word(char)
        for byte in pending.encode():
            prefix = self._vocabulary.extend(prefix, byte)
        return _ChunkState(base_count, head, prefix, prev_base_count, prev_head)


def is_word_bpe(config: dict) -> bool:
    """Return whether ``WordTokenizer`` supports a parsed ``tokenizers`` config."""
    normalizers = [
        step["type"] for step in (config["normalizer"] or {}).get("normalizers", ())
    ]
    patterns = [
        step.get("pattern")
        for step in (config["pre_tokenizer"] or {}).get("pretokenizers", ())
    ]
    pipeline_matches = normalizers == _NORMALIZERS and patterns == [
        {"Regex": _SPLIT_PATTERN},
        None,
    ]
    return pipeline_matches and bool(config["model"].get("end_of_word_suffix"))


def resolve_tokenizer_path(path: str | None = None) -> Path:
    """Return ``path`` if given, otherwise the default vocabulary file under ``TOKENIZER_DIR``."""
    if path is not None:
        return Path(path)
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def load_tokenizer(path: str | None = None) -> WordTokenizer:
    """Load a tokenizer. It is serialized with the tasks, so executors do not need the file."""
    return WordTokenizer(resolve_tokenizer_path(path).read_text(encoding="utf-8"))


def _decode_code_points(chunks: pa.Array) -> tuple[str, np.ndarray, np.ndarray]:
    joined = str(get_bytes_and_offsets(chunks)[0], "utf-8")
    return (
        joined,
        np.frombuffer(joined.encode("utf-32-le"), "<u4"),
        lengths_to_offsets(pc.utf8_length(chunks).to_numpy()),
    )


def _word_start_mask(char_types: np.ndarray, chunk_bounds: np.ndarray) -> np.ndarray:
    starts = (np.diff(char_types, prepend=np.uint8(_UNSEEN)) != 0) | (
        char_types == _DIGIT
    )
    starts[chunk_bounds[chunk_bounds < len(char_types)]] = True
    return starts


def _starts_cluster(cluster: str, char: str) -> bool:
    """Return whether ``char`` starts at a normalization boundary, so later text cannot change what precedes it."""
    if char.isascii():
        return True
    if unicodedata.combining(unicodedata.normalize("NFD", char)[0]):
        return False
    return unicodedata.is_normalized(
        "NFC",
        unicodedata.normalize("NFC", cluster) + unicodedata.normalize("NFC", char),
    )


def _as_signed_bytes(deltas: np.ndarray) -> np.ndarray:
    if np.abs(deltas).max(initial=0) > 127:
        raise OverflowError("one character changed a token count by more than 127")
    return deltas.astype(np.int8)
