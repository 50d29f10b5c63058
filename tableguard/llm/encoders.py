"""Encode full texts as token ids using any ``tokenizers`` or SentencePiece file."""

import json
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tableguard.llm.blocks import lengths_to_offsets
from tableguard.llm.tokenizer import WordTokenizer, is_word_bpe, resolve_tokenizer_path

_Encode = Callable[[str], list[int]]


class LibraryEncoder:
    """Encodes one text at a time with the tokenizer's own library, loaded lazily in each task."""

    def __init__(self, definition: bytes, loader: Callable[[bytes], _Encode]) -> None:
        self._definition = definition
        self._open_library = loader

    @cached_property
    def _ids_of(self) -> _Encode:
        return self._open_library(self._definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of one or more texts, and each text's offset into them."""
        encoded = [np.array(self._ids_of(text.as_py()), "<u4") for text in texts]
        return np.concatenate(encoded), lengths_to_offsets(
            np.array([len(ids) for ids in encoded])
        )


def load_encoder(path: str | None = None) -> WordTokenizer | LibraryEncoder:
    """Load an encoder from a SentencePiece ``.model`` or a ``tokenizers`` file. It adds no BOS or EOS tokens.

    If the tokenizer discards whitespace, each distinct word is encoded only once, which gives the same result.
    """
    tokenizer_path = resolve_tokenizer_path(path)
    definition = tokenizer_path.read_bytes()
    if tokenizer_path.suffix == ".model":
        return LibraryEncoder(definition, _open_sentencepiece)
    if is_word_bpe(json.loads(definition)):
        return WordTokenizer(definition.decode())
    return LibraryEncoder(definition, _open_tokenizers)


def _open_sentencepiece(definition: bytes) -> _Encode:
    return SentencePieceProcessor(model_proto=definition).encode


def _open_tokenizers(definition: bytes) -> _Encode:
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
