"""Exact token counts for every prefix of every text, for truncation and budgeting without re-tokenizing.

Truncating inside a word changes that word's tokens, so a prefix's count cannot be derived from the
encoding of the full text, and counts are not monotonic. They are computed by dynamic programming and
delta-encoded as ``token_steps``: one signed byte per code point, whose cumulative sum is the token count.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableguard.llm.blocks import (
    Batches,
    to_binary_array,
    map_batches,
    slice_text_batches,
)
from tableguard.llm.corpus import select_texts
from tableguard.llm.tokenizer import BLOCK_BYTES, load_tokenizer


def count_prefix_tokens(
    docs: DataFrame, limit: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``, ``fitting_chars`` and ``token_steps`` per row.

    ``fitting_chars`` is the length of the longest prefix with at most ``limit`` tokens; the limit is
    inclusive. No BOS or EOS token is added, and a special token's string counts as that token. Null and
    empty texts have zero tokens, and long texts are not truncated. Duplicate rows and rows with a null
    id each produce a result. Other columns are not read, and empty input returns no rows.
    """
    tokenizer = load_tokenizer(tokenizer_path)

    def count_tokens(batches: Batches) -> Batches:
        for block in slice_text_batches(batches, BLOCK_BYTES):
            deltas, offsets = tokenizer.steps(block["text"])
            doc_counts = (
                decode_prefix_counts(deltas[start:end])
                for start, end in pairwise(offsets.tolist())
            )
            n_tokens, fitting_chars = np.array(
                [
                    (counts[-1], _longest_prefix_length(counts, limit))
                    for counts in doc_counts
                ]
            ).T
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_bytes": pc.binary_length(block["text"]).cast(pa.int64()),
                    "n_tokens": n_tokens,
                    "over_limit": n_tokens > limit,
                    "fitting_chars": fitting_chars,
                    "token_steps": to_binary_array(deltas, offsets),
                }
            )

    base_schema = "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean, fitting_chars bigint"
    return map_batches(
        select_texts(docs), count_tokens, f"{base_schema}, token_steps binary"
    )


def decode_prefix_counts(token_steps: bytes | np.ndarray) -> np.ndarray:
    """Decode one ``token_steps`` value. Element n is the token count of the text's first n code points."""
    counts = np.zeros(len(token_steps) + 1, np.int64)
    np.cumsum(np.frombuffer(token_steps, np.int8), out=counts[1:])
    return counts


def tokens_in_prefix(token_steps: Column | str, n_chars: Column | str) -> Column:
    """Return the token count of a text truncated to ``n_chars`` code points, or null for null input."""
    return _make_prefix_udf(lambda counts, n: counts[min(max(n, 0), len(counts) - 1)])(
        token_steps, n_chars
    )


def longest_prefix_within(token_steps: Column | str, budget: Column | str) -> Column:
    """Return the code point length of the longest prefix with at most ``budget`` tokens, or null for null input."""
    return _make_prefix_udf(_longest_prefix_length)(token_steps, budget)


def _longest_prefix_length(counts: np.ndarray, budget: int) -> int:
    return len(counts) - 1 - int(np.argmax(counts[::-1] <= max(budget, 0)))


def _make_prefix_udf(
    query_fn: Callable[[np.ndarray, int], int],
) -> Callable[..., Column]:
    @F.arrow_udf("bigint")
    def query_prefix_counts(token_steps: pa.Array, query_args: pa.Array) -> pa.Array:
        pairs = zip(token_steps.to_pylist(), query_args.to_pylist())
        results = [
            (
                None
                if deltas is None or n is None
                else query_fn(decode_prefix_counts(deltas), n)
            )
            for deltas, n in pairs
        ]
        return pa.array(results, pa.int64())

    return query_prefix_counts
