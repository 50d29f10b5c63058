"""Build training sequences by power-of-two decomposition (Pouransari et al., "Dataset decomposition", 2024).

Each document is split into chunks according to the binary representation of its token count, longest
first, and the chunks are bucketed by length. Each chunk is a separate sequence, so batches drawn from
one bucket need no padding, and attention never crosses a document boundary.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tableguard.llm.blocks import (
    Batches,
    to_binary_array,
    map_batches,
    lengths_to_offsets,
    slice_text_batches,
)
from tableguard.llm.corpus import select_texts
from tableguard.llm.encoders import load_encoder
from tableguard.llm.tokenizer import BLOCK_BYTES
from tableguard.llm.totals import uniform_hash, with_running_total
from tableguard.scratch import materialize

MAX_LENGTH = 4096
END_ID = 2

# Number of low bits of a sequence id that hold its position in the bucket. The high bits hold the bucket number.
_POSITION_BITS = 48


def decompose(
    docs: DataFrame,
    max_length: int = MAX_LENGTH,
    end_id: int = END_ID,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the token ids into chunks with power-of-two lengths.

    Returns ``doc_id``, ``start``, ``length``, ``ids`` (little-endian uint32) and ``doc_tokens`` for each
    chunk. Every token belongs to exactly one chunk. A null or empty text yields one chunk containing only
    the end id, and a long text yields as many full ``max_length`` chunks as possible. Duplicate rows and
    rows with a null id are each processed. Other columns are not read, and empty input returns no rows.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    encoder = load_encoder(tokenizer_path)
    bucket_lengths = max_length >> np.arange(max_length.bit_length())

    def split_into_chunks(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, BLOCK_BYTES):
            token_ids, offsets = encoder.encode(batch["text"])
            doc_tokens = np.diff(offsets) + 1
            chunk_counts = doc_tokens[:, None] // bucket_lengths
            chunk_counts[:, 1:] %= 2
            lengths = np.repeat(
                np.tile(bucket_lengths, len(batch)), chunk_counts.ravel()
            )
            doc_idx = np.repeat(np.arange(len(batch)), chunk_counts.sum(axis=1))
            chunk_offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": chunk_offsets[:-1]
                    - lengths_to_offsets(doc_tokens)[doc_idx],
                    "length": lengths,
                    "ids": to_binary_array(
                        np.insert(token_ids, offsets[1:], end_id), chunk_offsets
                    ),
                    "doc_tokens": doc_tokens[doc_idx],
                }
            )

    return map_batches(
        select_texts(docs),
        split_into_chunks,
        "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint",
    )


def bucket_by_length(chunks: DataFrame, seed: int = 0) -> DataFrame:
    """Bucket chunks by length and number each bucket in pseudorandom order, preserving the input columns.

    Adds ``sequence_id``, ``offset`` (always 0), ``bucket`` (log2 of the length) and ``place`` (consecutive
    from 0 in each bucket, so ``place div n`` forms batches of n). The order depends only on ``doc_id``,
    ``start`` and ``seed``; chunks that tie on those, such as duplicate rows, are adjacent.
    """
    sort_key = uniform_hash("doc_id", "start", seed)
    # Half the bytes of token ids are zero. Entropy coding in zstd compresses them away; the default codec does not.
    materialized = materialize(chunks, compression="zstd")
    ranked = with_running_total(
        materialized, "rank", "1", sort_key, ties=["doc_id", "start"], by=["length"]
    )
    bucket_expr = "CAST(bit_count(length - 1) AS BIGINT)"
    return ranked.selectExpr(
        *chunks.columns,
        f"shiftleft({bucket_expr}, {_POSITION_BITS}) + rank - 1 AS sequence_id",
        "0L AS offset",
        f"{bucket_expr} AS bucket",
        "rank - 1 AS place",
    )
