import os
import struct
import zlib
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tableguard.llm.packing import decompose, bucket_by_length
from tests.llm.support import make_corpus_df, edge_case_rows, generate_text
from tests.support.compare import to_multiset


def split_into_power_of_two_chunks(ids, max_length):
    start = 0
    while start < len(ids):
        length = min(max_length, 1 << (len(ids) - start).bit_length() - 1)
        yield start, length, struct.pack(f"<{length}I", *ids[start : start + length])
        start += length


def test_chunks_preserve_token_ids_around_max_length(spark, encode):
    rows = [(n, "a " * n) for n in (6, 7, 8, 15, 22)]
    chunks_df = decompose(make_corpus_df(spark, rows), max_length=8, end_id=9)
    expected = (
        (doc_id, *chunk)
        for doc_id, text in rows
        for chunk in split_into_power_of_two_chunks([*encode(text), 9], 8)
    )
    assert to_multiset(chunks_df, "doc_id", "start", "length", "ids") == Counter(
        expected
    )


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_custom_tokenizer_ids_match_reference_library(spark, vocabulary):
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    doc_ids, texts = zip(
        *((doc_id, text or "") for doc_id, text, *_ in edge_case_rows())
    )
    if vocabulary.endswith(".model"):
        encoded = SentencePieceProcessor(model_file=path).encode(list(texts))
    else:
        encoded = [
            encoding.ids
            for encoding in Tokenizer.from_file(path).encode_batch(
                texts, add_special_tokens=False
            )
        ]
    chunks_df = decompose(
        make_corpus_df(spark, edge_case_rows()).coalesce(2),
        max_length=512,
        tokenizer_path=path,
    )
    expected = (
        (doc_id, *chunk)
        for doc_id, ids in zip(doc_ids, encoded)
        for chunk in split_into_power_of_two_chunks([*ids, 2], 512)
    )
    assert to_multiset(chunks_df, "doc_id", "start", "length", "ids") == Counter(
        expected
    )


def test_order_within_bucket_depends_on_seed_not_partitioning(spark):
    chunks_df = decompose(
        make_corpus_df(spark, [(n, generate_text(n, 20)) for n in range(40)]).coalesce(
            2
        )
    )
    assert (
        to_multiset(bucket_by_length(chunks_df))
        == to_multiset(bucket_by_length(chunks_df.repartition(5)))
        != to_multiset(bucket_by_length(chunks_df, seed=1))
    )


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        decompose(make_corpus_df(spark, []), max_length=1000)
