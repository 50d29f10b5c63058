import os
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tableguard.llm.token_counts import (
    count_prefix_tokens,
    longest_prefix_within,
    decode_prefix_counts,
    tokens_in_prefix,
)
from tableguard.llm.tokenizer import load_tokenizer
from tests.llm.support import make_corpus_df, generate_text
from tests.support.compare import to_multiset

# Contractions, special tokens, characters that compose or reorder under normalization, lowercasing edge cases, and Unicode whitespace.
EDGE_CASE_FRAGMENTS = (
    *(
        "'",
        "'s",
        "'re",
        "'LL",
        "r",
        "e",
        "ve",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "|>",
        "</w>",
    ),
    *("́", "̣", "̸", "ᄀ", "ᅡ", "ᆨ", "େ", "ା", "ཱི", "Å", "İ", "Σ"),
    *(
        " ",
        " ",
        "\x85",
        "\x1c",
        " ",
        "\n",
        "aaaa",
        "the",
        "ing",
        "Tion",
        "!!",
        "...",
        "42",
        "日本",
        "😀",
    ),
)
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=14
).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=5))
@example(
    [
        "a" * 300,
        "ha" * 100 + "'ve",
        "é" * 90,
        generate_text(1, 60, "bl").replace(" ", ""),
    ]
)
def test_prefix_counts_match_reference_tokenizer(tokenizer, encode, texts):
    steps, offsets = tokenizer.steps(pa.array(["sliced off"] * 9 + texts)[9:])
    for text, (start, end) in zip(texts, pairwise(offsets), strict=True):
        assert decode_prefix_counts(steps[start:end]).tolist() == [
            len(encode(text[:n])) for n in range(len(text) + 1)
        ]


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_token_ids_match_reference_tokenizer(tokenizer, encode, texts):
    ids, offsets = tokenizer.encode(pa.array(["sliced off", *texts])[1:])
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encode(text) for text in texts
    ]


@pytest.mark.parametrize(
    "phrase",
    ["今日は雨、明日は晴れ。", "aGVsbG8+d29y/GQ=", "f(x1,Y2){return/*sum*/x1+Y2};"],
)
def test_long_text_without_spaces_uses_vectorized_path(
    tokenizer, encode, monkeypatch, phrase
):
    monkeypatch.setattr(
        tokenizer, "_counts", lambda chunk: pytest.fail(f"{chunk!r} was read by itself")
    )
    text = phrase * 30
    steps, _ = tokenizer.steps(pa.array([text]))
    assert decode_prefix_counts(steps).tolist() == [
        len(encode(text[:n])) for n in range(len(text) + 1)
    ]
    assert tokenizer.encode(pa.array([text]))[0].tolist() == encode(text)


def test_persisted_counts_support_token_budget_queries_without_text(spark, encode, out):
    texts = [
        "They're internationally unrecognisable, aren't they?",
        "one two three",
        "one two three four",
        "",
    ]
    count_prefix_tokens(make_corpus_df(spark, enumerate(texts)), limit=3).write.parquet(
        out
    )
    result_df = spark.read.parquet(out).select(
        "doc_id",
        "over_limit",
        "fitting_chars",
        longest_prefix_within("token_steps", F.lit(5)),
        tokens_in_prefix("token_steps", F.lit(17)),
        tokens_in_prefix("token_steps", F.lit(None).cast("int")),
    )

    def get_max_prefix_length(text, budget):
        return max(n for n in range(len(text) + 1) if len(encode(text[:n])) <= budget)

    assert to_multiset(result_df) == Counter(
        (
            doc_id,
            len(encode(text)) > 3,
            get_max_prefix_length(text, 3),
            get_max_prefix_length(text, 5),
            len(encode(text[:17])),
            None,
        )
        for doc_id, text in enumerate(texts)
    )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="end-of-word suffix"):
        load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
