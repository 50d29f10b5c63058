import hashlib
import os
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tableguard.llm.blocks import lengths_to_offsets
from tableguard.llm.bwt import round_files, sort_suffixes
from tableguard.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import make_corpus_df, generate_text


def reference_substring_dedup(rows, window):
    """Yield the expected (doc_id, n_bytes, spans, kept) for each row."""
    seen, spans_by_id = set(), {}
    for doc_id, text in sorted(
        {row[0]: (row[1] or "").encode() for row in rows if row[0] is not None}.items()
    ):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if (substring := text[start : start + window]) in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(substring)
        spans_by_id[doc_id] = tuple(
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        )
    for doc_id, text, *_ in rows:
        data, doc_spans = (text or "").encode(), spans_by_id.get(doc_id, ())
        boundaries = [0, *(offset for span in doc_spans for offset in span), len(data)]
        yield doc_id, len(data), doc_spans, b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )


def assert_matches_reference(spark, rows, window, **options):
    deduplicated_rows = remove_repeated_passages(
        make_corpus_df(spark, rows), window, **options
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in deduplicated_rows
    )
    assert actual == Counter(reference_substring_dedup(rows, window))


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text("ab\0ä", max_size=12), min_size=1, max_size=8), st.integers(1, 40)
)
def test_suffix_ranks_and_lcp_array_match_naive_sort(
    tmp_path_factory, texts, page_rows
):
    strings = [text.encode() for text in texts]
    temp_dir = tmp_path_factory.mktemp("rounds")
    data = np.frombuffer(b"".join(strings), np.uint8)
    offsets = lengths_to_offsets([len(string) for string in strings])
    with round_files(temp_dir.as_uri()) as files:
        suffix_order = sort_suffixes(data, offsets, files, page_rows)

    suffixes = [
        (doc_bytes[start:], -len(doc_bytes), n)
        for n, doc_bytes in enumerate(strings)
        for start in range(len(doc_bytes) + 1)
    ]
    sorted_suffixes = sorted(suffixes)
    assert suffix_order.rows.tolist() == [
        sorted_suffixes.index(suffix) for suffix in suffixes if suffix[0]
    ]
    assert suffix_order.common.tolist() == [
        0,
        *(
            len(os.path.commonprefix([a[0], b[0]]))
            for a, b in pairwise(sorted_suffixes)
        ),
    ]
    assert not list(temp_dir.iterdir())


def test_match_requires_full_window_within_one_document(spark):
    text = generate_text(1, 200)
    rows = [
        (1, text[:99]),
        (2, text[99:300]),
        (3, text[:99] + "!"),
        (4, text[50:150]),
        (5, f"<{text[120:220]}>"),
    ]
    rows += [
        (6, "ä" + text[400:499] + "ä"),
        (7, "Ĥ" + text[400:499] + "ö"),
        (8, "ab" * 200),
        (0, "a" * 101),
    ]
    assert_matches_reference(spark, rows, 100)


@pytest.mark.parametrize("window", [2, 30, 100, 300])
def test_splitting_skewed_groups_preserves_all_matches(spark, window):
    rng = random.Random(window)
    shared_text = generate_text(0, 120)
    rows = []
    for doc_id in rng.sample(range(1000), 150):
        start = rng.randrange(40)
        excerpt = shared_text[start : start + rng.randrange(window // 2, 2 * window)]
        rows.append(
            (
                doc_id,
                generate_text(doc_id % 40, 8) + excerpt + generate_text(doc_id % 7, 25),
            )
        )
    rows += [*rows[:5], *((2000 + n, shared_text) for n in range(70))]
    assert_matches_reference(spark, rows, window, group_segments=5)
