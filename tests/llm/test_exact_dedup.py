import duckdb
import pytest
from tableguard.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_hot_groups,
)
from tests.llm.support import make_corpus_df
from tests.support.compare import to_multiset, collect_as_map


@pytest.mark.parametrize("heavy_share", [0.001, 0.3, 1.0])
def test_keeps_longest_text_regardless_of_hot_key_threshold(spark, heavy_share):
    rows = [(n, "hot  text" if n in (20, 30) else "hot text") for n in range(10, 50)]
    rows += [
        (1, "a b"),
        (2, "a\tb"),
        (3, "ab"),
        (4, "a b"),
        (5, None),
        (6, "\n"),
        (7, "A b"),
        (7, "A b"),
    ]
    docs = make_corpus_df(spark, rows)
    expected_groups = {
        **dict.fromkeys(range(10, 50), (20, 40)),
        1: (1, 3),
        2: (1, 3),
        3: (1, 3),
        4: (4, 1),
    }
    expected_groups |= {5: (6, 2), 6: (6, 2), 7: (7, 2)}
    actual = find_exact_duplicates(docs, heavy_share).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (doc_id, *expected_groups[doc_id]) for doc_id, _ in rows
    )
    assert to_multiset(drop_exact_duplicates(docs, heavy_share)) == to_multiset(
        docs.filter("doc_id IN (1, 4, 6, 7, 20)").distinct()
    )


def test_broadcasts_only_hot_digests(spark):
    digest_expr = "CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 9 = 1 THEN 'ninth' ELSE CAST(id % 500 AS STRING) END"
    digests_df = spark.range(0, 9000, 1, 6).selectExpr(
        "id AS doc_id", "1 AS n_chars", f"{digest_expr} AS text_sha256"
    )
    assert collect_as_map(
        find_hot_groups(digests_df, 0.1), "text_sha256", "group_size"
    ) == {"third": 3000, "ninth": 1000}
