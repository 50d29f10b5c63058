import math
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from tableguard.llm.quality import fit_ratio_model, score_quality
from tests.llm.support import make_corpus_df, generate_text, split_words
from tests.support.compare import collect_as_map


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_thresholds_are_inclusive_and_blank_lines_are_not_duplicates(spark):
    def make_unique_words(n):
        return " ".join(f"w{i}" for i in range(n))

    texts = [
        make_unique_words(49),
        make_unique_words(50),
        "a " * 25 + make_unique_words(25),
        "a " * 26 + make_unique_words(25),
        "x\n \n \nx\r\nx\n\nx",
    ]
    docs = make_corpus_df(spark, enumerate(texts))
    scored_rows = (
        score_quality(docs, fit_ratio_model(docs, docs.limit(0)), min_score=0)
        .orderBy("doc_id")
        .collect()
    )
    assert [row[1:7] for row in scored_rows] == [
        reference_quality_metrics(text) for text in texts
    ]
    assert [row.kept for row in scored_rows] == [False, True, True, False, False]


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark, broadcast_ids):
    texts = [generate_text(n, 40 + n, "ka" if n < 6 else "bl") for n in range(9)]
    ngrams = [[*split_words(text), *pairwise(split_words(text))] for text in texts]
    corpus_counts = Counter(sum(ngrams, []))
    trusted_counts = Counter(sum(ngrams[:4], []))
    trusted_share = trusted_counts.total() / corpus_counts.total()
    expected = [
        sum(
            math.log((trusted_counts[n] + 5) / (corpus_counts[n] * trusted_share + 5))
            for n in doc_ngrams
        )
        / len(doc_ngrams)
        for doc_ngrams in ngrams
    ]

    docs = make_corpus_df(spark, enumerate(texts))
    model = fit_ratio_model(
        docs, docs.filter("doc_id < 4"), buckets=2**40, broadcast_ids=broadcast_ids
    )
    assert collect_as_map(
        score_quality(docs, model), "doc_id", "score"
    ) == pytest.approx(dict(enumerate(expected)), abs=1e-6)


def test_keeps_good_and_drops_bad_held_out_documents(spark, sample_corpus):
    docs, labels_df = (
        spark.read.parquet(f"{sample_corpus}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = fit_ratio_model(docs, labels_df.filter("quality = 1 AND doc_id % 3 > 0"))
    kept_by_id = collect_as_map(
        score_quality(docs, model).filter("NOT base_failed"), "doc_id", "kept"
    )
    rows = [
        row
        for row in pq.read_table(f"{sample_corpus}/labels.parquet").to_pylist()
        if row["doc_id"] in kept_by_id
    ]
    good_predictions = [
        kept_by_id[row["doc_id"]]
        for row in rows
        if row["quality"] == 1 and row["doc_id"] % 3 == 0
    ]
    bad_predictions = [kept_by_id[row["doc_id"]] for row in rows if row["quality"] == 0]
    assert sum(good_predictions) / len(good_predictions) > 0.98
    assert sum(bad_predictions) / len(bad_predictions) < 0.2
