import zlib

import numpy as np
import pytest
from tableguard.llm.language import (
    SubwordHasher,
    sample_training_documents,
    drop_rejected,
    fit_language_model,
    identify_languages,
)
from tests.llm.support import SYLLABLES, make_corpus_df, generate_text, read_rows
from tests.support.compare import to_multiset, collect_as_map

LABELLED = [
    (3 * n + i, generate_text(n, 60, language), language)
    for n in range(60)
    for i, language in enumerate(SYLLABLES)
]


def held_out(doc_id):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_corpus_df(spark, LABELLED))


def test_single_word_scores_are_calibrated(spark, sample_corpus):
    rows = read_rows(sample_corpus)
    fitted_model = fit_language_model(make_corpus_df(spark, rows[:600]))
    labelled_words = [
        (word, lang)
        for _, text, lang, _ in rows[600:]
        for word in text.split()[:8]
        if word.isalpha()
    ]
    predictions = identify_languages(
        make_corpus_df(
            spark, [(n, word) for n, (word, _) in enumerate(labelled_words)]
        ),
        fitted_model,
    ).collect()
    for rejected in (True, False):
        rows = [row for row in predictions if row.rejected == rejected]
        score, accuracy = np.mean(
            [
                (row.score, row.lang_pred == labelled_words[row.doc_id][1])
                for row in rows
            ],
            axis=0,
        )
        assert score == pytest.approx(accuracy, abs=0.12)


def test_classifies_on_full_text_and_rejects_unknown_script(spark, model):
    long_text = generate_text(1, 50_000, "ka") + " " + generate_text(2, 120_000, "ou")
    docs = make_corpus_df(
        spark, [(1, long_text), (2, "это совсем другой язык и другие буквы")]
    )
    predictions_df = identify_languages(docs, model)
    assert collect_as_map(
        predictions_df, "doc_id", "IF(rejected, NULL, lang_pred)"
    ) == {1: "ou", 2: None}


def test_drop_rejected_filters_per_row_without_shuffle(spark, model, capsys):
    docs = make_corpus_df(
        spark,
        [
            (1, generate_text(1, 60), "ka"),
            (1, "12 34"),
            (None, generate_text(2, 60), "ka"),
            (2, None),
            (3, ""),
        ],
    )
    accepted_df = drop_rejected(docs, model)
    assert accepted_df.columns == docs.columns and to_multiset(
        accepted_df
    ) == to_multiset(docs.filter("lang = 'ka'"))
    accepted_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_preserves_subwords_across_chunk_boundaries():
    text = generate_text(3, 100_000)
    assert sum(map(len, SubwordHasher().buckets(text))) == sum(
        3 * len(word) for word in text.split()
    )


def test_small_sample_includes_rare_language(spark):
    rows = [(n, generate_text(n, 20), "ka") for n in range(500)] + [
        (500 + n, generate_text(n, 20, "ou"), "ou") for n in range(2)
    ]
    assert fit_language_model(
        make_corpus_df(spark, rows), max_documents=20
    ).languages == ["ka", "ou"]


def test_predicts_undetermined_without_usable_labels(spark):
    docs = make_corpus_df(spark, [(1, "no label"), (2, "123", "ka")])
    predictions_df = identify_languages(docs, fit_language_model(docs), min_score=0)
    assert to_multiset(predictions_df) == {
        (1, "und", 0, True): 1,
        (2, "und", 0, True): 1,
    }


def test_long_documents_reduce_sample_size_without_truncation(spark):
    rows = [(doc_id, "ab" * 500, ("ka", "bl")[doc_id % 2]) for doc_id in range(100)]
    docs = make_corpus_df(spark, rows)
    large_sample, small_sample = (
        to_multiset(
            sample_training_documents(docs, 40, budget), "doc_id", "text", "lang"
        )
        for budget in (10**6, 30_000)
    )
    assert (large_sample.total(), small_sample.total()) == (40, 10)
    assert set(small_sample) < set(large_sample) < set(rows)
