import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

import corpus_pipeline
from tableguard.scratch import materialize
from tests.llm.support import SYLLABLES, make_corpus_df, edge_case_rows, generate_text


def run_pipeline_stages(spark, docs):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_columns = docs.columns
        docs = materialize(stage(spark, docs, "not read"))
        assert name == "packing" or docs.columns == input_columns
        results[name] = docs.collect()
    return results


def test_each_stage_consumes_previous_stage_output(spark, encode):
    clean_rows = [
        (n, generate_text(n, 80, language), language, f"source{n % 4}")
        for n, language in enumerate([*SYLLABLES] * 20)
    ]
    clean_rows.append((60, generate_text(60, 3000), None, "source0"))
    dirty_rows = [
        (70, "12 34", "ka"),
        (71, None, "ka"),
        (72, clean_rows[0][1], "ka"),
        (73, clean_rows[60][1] + " kato", "ka"),
    ]
    results = run_pipeline_stages(spark, make_corpus_df(spark, clean_rows + dirty_rows))
    ids_by_stage = {
        name: Counter(row.doc_id for row in rows) for name, rows in results.items()
    }

    assert ids_by_stage["language_id"] == Counter([*range(61), 72, 73])
    assert ids_by_stage["exact_dedup"] == Counter([*range(61), 73])
    assert ids_by_stage["near_dedup"] == Counter(range(61))
    assert set(ids_by_stage["mixing"]) <= set(range(61)) and set(
        ids_by_stage["mixing"].values()
    ) == {1, 2}
    packed_tokens = Counter(
        (row.doc_id, row.start + offset, token)
        for row in results["packing"]
        for offset, token in enumerate(np.frombuffer(row.ids, "<u4").tolist())
    )
    mixed_tokens = ((row.doc_id, [*encode(row.text), 2]) for row in results["mixing"])
    assert packed_tokens == Counter(
        (doc_id, *indexed_token)
        for doc_id, tokens in mixed_tokens
        for indexed_token in enumerate(tokens)
    )


@pytest.mark.parametrize(
    ("name", "gone"),
    [
        ("language_id", {None, -5, 0, 1, 9}),
        ("exact_dedup", {None, -5, 0, 2, 3}),
        ("near_dedup", {None, 0, 1, 3, 4}),
        ("mixing", {None, -5, 0, 1}),
        ("packing", set()),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, name, gone):
    output_ids = {
        row.doc_id
        for row in dict(corpus_pipeline.STAGES)[name](
            spark, make_corpus_df(spark, edge_case_rows()), ""
        ).collect()
    }
    assert not output_ids & gone and {6, 10} <= output_ids


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


def test_deletes_intermediate_output_after_next_stage_is_written(
    spark, odd_corpus, monkeypatch
):
    input_files, exists_by_stage = [], []

    def spy_stage(spark, docs, data_dir):
        input_files.append(Path(urlparse(docs.inputFiles()[0]).path))
        exists_by_stage.append([file.exists() for file in input_files])
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("unchanged", spy_stage)] * 4)
    assert corpus_pipeline.run(spark, odd_corpus).count() == len(edge_case_rows())
    assert exists_by_stage[-1] == [True, False, False, True]
    assert [file.exists() for file in input_files] == [True, False, False, False]
