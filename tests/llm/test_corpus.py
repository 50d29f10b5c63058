import pytest

from tableguard.llm.corpus import select_kept_documents
from tests.llm.support import make_corpus_df
from tests.support.compare import to_multiset, settings


def keep_even_ids(docs):
    return docs.selectExpr("doc_id", "coalesce(doc_id % 2 = 0, true) AS kept")


@pytest.fixture(autouse=True)
def only_hinted_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize("broadcast_drops", [0, 100])
def test_returns_each_kept_id_once_with_either_join_strategy(spark, broadcast_drops):
    docs = make_corpus_df(
        spark,
        [
            (0, None),
            (1, "a"),
            *[(2, "b"), (3, "c")] * 3,
            (4, ""),
            (None, "d"),
            (None, "d"),
        ],
    )
    kept_df = select_kept_documents(docs, keep_even_ids(docs), broadcast_drops)
    assert kept_df.columns == docs.columns
    assert to_multiset(kept_df) == to_multiset(
        docs.filter("doc_id IN (0, 2, 4)").distinct()
    )


@pytest.mark.parametrize(("broadcast_drops", "shuffled"), [(5, False), (4, True)])
def test_shuffles_only_when_dropped_ids_exceed_broadcast_limit(
    spark, capsys, broadcast_drops, shuffled
):
    docs = make_corpus_df(spark, [(n, "text") for n in range(10)])
    select_kept_documents(docs, keep_even_ids(docs), broadcast_drops).explain()
    plan = capsys.readouterr().out
    assert ("hashpartitioning" in plan, "BroadcastExchange" in plan) == (
        shuffled,
        not shuffled,
    )
    assert "Aggregate" not in plan
