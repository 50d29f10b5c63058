from fractions import Fraction
from itertools import accumulate, cycle

import pytest
from tableguard.llm.mixing import weight_by_name, weight_round_robin, mix_sources
from tableguard.llm.totals import uniform_hash, with_running_total
from tests.llm.support import make_corpus_df
from tests.support.compare import to_multiset, collect_as_map


def reference_mixing_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    targets, remaining_budget = {}, Fraction(3, 2) * sum(sizes.values())
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source
                for source in allocations
                if allocations[source] > 2 * sizes[source]
            ]
        ):
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


@pytest.fixture(scope="module")
def three_sources(spark):
    return make_corpus_df(
        spark,
        [
            (n, "word " * (1 + n % 5), None, ("web", "books", "spam")[n % 3])
            for n in range(600)
        ],
    )


def test_target_proportions_hold_throughout_schedule(three_sources):
    mix = mix_sources(
        three_sources,
        weight_by_name({"web": 3, "books": 1}),
        budget_share=0.8,
        max_epochs=2,
    )
    schedule = mix.schedule.orderBy("position").collect()
    assert [row.position for row in schedule] == list(range(1, len(schedule) + 1))
    assert [row.finish for row in schedule] == sorted(row.finish for row in schedule)

    web_totals, books_totals, spam_totals = (
        list(accumulate(row.size * (row.doc_id % 3 == n) for row in schedule))
        for n in range(3)
    )
    assert (
        max(abs(a / 3 - b) for a, b in zip(web_totals, books_totals)) <= 5
        and spam_totals[-1] == 0
    )
    epochs = [row.epoch for row in schedule if row.doc_id % 3 == 0]
    assert epochs == [0] * 200 + [1] * (len(epochs) - 200)

    mixed_df = mix.apply(three_sources.union(three_sources))
    assert mixed_df.columns == three_sources.columns
    assert [row.doc_id for row in mixed_df.collect()] == [
        row.doc_id for row in schedule
    ]


def test_mix_depends_on_seed_not_partitioning(three_sources):
    def collect_schedule(docs, seed):
        return to_multiset(
            mix_sources(
                docs, weight_round_robin([1]), budget_share=0.5, seed=seed
            ).schedule
        )

    assert (
        collect_schedule(three_sources, 1)
        == collect_schedule(three_sources.repartition(7), 1)
        != collect_schedule(three_sources, 2)
    )


def test_running_totals_match_window_function(spark):
    df = spark.range(20_000).selectExpr(
        "id", "greatest(id % 9, 3) AS team", "id % 7 AS amount"
    )
    sort_key = uniform_hash("id div 2")
    expected = collect_as_map(
        df, "id", f"sum(amount) OVER (PARTITION BY team ORDER BY {sort_key}, id)"
    )
    assert (
        collect_as_map(
            with_running_total(df, "total", "amount", sort_key, ["id"], ["team"]),
            "id",
            "total",
        )
        == expected
    )
