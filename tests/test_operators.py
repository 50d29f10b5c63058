"""Compare distributed operators with Python reference implementations, using low thresholds to cover every code path."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tableguard.model.tables import INCIDENT
from tableguard.operators.audit import log_rows
from tableguard.operators.claims import find_rejected_claims
from tableguard.operators.cooccurrence import sum_cooccurrence_weights
from tableguard.operators.joins import lookup
from tableguard.operators.keys import flag_first
from tableguard.operators.ordering import with_row_number
from tableguard.operators.raises import replay_salaries
from tableguard.operators.skew import aggregate_with_distinct_counts, hot_key_test
from tableguard.operators.tangles import assign_connected_components
from tests.support import compare
from tests.support.compare import to_multiset, collect_as_map
from tests.support.one_at_a_time import compute_raised_salary

KEYS = [("a",), ("b",)]
few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


def make_int_df(spark, rows, *columns):
    """Build a multi-partition DataFrame from rows of integers."""
    arrays = {
        name: pa.array([row[index] for row in rows], pa.int64())
        for index, name in enumerate(columns)
    }
    return spark.createDataFrame(pa.table(arrays)).repartition(3)


def make_chained_pairs(length, start=0):
    """Return pairs that each share one key with the previous pair."""
    return [(start + (i + 1) // 2, start + i // 2) for i in range(length)]


def assert_matches_sequential_claims(spark, pairs, block_rows):
    claimed_a, claimed_b, expected = set(), set(), {}
    for row_id, (a, b) in enumerate(pairs):
        if a in claimed_a or b in claimed_b:
            expected[row_id] = [a in claimed_a, b in claimed_b]
        else:
            claimed_a.add(a)
            claimed_b.add(b)
    rows = [(row_id, *pair) for row_id, pair in enumerate(pairs)]
    claims_df = make_int_df(spark, rows + rows[::3], "row_id", "a", "b")
    assert (
        collect_as_map(
            find_rejected_claims(claims_df, KEYS, block_rows), "row_id", "lost"
        )
        == expected
    )


@few_examples
@example([(0, 1), (1, 1), (1, 2)])
@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(0, 9)), min_size=10, max_size=40)
)
def test_rejected_claims_match_sequential_inserts(spark, pairs):
    assert_matches_sequential_claims(spark, pairs, block_rows=8)


def test_claims_resolve_long_conflict_chain(spark):
    assert_matches_sequential_claims(
        spark, make_chained_pairs(20_000), block_rows=250_000
    )


def test_claims_resolve_multi_block_chains_with_hot_key(spark):
    interleaved = [
        pair
        for pairs in zip(make_chained_pairs(301), make_chained_pairs(301, start=1000))
        for pair in pairs
    ]
    assert_matches_sequential_claims(
        spark, interleaved + [(5000, 5000 + n) for n in range(300)], block_rows=101
    )


@pytest.mark.parametrize("block_rows", [20, 250_000])
def test_assigns_one_id_per_connected_component(spark, block_rows):
    components = [
        make_chained_pairs(400),
        make_chained_pairs(3, 1000),
        [(2000, n) for n in range(2000, 2050)],
        [(None, 3000), (3000, 3000)],
    ]
    components += [[(None, None)], [(None, None)], [(4000, None)]]
    labelled_rows = [
        (label, *pair) for label, pairs in enumerate(components) for pair in pairs
    ]
    random.Random(0).shuffle(labelled_rows)
    df = make_int_df(
        spark,
        [(row_id, *row) for row_id, row in enumerate(labelled_rows)],
        "row_id",
        "label",
        "a",
        "b",
    )

    actual = to_multiset(
        assign_connected_components(df, KEYS, block_rows), "label", "tangle"
    )
    assert (
        len({component_id for _, component_id in actual})
        == len(actual)
        == len(components)
    )
    assert actual.total() == len(labelled_rows)


@few_examples
@given(
    st.lists(
        st.tuples(st.sampled_from([0, 0, 0, 1, 2, 3, None]), st.integers(0, 1)),
        min_size=20,
    ),
    st.booleans(),
)
def test_flags_first_rows_with_and_without_skew_handling(spark, values, handle_skew):
    rows = [(row_id, *value) for row_id, value in enumerate(values)]
    first_row_ids = {
        key: row_id
        for row_id, key, eligible in reversed(rows)
        if eligible and key is not None
    }
    df = make_int_df(spark, rows + rows[::2], "row_id", "k", "fit")
    is_hot = hot_key_test(df, ["k"], hot_rows=6) if handle_skew else None

    flags = collect_as_map(
        flag_first(df, ["k"], "fit = 1", is_hot), "row_id", "is_first"
    )
    assert flags == {row_id: row_id in first_row_ids.values() for row_id, _, _ in rows}
    assert bool(is_hot) == handle_skew


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(5000).selectExpr("id", "IF(id % 3 = 0, NULL, hash(id) % 7) AS k")
    with compare.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_rows = (
            with_row_number(df, "k", "id")
            .selectExpr("*", "spark_partition_id() AS part")
            .collect()
        )
    assert [row.sort_no for row in numbered_rows] == list(range(1, 5001))
    assert numbered_rows == sorted(
        numbered_rows, key=lambda row: (row.k is not None, row.k, row.id)
    )
    assert max(Counter(row.part for row in numbered_rows).values()) < 1000


@pytest.mark.parametrize("large_group_rows", [1, 10, 1000])
def test_cooccurrence_counts_each_pair_once_per_group(spark, large_group_rows):
    rng = random.Random(0)
    groups = [rng.sample(range(30), size) for size in (0, 1, 2, 3, 4, 7, 25, 30)]
    expected = Counter()
    for weight, members in enumerate(groups):
        expected.update(dict.fromkeys(combinations(sorted(members), 2), weight))
    rows = [
        (index, member)
        for index, members in enumerate(groups)
        for member in [*members, *members, None]
    ]

    totals_df = sum_cooccurrence_weights(
        make_int_df(spark, rows, "g", "member"),
        ["g"],
        {"w": "min(g)"},
        large_group_rows,
        tile_members=3,
    )
    assert collect_as_map(totals_df, "struct(first, second)", "w") == expected


@pytest.mark.parametrize("hot_rows", [1, 4, 1000])
def test_distinct_counts_are_independent_of_hot_key_threshold(spark, hot_rows):
    rows = [
        (0, 1, 1),
        (0, 1, 2),
        (0, 1, None),
        (0, None, 3),
        (1, None, None),
        (None, 1, 1),
    ]
    df = make_int_df(spark, rows, "k", "a", "b")
    counts_df = aggregate_with_distinct_counts(
        df, ["k"], {"a": "a", "b": "b"}, F.count("*"), hot_rows=hot_rows
    )
    assert to_multiset(counts_df) == Counter(
        [(0, 4, 1, 3), (1, 1, 0, 0), (None, 1, 1, 1)]
    )


@pytest.mark.parametrize("calls_per_pass", [7, 12, 1000])
def test_salary_replay_is_independent_of_batch_size(spark, calls_per_pass):
    rng = random.Random(3)
    raise_row_ids = set(rng.sample(range(5, 120), 24))
    salary_changes = []
    raise_calls = []
    salaries = {}
    raise_counts = Counter()
    for row_id in range(120):
        if row_id in raise_row_ids:
            percent = rng.choice([10, -3, 127])
            threshold = rng.choice([15000, 2**31 - 1])
            raise_calls.append((row_id, percent, threshold))
            for person, salary in salaries.items():
                if (
                    salary is not None
                    and salary < threshold
                    and abs(compute_raised_salary(salary, percent)) < 2**31
                ):
                    salaries[person] = compute_raised_salary(salary, percent)
                    raise_counts[person] += 1
        else:
            person = row_id if row_id < 5 else rng.choice([0, 0, 0, 1, 2])
            salaries[person] = (
                rng.choice([12345, 14999, -505, 2**31 - 9, None])
                if person < 3
                else 12345
            )
            salary_changes.append((row_id, person, salaries[person]))

    result_df = replay_salaries(
        make_int_df(spark, salary_changes, "row_id", "person", "salary"),
        make_int_df(spark, raise_calls, "row_id", "percent", "below"),
        ["person"],
        calls_per_pass,
    )
    assert collect_as_map(result_df, "person", "struct(salary, n_raises)") == {
        key: (salaries[key], raise_counts[key]) for key in salaries
    }


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        lookup(spark.sql("SELECT 1 AS k"), spark.sql("SELECT 1L AS k"), ["k"])


def test_audit_log_defaults_to_session_user_and_timestamp(spark):
    inserted_df = spark.sql(
        "SELECT 'fog' AS incident_name, 1 AS incident_no, 'pier' AS place, string(NULL) AS actor"
    )
    entry = (
        log_rows(inserted_df, INCIDENT)
        .selectExpr("*", "current_user() AS user", "localtimestamp() AS now")
        .first()
    )
    assert (entry.actor, entry.logged_at) == (
        entry.user,
        entry.now.replace(microsecond=0),
    )
