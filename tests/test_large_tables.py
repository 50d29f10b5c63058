"""Check that jobs shuffle little more than the rows they need when automatic broadcast joins are disabled."""

import re
from datetime import date, datetime
from functools import partial

import pytest

from tableguard.jobs import JOBS
from tableguard.model.tables import OPERATION_COMPLETED
from tableguard.operators import sieve, skew
from tableguard.operators.joins import lookup
from tableguard.operators.keys import drop_copies
from tableguard.operators.sequences import rows_concerned
from tableguard.operators.validation import (
    judge,
    refuse_stored_keys,
    reject_invalid_and_orphaned_rows,
)
from tableguard.scratch import materialize
from tableguard.sources.commits import Mode
from tableguard.sources.files import read_table, read_tables
from tableguard.sources.store import StoredTable
from tests.support.compare import (
    assert_matches_sql,
    to_multiset,
    collect_as_map,
    settings,
)
from tests.support.shuffles import NO_BROADCASTS, run_without_broadcasts
from tests.support.tables import cells, with_row_ids, write_tables

N_ROWS = 4000
MAX_SHUFFLED_ROWS = N_ROWS // 20


@pytest.fixture(scope="module")
def tidy_dir(tmp_path_factory):
    """Write valid operations skewed to one incident, plus an exact duplicate, a duplicate key, an orphan and an early row."""
    early_at, registered_at, entered_at = (
        datetime(2024, month, 1) for month in (1, 2, 3)
    )
    agent = {"agent_letter": "A", "agent_no": 1}
    leader = {"leader_letter": "L", "leader_no": 1}
    item = {"item_name": "rope", "item_no": 1}
    keys = [
        {
            "code_name": "A01",
            "operation_type": f"type {n}",
            "start_date": date(2024, 3, 1),
            **agent,
            **item,
        }
        | {"incident_name": "fog" if n % 10 else "hail"}
        for n in range(N_ROWS)
    ]
    rows = [key | leader | {"success": 1, "entered_at": entered_at} for key in keys]
    misspelt_row = rows[1] | {"incident_name": "FOG"}
    early_row = rows[1] | {"code_name": "A02", "entered_at": early_at}
    rows = with_row_ids([*rows, rows[0], misspelt_row, early_row])
    incidents = [
        {"incident_name": name, "incident_no": n}
        for n, name in enumerate(["fog", "hail"])
    ]
    update = {
        "verb": "update",
        "target_table": "operation_completed",
        "cells": cells(**keys[2], success=0),
    }
    return write_tables(
        tmp_path_factory.mktemp("tidy"),
        team_leader=with_row_ids([leader]),
        field_agent=with_row_ids([agent | {"user_name": "ann"}]),
        equipment=with_row_ids([item]),
        agent_equipment=with_row_ids([agent | item]),
        incident=with_row_ids(
            row | {"place": "pier", "actor": "ann", "entered_at": registered_at}
            for row in incidents
        ),
        operation_completed=[*rows, rows[5]],
        write_request=with_row_ids(
            [update | {"actor": "ann", "entered_at": entered_at}]
        ),
    )


def write_single_incident_operations(data_dir, incident_name):
    """Write many operations entered in January for the incident "fog", and an incident table with only the given incident."""
    row = {"incident_name": "fog", "entered_at": datetime(2024, 1, 1)}
    incident_row = {
        "incident_name": incident_name,
        "actor": "ann",
        "entered_at": datetime(2024, 2, 1),
    }
    rows = with_row_ids(
        [
            *[row] * N_ROWS,
            row | {"incident_name": "hail"},
            row | {"incident_name": None},
        ]
    )
    return write_tables(
        data_dir,
        incident=with_row_ids([incident_row]),
        operation_completed=[*rows, rows[5]],
    )


def count_shuffled_rows(spark, data_dir, job_name, *columns):
    """Count the rows a job shuffles with the given columns, and assert that its result matches the reference SQL."""
    result, n_rows = run_without_broadcasts(
        spark, partial(JOBS[job_name], spark, data_dir), *columns
    )
    assert_matches_sql(result, data_dir, job_name)
    return n_rows


def assert_matches_sql_without_broadcasts(spark, data_dir, job_name):
    with settings(spark, NO_BROADCASTS):
        assert_matches_sql(
            JOBS[job_name](spark, data_dir).toArrow(), data_dir, job_name
        )


def test_quality_summary_shuffles_each_row_id_once(spark, tidy_dir):
    assert (
        count_shuffled_rows(spark, tidy_dir, "data_quality_summary", "row_id")
        < N_ROWS + MAX_SHUFFLED_ROWS
    )


def test_quality_summary_scales_partitions_with_row_count(
    spark, tidy_dir, messy_dir, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", N_ROWS // 100)
    JOBS["data_quality_summary"](spark, tidy_dir).explain()
    assert re.search(
        r"hashpartitioning\(table_name#\d+, row_id#\d+L, 100\)", capsys.readouterr().out
    )
    monkeypatch.setattr(skew.hot_key_test, "__defaults__", (2,))
    assert_matches_sql_without_broadcasts(spark, messy_dir, "data_quality_summary")


@pytest.mark.parametrize("n_words", [1, 16, sieve.SIEVE_WORDS])
def test_results_do_not_depend_on_bloom_filter_saturation(spark, monkeypatch, n_words):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", n_words)
    df = spark.range(2300).selectExpr(
        "id % 2000 AS row_id", "nullif(id % 1000, 0) AS a", "string(id % 2000) AS b"
    )
    lookup_a_df = spark.range(0, 1000, 4).selectExpr("nullif(id, 0) AS a", "id AS x")
    lookup_b_df = spark.range(0, 2000, 7).selectExpr("string(id) AS b", "id AS y")
    expected = to_multiset(lookup(lookup(df, lookup_a_df, ["a"]), lookup_b_df, ["b"]))
    with settings(spark, NO_BROADCASTS):
        assert (
            to_multiset(
                sieve.sparse_lookup(df, [(lookup_a_df, ["a"]), (lookup_b_df, ["b"])])
            )
            == expected
        )
        assert to_multiset(sieve.sparse_join(df, lookup_a_df, ["a"])) == to_multiset(
            lookup(df, lookup_a_df, ["a"], "inner")
        )
        assert to_multiset(sieve.drop_rare_copies(df)) == to_multiset(df.distinct())


def test_stored_rows_unaffected_by_requests_are_not_shuffled(spark, tidy_dir):
    stored_df = read_table(spark, tidy_dir, OPERATION_COMPLETED)
    job = partial(
        rows_concerned,
        stored_df,
        stored_df.filter("row_id IN (20, 21)"),
        OPERATION_COMPLETED,
    )
    affected, n_shuffled = run_without_broadcasts(spark, job, "code_name")
    assert sorted(affected["row_id"].to_pylist()) == [20, 21]
    assert n_shuffled < MAX_SHUFFLED_ROWS


def test_validation_shuffles_only_orphans_and_duplicate_keys(spark, tidy_dir):
    spec = OPERATION_COMPLETED
    job = partial(
        judge,
        read_table(spark, tidy_dir, spec),
        spec,
        read_tables(spark, tidy_dir, spec.parents),
    )
    validated, n_shuffled = run_without_broadcasts(spark, job, "code_name")
    rejected = {
        row["row_id"]: row["reasons"] for row in validated.to_pylist() if row["reasons"]
    }
    assert (validated.num_rows, rejected) == (
        N_ROWS + 3,
        {N_ROWS + 1: "duplicate:key", N_ROWS + 2: "orphan:incident"},
    )
    assert n_shuffled < MAX_SHUFFLED_ROWS


def test_rows_preceding_their_parent_are_orphans_without_broadcasts(spark):
    child_df = spark.createDataFrame(
        enumerate(["new", "old", "new", "none", None]),
        "row_id bigint, incident_name string",
    )
    parent_df = spark.createDataFrame(
        [("old", 0), ("new", 1)], "incident_name string, since bigint"
    )
    with settings(spark, NO_BROADCASTS):
        validated_df = reject_invalid_and_orphaned_rows(
            child_df, {}, OPERATION_COMPLETED.parents[:1], {"incident": parent_df}
        )
        assert collect_as_map(validated_df, "row_id", "reasons") == {
            0: "orphan:incident",
            1: "",
            2: "",
            3: "orphan:incident",
            4: "",
        }


def test_write_restores_session_config_even_on_failure(spark, out):
    table = StoredTable(spark, out, "id bigint")
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    with settings(spark, {config_key: "1"}):
        table.write(
            spark.range(3).selectExpr("id", "'accepted' AS verdict"), Mode.APPEND
        )
        with pytest.raises(Exception, match="stopped for the test"):
            table.write(
                spark.range(3).selectExpr(
                    "string(raise_error('stopped for the test')) AS verdict"
                ),
                Mode.LOAD,
            )
        assert spark.conf.get(config_key) == "1"


def test_rows_of_late_arriving_hot_key_are_not_shuffled(
    spark, tidy_dir, messy_dir, monkeypatch
):
    assert_matches_sql_without_broadcasts(spark, messy_dir, "late_parent_retry")
    monkeypatch.setattr(skew.hot_key_test, "__defaults__", (N_ROWS // 4,))
    assert (
        count_shuffled_rows(spark, tidy_dir, "late_parent_retry", "incident_name")
        < MAX_SHUFFLED_ROWS
    )


@pytest.mark.parametrize("registered", ["fog", "hail"])
def test_retry_does_not_shuffle_pending_rows_by_incident(
    spark, tmp_path, monkeypatch, registered
):
    monkeypatch.setattr(skew.hot_key_test, "__defaults__", (N_ROWS // 4,))
    data_dir = write_single_incident_operations(tmp_path, registered)
    assert (
        count_shuffled_rows(spark, data_dir, "late_parent_retry", "incident_name")
        < MAX_SHUFFLED_ROWS
    )


def test_duplicate_detection_scales_partitions_with_row_count(
    spark, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(skew, "ROWS_PER_TASK", N_ROWS // 100)
    monkeypatch.setattr(sieve, "materialize", explain_and_materialize)
    df = spark.range(N_ROWS).selectExpr(f"id % {N_ROWS - 3} AS row_id")
    with settings(spark, NO_BROADCASTS):
        assert to_multiset(
            sieve.apply_to_duplicates(df, ["row_id"], drop_copies)
        ) == to_multiset(df.distinct())
    first_shuffle = capsys.readouterr().out.rpartition("Exchange")[2]
    assert ", 100)" in first_shuffle and "Aggregate" not in first_shuffle


@pytest.mark.parametrize("hot_key", ["0L", "NULL"])
def test_hot_key_is_aggregated_before_shuffle(spark, monkeypatch, hot_key):
    monkeypatch.setattr(skew.hot_key_test, "__defaults__", (N_ROWS // 4,))
    df = spark.range(N_ROWS, numPartitions=4).selectExpr(
        f"IF(id < 10, id % 8 + 1, {hot_key}) AS row_id"
    )
    deduplicated, n_shuffled = run_without_broadcasts(
        spark, partial(sieve.drop_rare_copies, df), "repeat_digest"
    )
    assert deduplicated.num_rows == len(set(deduplicated["row_id"].to_pylist())) == 9
    assert n_shuffled < MAX_SHUFFLED_ROWS


def test_corrections_shuffle_only_matched_rows(spark, tidy_dir, messy_dir):
    assert (
        count_shuffled_rows(spark, tidy_dir, "scorecard_after_corrections", "code_name")
        < MAX_SHUFFLED_ROWS
    )
    assert_matches_sql_without_broadcasts(
        spark, messy_dir, "scorecard_after_corrections"
    )


def test_merging_spellings_shuffles_only_remapped_rows(spark, tidy_dir, messy_dir):
    assert (
        count_shuffled_rows(spark, tidy_dir, "merge_incident_spellings", "code_name")
        < MAX_SHUFFLED_ROWS
    )
    assert_matches_sql_without_broadcasts(spark, messy_dir, "merge_incident_spellings")


def test_own_operations_view_does_not_expand_rows_per_count(
    spark, tidy_dir, messy_dir, monkeypatch
):
    assert (
        count_shuffled_rows(
            spark, tidy_dir, "own_operations_view", "user_name", "code_name"
        )
        < 2 * N_ROWS + MAX_SHUFFLED_ROWS
    )
    monkeypatch.setattr(skew.hot_key_test, "__defaults__", (3,))
    assert_matches_sql_without_broadcasts(spark, messy_dir, "own_operations_view")


def test_favourites_join_shuffles_only_matching_usage_rows(spark, tmp_path):
    agent = {"agent_letter": "A", "agent_no": 1}
    operation = {
        "code_name": "A01",
        "operation_type": "watch",
        "start_date": date(2024, 3, 1),
        "incident_name": "fog",
    }
    items = [agent | {"item_name": "rope", "item_no": n} for n in range(N_ROWS)]
    data_dir = write_tables(
        tmp_path,
        field_agent=with_row_ids([agent | {"user_name": "ann"}]),
        agent_equipment=with_row_ids(items[:3]),
        operation_completed=with_row_ids(operation | item for item in items),
    )
    assert (
        count_shuffled_rows(
            spark, data_dir, "own_operations_view", "user_name", "code_name"
        )
        < N_ROWS + MAX_SHUFFLED_ROWS
    )


def test_foreign_key_check_shuffles_row_ids_only_for_orphans(
    spark, tidy_dir, messy_dir
):
    assert (
        count_shuffled_rows(spark, tidy_dir, "check_foreign_key", "row_id")
        < MAX_SHUFFLED_ROWS
    )
    assert_matches_sql_without_broadcasts(spark, messy_dir, "check_foreign_key")


def test_stored_keys_absent_from_incoming_rows_are_not_shuffled(spark, tidy_dir):
    df = read_table(spark, tidy_dir, OPERATION_COMPLETED)
    incoming_df = df.filter("row_id IN (20, 21)")
    stored_df = df.filter("row_id != 21")
    job = partial(
        refuse_stored_keys, incoming_df, OPERATION_COMPLETED, stored_df, incoming_df
    )
    validated, n_shuffled = run_without_broadcasts(spark, job, "code_name")
    assert {row["row_id"]: row["reasons"] for row in validated.to_pylist()} == {
        20: "stored:key",
        21: "",
    }
    assert n_shuffled < MAX_SHUFFLED_ROWS


def test_publishing_does_not_shuffle_rows_by_incident(spark, tidy_dir, messy_dir):
    assert (
        count_shuffled_rows(spark, tidy_dir, "publish_agent_role", "incident_name")
        < MAX_SHUFFLED_ROWS
    )
    assert_matches_sql_without_broadcasts(spark, messy_dir, "historic_incidents")


@pytest.mark.parametrize("registered", ["fog", "hail"])
def test_hot_key_rows_are_not_shuffled_even_if_incident_is_unknown(
    spark, tmp_path, monkeypatch, registered
):
    monkeypatch.setattr(skew.hot_key_test, "__defaults__", (N_ROWS // 4,))
    data_dir = write_single_incident_operations(tmp_path, registered)
    assert (
        count_shuffled_rows(spark, data_dir, "publish_agent_role", "incident_name")
        < MAX_SHUFFLED_ROWS
    )


def test_equipment_usage_scales_partitions_with_row_count(
    spark, tidy_dir, messy_dir, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", N_ROWS // 400)
    JOBS["favourite_equipment_usage"](spark, tidy_dir).explain()
    first_shuffle = capsys.readouterr().out.rpartition("Exchange")[2]
    assert ", 400)" in first_shuffle and "Aggregate" not in first_shuffle
    monkeypatch.setattr(skew.hot_key_test, "__defaults__", (20,))
    assert_matches_sql_without_broadcasts(spark, messy_dir, "favourite_equipment_usage")
