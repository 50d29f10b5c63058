"""What the writing jobs leave behind, and that stopping or repeating them does no harm."""

import shutil
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from tableguard.model.roles import AGENT, LEADER
from tableguard.model.tables import (
    FIELD_AGENT,
    FINAL_REPORT,
    INCIDENT,
    MODEL,
    OBSERVATION,
    OPERATION_COMPLETED,
    OPERATION_ONGOING,
    WRITE_REQUEST,
)
from tableguard.operators.requests import filter_requests
from tableguard.plans import access, changes, loading, quality
from tableguard.plans.access.publishing import register_role_views, role_root
from tableguard.plans.full_run import full_run
from tableguard.plans.loading.loader import load_tables
from tableguard.sources.workspace import Workspace
from tests.support.compare import assert_matches_sql, to_multiset, collect_as_map
from tests.support.faults import get_file_mtimes, stopped_at
from tests.support.messy import generate_messy_tables
from tests.support.organisation import (
    ENTERED_AT,
    tables_with_violations,
    incident,
    small_tables,
)
from tests.support.tables import add_file, with_row_ids, write_tables


@pytest.fixture
def space(spark, messy_dir, out):
    return Workspace(spark, messy_dir, out)


def test_full_run_resumes_after_a_stop_at_any_stage(spark, messy_dir, out, space):
    for stage in ("incident_log", "operation_completed", "editions/agent"):
        with stopped_at(stage):
            full_run(spark, messy_dir, out)
    assert_matches_sql(full_run(spark, messy_dir, out).toArrow(), messy_dir, "full_run")

    written = get_file_mtimes(out)
    assert_matches_sql(full_run(spark, messy_dir, out).toArrow(), messy_dir, "full_run")
    assert get_file_mtimes(out) == written

    assert to_multiset(space.log(INCIDENT).read(), *INCIDENT.declared) == to_multiset(
        space.table(INCIDENT).read(), *INCIDENT.declared
    )
    assert [
        len(register_role_views(spark, out, role)) for role in ("leader", "agent")
    ] == [9, 4]


def test_strict_rebuild_accounts_for_every_row_and_stores_only_clean_ones(
    spark, messy_dir, out, space
):
    loading.rebuild_dataset_strict(spark, messy_dir, out)
    for spec in MODEL:
        kept = to_multiset(space.table(spec).read(), "row_id") + to_multiset(
            space.table(spec).quarantine(), "row_id"
        )
        assert kept == dict.fromkeys(to_multiset(space.submitted(spec), "row_id"), 1)
    assert all(
        row.n_rows == row.n_clean
        for row in quality.data_quality_summary(spark, out).collect()
    )


def test_each_check_can_reject_or_warn(spark, small_dir, out):
    space = Workspace(spark, small_dir, out)
    load_tables(space, [FIELD_AGENT])
    assert collect_as_map(
        space.table(FIELD_AGENT).warnings(), "verdict", "failed_checks"
    ) == {"accepted": "salary"}
    load_tables(space, [FIELD_AGENT], enforced=["field_agent.salary"])
    assert collect_as_map(
        space.table(FIELD_AGENT).quarantine(), "agent_no", "reasons"
    ) == {9: "check:salary"}
    with pytest.raises(ValueError, match="unknown checks"):
        load_tables(space, [FIELD_AGENT], enforced=["field_agent.height"])


def test_a_load_of_changed_input_replaces_table_log_and_quarantine(
    spark, tmp_path, out
):
    add_file(
        tmp_path,
        "incident",
        with_row_ids([incident("a", 1), incident("b", 1)], start=10),
    )
    loading.load_incidents(spark, tmp_path, out)
    add_file(tmp_path, "incident", with_row_ids([incident("a", 2)]))
    loading.load_incidents(spark, tmp_path, out)

    space = Workspace(spark, tmp_path, out)
    for stored in (space.table(INCIDENT), space.log(INCIDENT)):
        assert collect_as_map(stored.read(), "incident_name", "incident_no") == {
            "a": 2,
            "b": 1,
        }
    assert collect_as_map(space.table(INCIDENT).quarantine(), "row_id", "reasons") == {
        10: "duplicate:key"
    }


@pytest.mark.parametrize(
    ("job", "last_folder"),
    [
        (changes.ingest_batch, "operation_completed"),
        (changes.audit_incident_inserts, "incident_log"),
        (changes.append_rows, "final_report"),
        (changes.merge_operation_updates, "operation_ongoing"),
        (changes.scorecard_after_corrections, "corrected_scorecard"),
        (changes.merge_incident_spellings, "incident_merges"),
        (changes.apply_raise, "field_agent"),
        (changes.salary_history_replay, "field_agent"),
        (loading.late_parent_retry, "final_report"),
    ],
)
def test_a_change_takes_effect_once_despite_stops_and_redeliveries(
    spark, messy_dir, tmp_path, out, job, last_folder
):
    def deliver_again(name):
        if job is loading.late_parent_retry:
            return messy_dir
        return str(
            shutil.copytree(
                messy_dir,
                tmp_path / name,
                copy_function=shutil.copyfile,
                dirs_exist_ok=True,
            )
        )

    with stopped_at(last_folder):
        job(spark, messy_dir, out)
    job(spark, deliver_again("elsewhere"), out)
    written = get_file_mtimes(out)
    assert_matches_sql(
        job(spark, deliver_again("elsewhere"), out).toArrow(), messy_dir, job.__name__
    )
    assert get_file_mtimes(out) == written


@pytest.mark.parametrize(
    ("job", "spec", "last_folder"),
    [
        (changes.ingest_batch, OPERATION_COMPLETED, "intake/insert-operations"),
        (changes.audit_incident_inserts, INCIDENT, "incident_log"),
        (changes.append_rows, FINAL_REPORT, "intake/append"),
        (changes.merge_operation_updates, OPERATION_ONGOING, "operation_ongoing"),
        (
            changes.scorecard_after_corrections,
            OPERATION_COMPLETED,
            "corrected_scorecard",
        ),
        (changes.salary_history_replay, FIELD_AGENT, "field_agent"),
    ],
)
def test_overlapping_batches_leave_what_one_batch_would(
    spark, messy_dir, tmp_path, out, job, spec, last_folder
):
    tables = generate_messy_tables(seed=1)
    tables["write_request"] = [
        sent for sent in tables["write_request"] if sent["row_id"] < 2**33 + 3000
    ]
    earlier_dir = write_tables(tmp_path / "earlier", **tables)
    with stopped_at(last_folder, committed=last_folder.startswith("intake")):
        job(spark, earlier_dir, out)
    stepwise, at_once = (
        Workspace(spark, messy_dir, root) for root in (out, tmp_path / "at_once")
    )
    results = [
        to_multiset(job(spark, messy_dir, space.root)) for space in (stepwise, at_once)
    ]

    assert to_multiset(stepwise.table(spec).read(), *spec.declared) == to_multiset(
        at_once.table(spec).read(), *spec.declared
    )
    assert to_multiset(stepwise.table(spec).quarantine(), "request_id") == to_multiset(
        at_once.table(spec).quarantine(), "request_id"
    )
    assert to_multiset(stepwise.log(INCIDENT).read()) == to_multiset(
        at_once.log(INCIDENT).read()
    )
    assert results[0].total() == results[1].total()


def test_only_a_rebuild_resets_the_tables_that_a_load_was_not_asked_for(
    spark, tmp_path, out
):
    space = Workspace(
        spark, write_tables(tmp_path / "in", **tables_with_violations()), out
    )
    full_run(spark, space.data_dir, out)
    changes.audit_incident_inserts(spark, space.data_dir, out)

    def state():
        salary = space.table(FIELD_AGENT).read().filter("agent_no = 52").first().salary
        return (
            salary,
            space.table(INCIDENT).read().count(),
            space.log(INCIDENT).read().count(),
        )

    for load in (
        loading.load_equipment,
        loading.load_final_reports,
        loading.load_operations,
    ):
        load(spark, space.data_dir, out)
    written = get_file_mtimes(out)
    for review in (loading.load_warnings, loading.rejected_parent_impact):
        assert not review(spark, space.data_dir, out).isEmpty()
    assert get_file_mtimes(out) == written and state() == (26400, 5, 5)

    loading.rebuild_dataset(spark, space.data_dir, out)
    assert state() == (24000, 4, 4)


def test_ingest_appends_after_the_stored_rows_and_quarantines_the_original_text(
    spark, messy_dir, out, space
):
    verdicts = changes.ingest_batch(spark, messy_dir, out).filter(
        "target_table = 'operation_completed'"
    )
    verdicts = collect_as_map(verdicts, "row_id", "verdict")
    table = space.table(OPERATION_COMPLETED)
    before = to_multiset(space.submitted(OPERATION_COMPLETED))

    after = to_multiset(table.read())
    assert before < after and (after - before).total() == list(verdicts.values()).count(
        "accepted"
    )
    assert min(row[0] for row in after - before) > max(row[0] for row in before)

    sent = collect_as_map(space.submitted(WRITE_REQUEST).distinct(), "row_id", "cells")
    refused = {
        row_id: sent[row_id]
        for row_id, verdict in verdicts.items()
        if verdict != "accepted"
    }
    assert collect_as_map(table.quarantine(), "request_id", "request.cells") == refused


def test_every_update_is_merged_or_quarantined(spark, messy_dir, out, space):
    merged = changes.merge_operation_updates(spark, messy_dir, out)
    sent = (
        filter_requests(space.submitted(WRITE_REQUEST), OPERATION_ONGOING, "update")
        .distinct()
        .count()
    )
    refused = to_multiset(space.table(OPERATION_ONGOING).quarantine(), "verdict")
    assert set(refused) == {("malformed",), ("orphan",), ("unmatched",)}
    assert merged.selectExpr("sum(n_updates)").first()[0] + refused.total() == sent


def test_append_sets_malformed_requests_aside(spark, messy_dir, out, space):
    appended = (
        changes.append_rows(spark, messy_dir, out).filter("origin = 'appended'").count()
    )
    sent = (
        filter_requests(space.submitted(WRITE_REQUEST), FINAL_REPORT, "insert")
        .distinct()
        .count()
    )
    assert to_multiset(space.table(FINAL_REPORT).quarantine(), "verdict") == {
        ("malformed",): sent - appended
    }


def test_merging_spellings_rewrites_the_incidents_and_all_that_refers_to_them(
    spark, tmp_path, out
):
    tables = small_tables()
    first = tables["operation_completed"][0]
    tables["incident"] += with_row_ids(
        [incident("Drift ", 999), incident("DRIFT", None)], start=10
    )
    tables["operation_completed"] += [
        first | {"row_id": 0, "incident_name": "DRIFT"},
        first | {"row_id": 9, "incident_name": "Drift ", "item_no": 11},
    ]
    tables["observation"] = with_row_ids(
        {"incident_no": number} for number in (999, 302, 5, None)
    )
    space = Workspace(spark, write_tables(tmp_path / "in", **tables), out)
    changes.merge_incident_spellings(spark, space.data_dir, out)

    assert set(collect_as_map(space.table(INCIDENT).read(), "row_id", "place")) == {
        1,
        2,
        3,
        11,
    }
    assert collect_as_map(
        spark.read.parquet(f"{out}/incident_merges/*/part=rows"),
        "row_id",
        "survivor_id",
    ) == {10: 2}
    assert collect_as_map(space.table(OBSERVATION).read(), "row_id", "incident_no") == {
        1: 302,
        2: 302,
        3: 5,
        4: None,
    }
    completed = space.table(OPERATION_COMPLETED)
    assert to_multiset(completed.read(), "incident_name") == {
        ("drift",): 4,
        ("squall",): 3,
    }
    assert collect_as_map(completed.quarantine(), "row_id", "reasons") == {
        0: "duplicate:key"
    }
    assert to_multiset(space.table(FINAL_REPORT).read()) == to_multiset(
        space.submitted(FINAL_REPORT)
    )


def test_a_raise_compounds_only_under_a_new_name(spark, small_dir, out):
    for batch in (None, None, "again"):
        changes.apply_raise(spark, small_dir, out, percent=50, below=11000, batch=batch)
    space = Workspace(spark, small_dir, out)
    stored = space.table(FIELD_AGENT).read()
    submitted = space.submitted(FIELD_AGENT)
    assert collect_as_map(stored, "agent_no", "salary") == collect_as_map(
        submitted, "agent_no", "salary"
    ) | {9: 15750}
    assert to_multiset(stored.drop("salary")) == to_multiset(submitted.drop("salary"))


def test_waiting_rows_are_released_once_when_their_incident_comes(spark, tmp_path, out):
    tables = small_tables()
    late = tables["incident"].pop(0) | {"entered_at": ENTERED_AT + timedelta(days=9)}
    data_dir = write_tables(tmp_path / "in", **tables)
    table = Workspace(spark, data_dir, out).table(OPERATION_ONGOING)

    assert to_multiset(loading.late_parent_retry(spark, data_dir, out), "outcome") == {
        ("waiting",): 3
    }
    assert (table.read().count(), table.quarantine().count()) == (0, 3)

    add_file(data_dir, "incident", [late])
    assert to_multiset(
        loading.late_parent_retry(spark, data_dir, out), "released_at"
    ) == {(late["entered_at"],): 3}
    add_file(data_dir, "incident", [late])
    assert loading.late_parent_retry(spark, data_dir, out).isEmpty()
    assert (table.read().count(), table.quarantine().count()) == (3, 0)


@pytest.mark.parametrize(
    ("job", "role", "kept"),
    [
        (access.publish_agent_role, AGENT, "leader_names"),
        (access.publish_leader_role, LEADER, "leader_stats"),
    ],
)
def test_publishing_again_withdraws_what_the_policy_no_longer_grants(
    spark, small_dir, out, job, role, kept
):
    def datasets_under(root):
        return {path.relative_to(root).parts[0] for path in root.rglob("*.parquet")}

    job(spark, small_dir, out)
    old_root = Path(role_root(spark, out, role.name).removeprefix("file:"))
    assert datasets_under(old_root) == set(role.reads)
    assert spark.table(f"{role.name}_role_final_report").count() == 2

    assert to_multiset(
        job(spark, small_dir, out, role=replace(role, reads=(kept,))),
        "dataset",
        "n_rows",
    ) == {(kept, 3): 1}
    assert datasets_under(
        Path(role_root(spark, out, role.name).removeprefix("file:"))
    ) == {kept}
    assert old_root.stat().st_mode & 0o077 == 0
    assert list(register_role_views(spark, out, role.name)) == [kept]
    assert not spark.catalog.tableExists(f"{role.name}_role_final_report")


def test_allowed_and_denied_requests_go_to_separate_folders(
    spark, messy_dir, out, space
):
    denied = access.write_permission_audit(spark, messy_dir, out)
    allowed = space.table(WRITE_REQUEST).read()
    assert set(denied.inputFiles()).isdisjoint(allowed.inputFiles())
    assert to_multiset(denied, "row_id") + to_multiset(
        allowed, "row_id"
    ) == to_multiset(space.submitted(WRITE_REQUEST).distinct(), "row_id")
