"""Compare bulk request replay with a sequential reference implementation."""

import random
from collections import Counter
from copy import deepcopy

import pyarrow.parquet as pq
import pytest

from tableguard.model.tables import (
    FIELD_AGENT,
    FINAL_REPORT,
    INCIDENT,
    MODEL,
    PARENT_TABLES,
    WRITE_REQUEST,
)
from tableguard.operators import in_order as folding
from tableguard.operators.requests import parse_requests
from tableguard.operators.sequences import validate_in_sequence, prevalidate_requests
from tableguard.plans.changes import (
    apply_raise,
    replay_write_requests,
    retry_quarantine,
)
from tableguard.plans.loading import rejected_parent_impact
from tableguard.plans.loading.loader import load_tables
from tableguard.scratch import materialize
from tableguard.sources.files import read_table
from tableguard.sources.workspace import Workspace
from tests.support import one_at_a_time
from tests.support.compare import to_multiset, collect_as_map
from tests.support.faults import get_file_mtimes, stopped_at
from tests.support.organisation import make_operation, make_request, small_tables
from tests.support.tables import add_file, with_row_ids, write_tables


def rows_by_key(df, spec):
    rows = df.select(*spec.declared).toArrow().to_pylist()
    keyed_rows = {tuple(row[column] for column in spec.key): row for row in rows}
    assert len(keyed_rows) == len(rows)
    return keyed_rows


def submitted(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@pytest.mark.parametrize("data", ["messy_dir", "sample_dir"])
def test_replay_matches_sequential_reference(spark, out, request, data):
    workspace = Workspace(spark, request.getfixturevalue(data), out)
    load_tables(workspace, MODEL)
    tables = {
        spec.name: rows_by_key(workspace.table(spec).read(), spec) for spec in MODEL
    }
    for feed in ("write_request", "correction_request"):
        expected = one_at_a_time.replay(tables, submitted(workspace.data_dir, feed))
        assert (
            collect_as_map(
                replay_write_requests(spark, workspace.data_dir, out, feed=feed),
                "row_id",
                "verdict",
            )
            == expected
        )
    for spec in MODEL:
        assert rows_by_key(workspace.table(spec).read(), spec) == tables[spec.name]
    assert to_multiset(
        workspace.log(INCIDENT).read(), "incident_name"
    ) == dict.fromkeys(tables["incident"], 1)


def test_requests_are_applied_in_order(spark, tmp_path, out):
    row = make_operation("Q42", "2025-01-01", "2025-01-09", "new", "H3", "N1", "r11")
    new_agent = {"agent_letter": "N", "agent_no": 1}
    cases = [
        ("unmatched", make_request("update", "field_agent", **new_agent, salary=20000)),
        ("accepted", make_request("raise", "field_agent", percent=100, below=14000)),
        (
            "denied",
            make_request(
                "insert",
                "field_agent",
                role="leader",
                **new_agent,
                competence="low",
                specialty="maps",
            ),
        ),
        (
            "accepted",
            make_request(
                "insert", "field_agent", **new_agent, competence="low", specialty="maps"
            ),
        ),
        ("orphan", make_request("insert", "operation_ongoing", **row)),
        (
            "accepted",
            make_request(
                "insert", "incident", incident_name="new", incident_no=9, place="pier"
            ),
        ),
        ("accepted", make_request("insert", "operation_ongoing", **row)),
        ("duplicate", make_request("insert", "operation_ongoing", **row)),
        ("accepted", make_request("raise", "field_agent", percent=10, below=14000)),
        ("unsupported", make_request("delete", "operation_ongoing", **row)),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        **small_tables(),
        write_request=with_row_ids(req for _, req in cases),
    )
    apply_raise(spark, data_dir, out, percent=-15, below=8000)
    verdicts = collect_as_map(
        replay_write_requests(spark, data_dir, out), "row_id", "verdict"
    )
    assert verdicts == dict(enumerate((verdict for verdict, _ in cases), start=1))
    salaries = collect_as_map(read_table(spark, out, FIELD_AGENT), "agent_no", "salary")
    assert (salaries[9], salaries[1], salaries[21]) == (13090, 14300, 14200)


def test_raise_is_idempotent_across_restarts_and_appends_but_reapplied_after_reload(
    spark, tmp_path, out
):
    def append_raise_request(row_id):
        raise_request = make_request("raise", "field_agent", percent=100, below=99999)
        add_file(data_dir, "write_request", with_row_ids([raise_request], start=row_id))

    def replay_and_get_salary():
        replay_write_requests(spark, data_dir, out)
        return collect_as_map(
            read_table(spark, out, FIELD_AGENT), "agent_no", "salary"
        )[9]

    data_dir = write_tables(tmp_path / "in", **small_tables())
    workspace = Workspace(spark, data_dir, out)
    load_tables(workspace, MODEL)
    append_raise_request(1)
    with stopped_at("field_agent", committed=True):
        replay_write_requests(spark, data_dir, out)
    append_raise_request(2)
    assert replay_and_get_salary() == replay_and_get_salary() == 28000
    load_tables(workspace, [FINAL_REPORT], run="again")
    assert replay_and_get_salary() == 28000

    load_tables(workspace, MODEL)
    assert (
        collect_as_map(read_table(spark, out, FIELD_AGENT), "agent_no", "salary")[9]
        == 7000
    )
    assert replay_and_get_salary() == 28000


def test_unique_key_updates_match_sequential_validation_across_pages(spark, tmp_path):
    rng = random.Random(5)
    requests = with_row_ids(
        make_request(
            rng.choice(["insert", "update", "update"]),
            "incident",
            incident_name=rng.choice(["beacon", "drift", "squall", "x", "y"]),
            incident_no=rng.choice([301, 302, 310, 1, 2, 3, 4]),
            place="pier",
        )
        for _ in range(60)
    )
    assert_matches_sequential_validation(
        spark, tmp_path, INCIDENT, requests, page_rows=25
    )


def test_partial_foreign_key_updates_match_sequential_validation_across_pages(
    spark, tmp_path
):
    rng = random.Random(6)
    values_by_column = {
        "agent_letter": "KKPS",
        "agent_no": [21, 52, 9],
        "leader_letter": "HM",
        "leader_no": [3, 40],
    }

    def make_random_payload():
        columns = rng.sample(list(values_by_column), rng.choice([1, 1, 1, 2, 3]))
        return {
            column: rng.choice([*values_by_column[column], None]) for column in columns
        }

    requests = with_row_ids(
        make_request(
            verb,
            "final_report",
            report_date="2020-02-20",
            title=rng.choice(["Towed", "New"]),
            **make_random_payload(),
        )
        for verb in rng.choices(["update", "insert"], [15, 1], k=200)
    )
    assert_matches_sequential_validation(
        spark, tmp_path, FINAL_REPORT, requests, page_rows=30
    )


def test_single_partial_foreign_key_update_on_hot_row_takes_one_pass(
    spark, tmp_path, monkeypatch
):
    payloads = [
        {"leader_letter": "H", "leader_no": 3},
        {"n_lines": 1},
        {"agent_letter": "K", "agent_no": 21},
    ] * 10_000
    payloads[20_000] = {"agent_no": 52}
    requests = with_row_ids(
        make_request(
            "update", "final_report", report_date="2020-02-20", title="Towed", **payload
        )
        for payload in payloads
    )
    page_sizes, original_folded = [], folding._folded
    monkeypatch.setattr(
        folding,
        "_folded",
        lambda page_df, *args: page_sizes.append(page_df.count())
        or original_folded(page_df, *args),
    )
    assert_matches_sequential_validation(
        spark, tmp_path, FINAL_REPORT, requests, page_rows=5
    )
    assert page_sizes == [1]


def assert_matches_sequential_validation(spark, directory, spec, requests, page_rows):
    data_dir = write_tables(directory, **small_tables(), write_request=requests)
    tables = {
        table_spec: read_table(spark, data_dir, table_spec)
        for table_spec in (spec, *spec.parents)
    }
    expected = one_at_a_time.replay(
        {
            table_spec.name: rows_by_key(df, table_spec)
            for table_spec, df in tables.items()
        },
        requests,
    )

    parents = {
        parent.name: tables[parent].selectExpr(*parent.key, "0L AS since")
        for parent in spec.parents
    }
    prevalidated_df = materialize(
        prevalidate_requests(
            parse_requests(read_table(spark, data_dir, WRITE_REQUEST), spec),
            spec,
            parents,
        )
    )
    assert (
        collect_as_map(
            validate_in_sequence(
                prevalidated_df, spec, tables[spec], parents, page_rows
            ),
            "row_id",
            "verdict",
        )
        == expected
    )


@pytest.mark.parametrize("data", ["messy_dir", "sample_dir"])
def test_quarantine_retry_and_parent_impact_match_sequential_reference(
    spark, out, request, data
):
    workspace = Workspace(spark, request.getfixturevalue(data), out)
    tables = {spec.name: {} for spec in MODEL}
    orphans = one_at_a_time.load(
        tables, {spec.name: submitted(workspace.data_dir, spec.name) for spec in MODEL}
    )
    orphans = {
        name: [row for row, verdict in results if verdict == "orphan"]
        for name, results in orphans.items()
    }

    impacts = (
        rejected_parent_impact(spark, workspace.data_dir, out)
        .orderBy("n_freed", "row_id")
        .collect()
    )
    for parent in PARENT_TABLES:
        keys_by_row_id = {
            row["row_id"]: tuple(map(row.get, parent.key))
            for row in submitted(workspace.data_dir, parent.name)
        }
        parent_impacts = [
            impact for impact in impacts if impact.table_name == parent.name
        ]
        for impact in parent_impacts[:3] + parent_impacts[-3:]:
            corrected_tables = {name: dict(rows) for name, rows in tables.items()}
            corrected_tables[parent.name][keys_by_row_id[impact.row_id]] = {}
            retry_results = one_at_a_time.load(
                corrected_tables, deepcopy(orphans)
            ).values()
            assert (
                sum(
                    verdict == "accepted"
                    for results in retry_results
                    for _, verdict in results
                )
                == impact.n_freed
            )

    expected = Counter()
    corrections = submitted(workspace.data_dir, "correction_request")
    for spec in MODEL:
        inserts = [
            req
            for req in corrections
            if (req["verb"], req["target_table"]) == ("insert", spec.name)
        ]
        one_at_a_time.replay(
            tables,
            [req | {"actor_role": "owner"} for req in inserts if spec in PARENT_TABLES],
        )
        for row, verdict in one_at_a_time.load(tables, {spec.name: orphans[spec.name]})[
            spec.name
        ]:
            outcome = {"accepted": "released", "orphan": "waiting"}.get(
                verdict, verdict
            )
            expected[
                spec.name,
                row["row_id"],
                outcome,
                ",".join(one_at_a_time.missing_parents(tables, spec, row)),
            ] += 1

    with stopped_at("equipment", committed=True):
        retry_quarantine(spark, workspace.data_dir, out)
    assert to_multiset(retry_quarantine(spark, workspace.data_dir, out)) == expected
    mtimes_before = get_file_mtimes(out)
    assert (
        to_multiset(retry_quarantine(spark, workspace.data_dir, out)) == expected
        and get_file_mtimes(out) == mtimes_before
    )
    for spec in MODEL:
        assert rows_by_key(workspace.table(spec).read(), spec) == tables[spec.name]
    assert to_multiset(
        workspace.log(INCIDENT).read(), "incident_name"
    ) == dict.fromkeys(tables["incident"], 1)


@pytest.mark.parametrize(
    "job", [replay_write_requests, retry_quarantine, rejected_parent_impact]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
