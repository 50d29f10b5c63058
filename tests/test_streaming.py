"""Streaming results must match a single batch run regardless of batch boundaries, arrival order or restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tableguard import streaming
from tableguard.model.tables import FIELD_AGENT, OPERATION_COMPLETED, OPERATION_ONGOING
from tableguard.sources.files import read_table
from tableguard.sources.store import StoredTable
from tableguard.sources.workspace import Workspace
from tests.support.compare import (
    assert_matches_sql,
    to_multiset,
    collect_as_map,
    query_duckdb,
    to_tuples,
)
from tests.support.faults import stopped_at
from tests.support.messy import generate_messy_tables
from tests.support.organisation import (
    make_agent,
    make_operation,
    make_request,
    small_tables,
)
from tests.support.tables import add_file, with_row_ids, write_tables

VALID_INCIDENTS_SQL = """
    SELECT actor, date_trunc('second', entered_at), incident_name, incident_no, place FROM incident
    WHERE length(incident_name) <= 30 AND length(place) <= 30 AND length(actor) <= 25 AND incident_no IS NOT NULL
"""


def run_in_three_batches_with_failures(
    spark, job, streamed_tables, failure_dir, tmp_path
):
    """Run a job on the messy tables in three out-of-order batches, failing once after a commit and once before one."""
    tables = generate_messy_tables(seed=2)
    stream_inputs = {name: tables.pop(name) for name in streamed_tables}
    data_dir, out = tmp_path / "in", tmp_path / "out"
    for name, rows in tables.items():
        add_file(data_dir, name, rows)
    for batch_index in range(3):
        for name, rows in stream_inputs.items():
            add_file(
                data_dir,
                name,
                rows[batch_index::3] + random.Random(batch_index).sample(rows, 10),
            )
        if batch_index == 0:
            first_result = to_multiset(job(spark, data_dir, out))
        else:
            with stopped_at(failure_dir, committed=batch_index == 1):
                job(spark, data_dir, out)
    return data_dir, first_result, job(spark, data_dir, out)


@pytest.mark.parametrize(
    ("job", "streamed", "folder"),
    [
        (streaming.stream_agent_scorecard, ["operation_completed"], "live_scorecard"),
        (
            streaming.stream_daily_violations,
            ["operation_completed"],
            "daily_violations",
        ),
        (streaming.stream_incident_mean_grade, ["observation"], "live_mean_grade"),
        (
            streaming.stream_historic_incidents,
            ["incident", "operation_completed"],
            "announced_incidents",
        ),
        (streaming.stream_ingest, ["operation_ongoing"], "operation_ongoing"),
        (
            streaming.stream_linked_ingest,
            ["team_leader", "field_agent", "operation_completed"],
            "operation_completed",
        ),
        (streaming.stream_route_requests, ["write_request"], "routed/incident"),
        (streaming.stream_agent_upserts, ["write_request"], "field_agent"),
    ],
)
def test_stream_matches_sql_despite_reordering_redelivery_and_failures(
    spark, tmp_path, job, streamed, folder
):
    data_dir, _, result_df = run_in_three_batches_with_failures(
        spark, job, streamed, folder, tmp_path
    )
    assert_matches_sql(result_df.toArrow(), data_dir, job.__name__)


def test_audit_log_is_append_only_and_deduplicated_by_name(spark, tmp_path):
    data_dir, first_entries, log_df = run_in_three_batches_with_failures(
        spark, streaming.stream_audit, ["incident"], "incident_arrival_log", tmp_path
    )
    valid_rows = set(to_tuples(query_duckdb(data_dir, VALID_INCIDENTS_SQL)))
    log_entries = to_multiset(log_df)
    assert first_entries <= log_entries and set(log_entries) <= valid_rows
    assert sorted(entry[2] for entry in log_entries.elements()) == sorted(
        {row[2] for row in valid_rows}
    )


def test_backlog_is_processed_in_multiple_micro_batches(spark, tmp_path, out):
    for row in small_tables()["operation_completed"][:3]:
        add_file(tmp_path, "operation_completed", [row])
    scorecard_df = streaming.stream_agent_scorecard(spark, tmp_path, out, batch_bytes=1)
    assert collect_as_map(scorecard_df, "agent_no", "n_operations") == {9: 2, 64: 1}
    assert len(list((tmp_path / "out" / "live_scorecard").iterdir())) == 3
    assert any((tmp_path / "out" / "_checkpoints").rglob("*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path, out):
    first, second = small_tables()["incident"][:2]
    add_file(tmp_path, "incident", [first])
    with ThreadPoolExecutor(1) as pool:
        log_future = pool.submit(
            streaming.stream_audit, spark, tmp_path, out, every="1 second"
        )
        while not (spark.streams.active or log_future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                add_file(tmp_path, "incident", [first, second])
                query.processAllAvailable()
            finally:
                query.stop()
        assert collect_as_map(log_future.result(), "incident_name", "incident_no") == {
            "beacon": 301,
            "drift": 302,
        }


def test_late_insert_supersedes_existing_row_and_applies_pending_updates(
    spark, tmp_path, out
):
    key = {"agent_letter": "N", "agent_no": 1}
    early_update, late_insert, *other_requests = with_row_ids(
        [
            make_request("update", "field_agent", **key, salary=1),
            make_request(
                "insert", "field_agent", **key, competence="low", specialty="maps"
            ),
            make_request("update", "field_agent", **key, competence="high"),
            make_request(
                "insert",
                "field_agent",
                **key,
                salary=2,
                competence="none",
                specialty="none",
            ),
            make_request("update", "field_agent", **key, specialty="radio"),
        ]
    )
    data_dir = write_tables(
        tmp_path / "in", write_request=[early_update, *other_requests]
    )
    workspace = Workspace(spark, data_dir, out)
    table = workspace.table(FIELD_AGENT)
    pending_table = workspace.waiting(FIELD_AGENT)

    assert to_multiset(streaming.stream_agent_upserts(spark, data_dir, out)) == {
        ("N", 1, 2, "none", "radio", 1): 1
    }
    assert collect_as_map(pending_table.quarantine(), "request_id", "verdict") == {
        1: "unmatched",
        3: "unmatched",
    }

    add_file(data_dir, "write_request", [late_insert])
    assert to_multiset(streaming.stream_agent_upserts(spark, data_dir, out)) == {
        ("N", 1, 13000, "high", "radio", 2): 1
    }
    assert collect_as_map(pending_table.quarantine(), "request_id", "verdict") == {
        1: "unmatched"
    }
    assert collect_as_map(table.quarantine(), "request_id", "verdict") == {
        4: "duplicate"
    }


def test_routed_rows_are_cast_and_repaired(spark, tmp_path, out):
    requests = [
        make_request(
            "insert",
            "field_agent",
            agent_letter="N",
            agent_no="007",
            competence="low",
            specialty="maps",
        ),
        make_request(
            "insert",
            "operation_ongoing",
            **make_operation("Q42", "2022-03-06", "2022-06-30", "x", "A1", "N7", "a1"),
        ),
    ]
    streaming.stream_route_requests(
        spark, write_tables(tmp_path / "in", write_request=with_row_ids(requests)), out
    )
    assert to_multiset(
        read_table(spark, f"{out}/routed", FIELD_AGENT), "agent_no", "salary"
    ) == {(7, 13000): 1}
    assert to_multiset(
        read_table(spark, f"{out}/routed", OPERATION_ONGOING), "end_date"
    ) == {(date(2022, 4, 10),): 1}


def test_stream_ingest_supports_agents_and_completed_operations(spark, tmp_path, out):
    tables = small_tables()
    tables["field_agent"] = with_row_ids(
        [make_agent("P9", 20000, "expert"), make_agent("S64", 1, None)], start=5
    )
    data_dir = write_tables(tmp_path / "in", **tables)
    streaming.stream_ingest(spark, data_dir, out, table="field_agent")
    add_file(data_dir, "field_agent", with_row_ids([make_agent("P9", None, "novice")]))
    agents_df = streaming.stream_ingest(spark, data_dir, out, table="field_agent")
    assert set(to_multiset(agents_df)) == {
        (1, 13000, "accepted"),
        (5, 20000, "duplicate"),
        (6, 1, "missing"),
    }

    operations_df = streaming.stream_ingest(
        spark, data_dir, out, table="operation_completed"
    )
    assert to_multiset(operations_df, "verdict", "row_id IN (1, 2, 4)") == {
        ("accepted", True): 3,
        ("orphan", False): 3,
    }
    with pytest.raises(ValueError, match="exactly one key"):
        streaming.stream_ingest(spark, data_dir, out, table="incident")


def test_micro_batch_scans_only_matching_months_of_stored_table(
    spark, tmp_path, out, monkeypatch
):
    tables = small_tables()
    base_row = tables.pop("operation_ongoing")[0]
    for name, rows in tables.items():
        add_file(tmp_path / "in", name, rows)
    for i, month in enumerate([1, 2, 3, 4, 5, 2]):
        daily_rows = (
            base_row | {"row_id": 100 * i + day, "start_date": date(2022, month, day)}
            for day in range(1, 21)
        )
        add_file(tmp_path / "in", "operation_ongoing", list(daily_rows))
        time.sleep(0.01)

    scanned_row_counts = []
    original_read = StoredTable.read

    def read_with_scan_metrics(table, *args, **kwargs):
        if "where" in kwargs:
            filtered_df = table._scan(table.commits.history(), "rows").filter(
                kwargs["where"]
            )
            filtered_df.collect()
            scan = (
                filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
            )
            scanned_row_counts.append(scan.metrics().apply("numOutputRows").value())
        return original_read(table, *args, **kwargs)

    monkeypatch.setattr(StoredTable, "read", read_with_scan_metrics)
    verdicts_df = streaming.stream_ingest(spark, tmp_path / "in", out, batch_bytes=1)
    assert to_multiset(verdicts_df, "verdict") == {
        ("accepted",): 100,
        ("duplicate",): 20,
    }
    assert scanned_row_counts == [0, 0, 0, 0, 20]


def test_operation_stays_pending_until_agent_and_leader_are_stored(
    spark, tmp_path, out
):
    tables = small_tables()
    staff_tables = {name: tables.pop(name) for name in ("field_agent", "team_leader")}
    workspace = Workspace(spark, write_tables(tmp_path / "in", **tables), out)

    def ingest_and_read_state():
        streaming.stream_linked_ingest(spark, workspace.data_dir, out)
        pending_reasons = to_multiset(
            workspace.waiting(OPERATION_COMPLETED).quarantine(), "reasons"
        )
        return workspace.table(OPERATION_COMPLETED).read().count(), pending_reasons

    assert ingest_and_read_state() == (
        0,
        {("orphan:field_agent,orphan:team_leader",): 6},
    )
    add_file(workspace.data_dir, "field_agent", staff_tables["field_agent"])
    add_file(workspace.data_dir, "team_leader", staff_tables["team_leader"][:1])
    assert ingest_and_read_state() == (5, {("orphan:team_leader",): 1})
