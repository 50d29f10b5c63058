"""Compare job output on a small dataset with hand-computed expected results."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from tableguard.jobs import JOBS
from tableguard.model.tables import INCIDENT, OPERATION_ONGOING, TEAM_LEADER
from tableguard.plans import access, changes, layout, loading, reports
from tableguard.plans.reports import staff
from tableguard.sources.workspace import Workspace
from tests.support.compare import to_multiset
from tests.support.organisation import (
    ENTERED_AT,
    make_agent,
    tables_with_violations,
    make_request,
    small_tables,
)
from tests.support.tables import add_file, with_row_ids, write_tables

AGENT = "agent_letter || agent_no"
ITEM = "item_name || item_no"
LOGGED_AT = ENTERED_AT.replace(microsecond=0)

# Maps each job name to the columns to compare and the rows expected on the small tables.
EXPECTED_ON_SMALL_TABLES = {
    "table_scan": (
        ["code_name", "success"],
        [("B07", 1)] * 3 + [("F33", 0), ("N58", 1), ("N58", 0)],
    ),
    "all_operations": (["status"], [("ongoing",)] * 3 + [("completed",)] * 6),
    "leader_names_view": ([], [("H",), ("M",), ("W",)]),
    "leader_stats_view": ([], [(letter, None, None, None) for letter in "HMW"]),
    "operation_history_view": (
        ["code_name", "leader_letter"],
        [("B07", "H")] * 3 + [("F33", "M")] + [("N58", "H")] * 2,
    ),
    "historic_incidents": ([], [("drift", "drift")] * 3 + [("squall", "squall")] * 3),
    "publish_agent_role": (
        ["dataset", "n_rows"],
        [
            ("final_report", 2),
            ("leader_names", 3),
            ("operation_history", 6),
            ("historic_incidents", 6),
        ],
    ),
    "agent_scorecard": (
        [],
        [("P", 9, "67 %", 3), ("S", 64, "50 %", 2), ("K", 21, "100 %", 1)],
    ),
    "agent_operation_stats": (
        [],
        [("K", 21, 2, 1, 1), ("K", 52, 1, 0, 0), ("P", 9, 3, 2, 1), ("S", 64, 2, 2, 1)],
    ),
    "agent_equipment_detail": (
        [AGENT, ITEM, "type_name"],
        [
            ("K21", "r11", "line"),
            ("K21", "t30", "lamp"),
            ("K52", "v44", "lamp"),
            ("P9", "r12", "hawser"),
        ],
    ),
    "operation_agent_bridge": (
        [f"code_name || ' ' || {AGENT}"],
        [
            (pair,)
            for pair in (
                "L10 K21",
                "L10 P9",
                "lx9 K52",
                "B07 P9",
                "B07 S64",
                "F33 P9",
                "N58 K21",
                "N58 S64",
            )
        ],
    ),
    "operation_item_bridge": (
        [f"code_name || ' ' || {ITEM}"],
        [
            (pair,)
            for pair in (
                "L10 r11",
                "L10 r12",
                "lx9 v44",
                "B07 r12",
                "B07 t30",
                "F33 z50",
                "N58 r11",
                "N58 v44",
            )
        ],
    ),
    "normalize_operations": (
        ["code_name", "status", "success", "n_agents", "n_items", "conflicting"],
        [
            ("L10", "ongoing", None, 2, 2, False),
            ("lx9", "ongoing", None, 1, 1, False),
            ("B07", "completed", 1, 2, 2, False),
            ("F33", "completed", 0, 1, 1, False),
            ("N58", "completed", 0, 2, 2, True),
        ],
    ),
    "own_operations_view": (
        ["user_name", "code_name", "n_items", "n_favourite_items", "n_teammates"],
        [
            ("agent.K", "L10", 1, 1, 1),
            ("agent.K", "lx9", 1, 1, 0),
            ("agent.K", "N58", 1, 1, 1),
        ]
        + [
            ("agent.P", "L10", 1, 1, 1),
            ("agent.P", "B07", 2, 1, 1),
            ("agent.P", "F33", 1, 0, 0),
        ]
        + [("agent.S", "B07", 1, 0, 1), ("agent.S", "N58", 1, 0, 1)],
    ),
    "clamp_end_date": (
        ["start_week", "end_week", "string(end_by_week)", "string(end_by_days)"],
        [(10, 26, "2022-04-10", "2022-04-10")] * 2
        + [(36, 41, "2022-10-15", "2022-10-09"), (44, 47, "2019-11-25", "2019-11-25")]
        + [(6, 6, "2020-02-14", "2020-02-14")] * 3
        + [(51, 9, "2022-02-28", "2022-01-24")] * 2,
    ),
    "apply_raise": (
        [AGENT, "new_salary"],
        [("K21", 15620), ("K52", 26400), ("P9", 7700), ("S64", 20906)],
    ),
    "agents_by_competence": (
        ["sort_no", AGENT],
        [(1, "P9"), (2, "K52"), (3, "S64"), (4, "K21")],
    ),
    "operations_by_end_date": (
        ["sort_no", "code_name"],
        list(enumerate(["F33", *["B07"] * 3, "N58", "N58"], 1)),
    ),
    "clustered_write_operations": (
        ["end_month", "n_rows"],
        [("2019-11", 1), ("2020-02", 3), ("2022-02", 2)],
    ),
    "reports_before_operations": ([], [(2, "too_early", date(2019, 11, 4), 5)]),
    "stream_audit": (
        ["logged_at", "incident_no"],
        [(LOGGED_AT, 301), (LOGGED_AT, 302), (LOGGED_AT, 310)],
    ),
}

EXPECTED_WITH_VIOLATIONS = {
    "check_not_null": (
        [],
        [("incident", 104, "incident_no"), ("field_agent", 103, "competence")],
    ),
    "check_declared_limits": (
        [],
        [("equipment_type", 101, "type_name", 21), ("final_report", 102, "title", 31)],
    ),
    "check_range": (
        ["table_name", "bad_value", "side"],
        [
            ("team_leader", 36000, "high"),
            ("field_agent", 7000, "low"),
            ("equipment_type", 16, "high"),
        ],
    ),
    "check_range_excluding": ([], [("team_leader", 101, "leader_no", 13)]),
    "check_denylist": ([], [("field_agent", 101, "Ysmer", "Kvoldrath")]),
    "check_pattern": ([], [("operation_ongoing", 3, "lx9")]),
    "check_allowed_values": (["row_id", "report_type"], [(101, "memo")]),
    "check_date_order": (
        ["table_name", "row_id", "fails_calendar", "fails_day_year"],
        [
            ("operation_ongoing", 101, False, True),
            ("operation_completed", 101, True, False),
        ],
    ),
    "check_primary_key": (
        ["table_name", "row_id", "n_holders", "first_row_id"],
        [
            (table, row_id, 2, 1)
            for table in ("incident", "final_report")
            for row_id in (1, 101)
        ]
        + [("field_agent", 1, 2, 1), ("field_agent", 102, 2, 1)]
        + [
            (table, row_id, 2, 102)
            for table in ("incident", "equipment")
            for row_id in (102, 103)
        ],
    ),
    "check_unique": (
        [],
        [
            (2, 302, "drift", 2, 2),
            (102, 302, "wreck", 2, 2),
            (101, 320, "beacon", 2, 2),
            (103, 320, "wreck", 2, 2),
        ],
    ),
    "check_foreign_key": (
        [],
        [("final_report", 102, "field_agent"), ("final_report", 102, "incident")],
    ),
    "agent_scorecard": (
        [],
        [("A", 9, "40 %", 5), ("S", 64, "50 %", 2), ("K", 21, "100 %", 1)],
    ),
    "report_counts": (
        ["left(title, 5)", "line_count", "follow_up_count", "stated_lines"],
        [("Towed", 2, 1, 5), ("Lost", 0, 0, None), ("xxxxx", 0, 0, None)],
    ),
    "incident_mean_grade": (
        [],
        [(301, "beacon", 0, 0, None), (302, "drift", 4, 3, Decimal("1.666667"))]
        + [(310, "squall", 0, 0, None), (320, "beacon", 0, 0, None)],
    ),
    "incident_dossier": (
        [
            "incident_name",
            "n_completed",
            "n_ongoing",
            "n_agents",
            "string(first_start)",
            "n_reports",
            "mean_grade",
        ],
        [
            ("beacon", 0, 2, 3, "2022-03-06", 0, None),
            ("drift", 2, 0, 3, "2020-02-10", 1, Decimal("1.666667")),
            ("squall", 2, 0, 3, "2019-11-04", 1, None),
            ("wreck", 0, 0, 0, None, 0, Decimal("1.666667")),
            ("fog", 0, 1, 1, "2023-01-20", 0, None),
        ],
    ),
    "load_staff": (
        ["letter || staff_no", "salary", "verdict"],
        [
            (key, salary, "accepted")
            for key, salary in [
                ("H3", 31000),
                ("M40", 18000),
                ("W7", 36000),
                ("H13", 13000),
            ]
        ]
        + [
            (key, salary, "accepted")
            for key, salary in [
                ("K21", 14200),
                ("K52", 24000),
                ("P9", 7000),
                ("S64", 19005),
            ]
        ]
        + [
            ("A9", 13000, "accepted"),
            ("K21", 15000, "duplicate"),
            ("U5", 15000, "missing"),
        ],
    ),
    "load_incidents": (
        ["row_id", "verdict"],
        [(row_id, "accepted") for row_id in (1, 2, 3, 103)]
        + [(101, "duplicate_name"), (102, "duplicate_no"), (104, "missing")],
    ),
    "load_final_reports": (
        [],
        [
            (1, True, ""),
            (2, True, ""),
            (101, False, "duplicate"),
            (102, False, "limit,no_agent,no_incident"),
        ],
    ),
    "conform_schema": (
        ["row_id", "string(end_date)", "success", "agent_no", "bad_columns"],
        [
            (101, "2023-09-01", 1, 9, ""),
            (102, "2023-05-03", 1, 9, ""),
            (103, None, None, 9, "end_date,success"),
        ],
    ),
    "ingest_batch": (
        ["row_id", "verdict", "end_date"],
        [
            (101, "accepted", date(2023, 6, 5)),
            (102, "duplicate", None),
            (103, "malformed", None),
        ],
    ),
    "audit_incident_inserts": ([], [("made.up", LOGGED_AT, "flare", 330, "quay")]),
    "append_rows": (
        ["origin", "row_id"],
        [("stored", row_id) for row_id in (1, 2, 101, 102)] + [("appended", 106)],
    ),
    "stream_ingest": (
        ["string(end_date)", "verdict"],
        [
            (end_date, "accepted")
            for end_date in ("2022-04-10", "2022-04-10", "2022-10-15", "2023-02-05")
        ],
    ),
}


@pytest.fixture(scope="module")
def flawed_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("flawed"), **tables_with_violations())


@pytest.mark.parametrize("name", EXPECTED_ON_SMALL_TABLES)
def test_job_output_on_small_tables(spark, small_dir, name):
    columns, expected_rows = EXPECTED_ON_SMALL_TABLES[name]
    assert to_multiset(JOBS[name](spark, small_dir), *columns) == Counter(expected_rows)


@pytest.mark.parametrize("name", EXPECTED_WITH_VIOLATIONS)
def test_job_output_on_tables_with_violations(spark, flawed_dir, name):
    columns, expected_rows = EXPECTED_WITH_VIOLATIONS[name]
    assert to_multiset(JOBS[name](spark, flawed_dir), *columns) == Counter(
        expected_rows
    )


def test_rebuild_accepts_all_rows_with_three_warnings_and_two_repairs(
    spark, small_dir, out
):
    counts_df = loading.rebuild_dataset(spark, small_dir, out).filter(
        "table_name != 'incident_log'"
    )
    assert counts_df.groupBy().sum(
        "n_offered", "n_accepted", "n_warned", "n_repaired"
    ).first() == (33, 33, 3, 2)

    workspace = Workspace(spark, small_dir, out)
    end_dates = to_multiset(
        workspace.table(OPERATION_ONGOING).read(), "code_name", "end_date"
    )
    assert end_dates == {("L10", date(2022, 4, 10)): 2, ("lx9", date(2022, 10, 15)): 1}
    assert to_multiset(workspace.log(INCIDENT).read(), "actor", "logged_at") == {
        ("made.up", LOGGED_AT): 3
    }
    assert to_multiset(reports.agent_scorecard(spark, out)) == to_multiset(
        reports.agent_scorecard(spark, small_dir)
    )
    assert to_multiset(loading.load_warnings(spark, out)) == Counter(
        [
            ("team_leader", "salary", 1, 3),
            ("field_agent", "salary", 1, 3),
            ("operation_ongoing", "code_name", 1, 3),
        ]
    )


def test_leader_stats_update_team_leader_table(spark, small_dir, out):
    reports.leader_operation_stats(spark, small_dir, out)
    assert to_multiset(access.leader_stats_view(spark, out)) == Counter(
        [("H", 1, 3, Decimal("0.50")), ("M", 0, 2, Decimal("0.00")), ("W", 0, 0, None)]
    )
    before_df, after_df = (
        layout.table_scan(spark, data_dir, table="team_leader")
        for data_dir in (small_dir, out)
    )
    assert to_multiset(before_df, "leader_no", "salary") == to_multiset(
        after_df, "leader_no", "salary"
    )


def test_leader_counts_above_32_bits_do_not_overflow(
    spark, small_dir, out, monkeypatch
):
    columns = "leader_letter, leader_no, n_total, n_completed, n_successful"
    counts_df = spark.sql(
        f"VALUES ('H', 3L, {2**33}, {2**33}, {2**32}) AS counts({columns})"
    )
    monkeypatch.setattr(staff, "count_operations", lambda *_: counts_df)
    reports.leader_operation_stats(spark, small_dir, out)
    stored_df = (
        Workspace(spark, small_dir, out)
        .table(TEAM_LEADER)
        .read()
        .filter("leader_no = 3")
    )
    assert to_multiset(stored_df, "n_operations", "n_successful") == {(2**33, 2**32): 1}


def test_overlapping_bookings_are_counted_by_day(spark, tmp_path):
    tables = small_tables()
    base_row = tables["operation_completed"][0]
    intervals = [("B08", 12, 20), ("B09", 13, 14), ("B10", 20, 22), ("B11", 25, 25)]
    tables["operation_completed"] += with_row_ids(
        base_row
        | {
            "row_id": start,
            "code_name": code,
            "start_date": date(2020, 2, start),
            "end_date": date(2020, 2, end),
        }
        for code, start, end in intervals
    )
    bookings_df = reports.equipment_double_booking(
        spark, write_tables(tmp_path, **tables)
    ).filter("item_no = 12")
    assert to_multiset(bookings_df) == {
        ("r", 12, 5, 12 + 116, 2, 3, date(2020, 2, 13)): 1
    }


def test_row_level_security_restricts_users_to_their_own_agents(
    spark, small_dir, tmp_path
):
    equipment_df = access.own_equipment_rows(spark, small_dir, user="agent.K")
    assert to_multiset(equipment_df, AGENT, "item_no") == Counter(
        [("K21", 11), ("K21", 30), ("K52", 44)]
    )
    assert access.own_equipment_rows(spark, small_dir, user="x' OR 'a'='a").isEmpty()

    def query_user_views(data_dir, user=None):
        access.own_operations_view(spark, data_dir, user=user)
        return set(
            to_multiset(
                spark.sql(
                    "SELECT code_name FROM my_operations UNION SELECT item_name FROM my_equipment"
                )
            )
        )

    assert query_user_views(small_dir, "agent.P") == {
        ("L10",),
        ("B07",),
        ("F33",),
        ("r",),
    }
    assert query_user_views(small_dir) == set()
    tables = small_tables()
    session_user = spark.sql("SELECT current_user()").first()[0]
    tables["field_agent"] += with_row_ids(
        [make_agent("K52", 1, "novice", user_name=session_user)], start=9
    )
    assert query_user_views(write_tables(tmp_path, **tables)) == {("lx9",), ("v",)}


def test_correcting_parent_releases_child_rows_predicted_by_impact_report(
    spark, tmp_path, out
):
    data_dir = write_tables(tmp_path / "in", **tables_with_violations())
    impact_df = loading.rejected_parent_impact(spark, data_dir, out)
    assert to_multiset(
        impact_df, "parent_key", "reasons", "n_children", "n_freed"
    ) == Counter(
        [
            ("91/16", "limit:type_name", 3, 4),
            ("w/60", "orphan:equipment_type", 2, 1),
            ("w/61", "orphan:equipment_type", 1, 1),
            ("U/5", "missing:competence", 1, 0),
            ("fog", "missing:incident_no", 1, 0),
        ]
    )
    add_file(
        data_dir,
        "correction_request",
        with_row_ids(
            [make_request("insert", "equipment_type", type_code=91, ordinal=16)]
        ),
    )
    assert to_multiset(changes.retry_quarantine(spark, data_dir, out)) == Counter(
        [
            ("equipment", 101, "released", ""),
            ("equipment", 102, "released", ""),
            ("equipment", 103, "duplicate", ""),
            ("agent_equipment", 101, "released", ""),
            ("operation_completed", 101, "released", ""),
            ("operation_ongoing", 101, "waiting", "field_agent,incident"),
        ]
    )
