"""A fictional harbour patrol dataset, small enough to compute expected results by hand. All data is synthetic."""

from datetime import date, datetime
from decimal import Decimal

from tests.support.tables import cells, with_row_ids

ENTERED_AT = datetime(2024, 5, 1, 12, 30, 15, 987654)


def make_operation(
    code_name, start, end, incident_name, leader_key, agent_key, item_key, **overrides
):
    """Build an operation row. Leader, agent and item keys are a letter followed by a number, such as ``"H3"``."""
    return {
        "code_name": code_name,
        "operation_type": "watch",
        "start_date": date.fromisoformat(start),
        "end_date": date.fromisoformat(end),
        "incident_name": incident_name,
        **_parse_key("leader_letter", "leader_no", leader_key),
        **_parse_key("agent_letter", "agent_no", agent_key),
        **_parse_key("item_name", "item_no", item_key),
        **overrides,
    }


def make_request(verb, table, role="owner", **values):
    return {
        "entered_at": ENTERED_AT,
        "actor": "made.up",
        "actor_role": role,
        "verb": verb,
        "target_table": table,
        "cells": cells(**values),
    }


def incident(name, number):
    return {
        "incident_name": name,
        "incident_no": number,
        "place": "pier",
        "actor": "made.up",
        "entered_at": ENTERED_AT,
    }


def make_leader(key, salary, **overrides):
    return (
        _parse_key("leader_letter", "leader_no", key) | {"salary": salary} | overrides
    )


def make_agent(key, salary, competence, specialty="maps", **overrides):
    skills = {"competence": competence, "specialty": specialty}
    return (
        _parse_key("agent_letter", "agent_no", key)
        | {"salary": salary, "user_name": f"agent.{key[0]}"}
        | skills
        | overrides
    )


def make_item(key, type_code, ordinal):
    return _parse_key("item_name", "item_no", key) | {
        "type_code": type_code,
        "ordinal": ordinal,
    }


def make_favourite(agent_key, item_key):
    return _parse_key("agent_letter", "agent_no", agent_key) | _parse_key(
        "item_name", "item_no", item_key
    )


def make_report(report_date, title, agent_key, incident_name, **overrides):
    report = {
        "report_date": date.fromisoformat(report_date),
        "title": title,
        "incident_name": incident_name,
    }
    return report | _parse_key("agent_letter", "agent_no", agent_key) | overrides


def small_tables():
    """Build 33 rows that all load. One salary is too high, one too low, one code name is malformed, and L10 runs too long."""
    tables = {
        "incident": [
            incident("beacon", 301),
            incident("drift", 302),
            incident("squall", 310),
        ],
        "team_leader": [
            make_leader("H3", 31000),
            make_leader("M40", 18000),
            make_leader("W7", 36000),
        ],
        "field_agent": [
            make_agent("K21", 14200, "skilled"),
            make_agent("K52", 24000, "novice", "radio"),
            make_agent("P9", 7000, "expert"),
            make_agent("S64", 19005, "novice", "radio"),
        ],
        "equipment_type": [
            {"type_code": code, "ordinal": ordinal, "type_name": name}
            for code, ordinal, name in [
                (70, 1, "line"),
                (70, 3, "hawser"),
                (88, 2, "lamp"),
            ]
        ],
        "equipment": [
            make_item(*values)
            for values in [
                ("r11", 70, 1),
                ("r12", 70, 3),
                ("t30", 88, 2),
                ("v44", 88, 2),
                ("z50", 70, 1),
            ]
        ],
        "agent_equipment": [
            make_favourite(*pair)
            for pair in [("K21", "r11"), ("K21", "t30"), ("K52", "v44"), ("P9", "r12")]
        ],
        "operation_ongoing": [
            make_operation(
                "L10", "2022-03-06", "2022-06-30", "beacon", "H3", "K21", "r11"
            ),
            make_operation(
                "L10", "2022-03-06", "2022-06-30", "beacon", "H3", "P9", "r12"
            ),
            make_operation(
                "lx9", "2022-09-04", "2022-10-15", "beacon", "M40", "K52", "v44"
            ),
        ],
        "operation_completed": [
            make_operation(
                "B07", "2020-02-10", "2020-02-14", "drift", "H3", "P9", "r12", success=1
            ),
            make_operation(
                "B07", "2020-02-10", "2020-02-14", "drift", "H3", "P9", "t30", success=1
            ),
            make_operation(
                "B07",
                "2020-02-10",
                "2020-02-14",
                "drift",
                "H3",
                "S64",
                "t30",
                success=1,
            ),
            make_operation(
                "F33",
                "2019-11-04",
                "2019-11-25",
                "squall",
                "M40",
                "P9",
                "z50",
                success=0,
            ),
            make_operation(
                "N58",
                "2021-12-20",
                "2022-02-28",
                "squall",
                "H3",
                "K21",
                "r11",
                success=1,
            ),
            make_operation(
                "N58",
                "2021-12-20",
                "2022-02-28",
                "squall",
                "H3",
                "S64",
                "v44",
                success=0,
            ),
        ],
        "final_report": [
            make_report("2020-02-20", "Towed", "P9", "drift", n_lines=5),
            make_report("2019-10-30", "Lost", "P9", "squall"),
        ],
    }
    return _assign_row_ids(tables, start=1)


def tables_with_violations():
    """Extend the small tables with one row per violation type, some duplicates and a few requests (row ids from 101)."""
    report_key = {"report_date": date(2020, 2, 20), "title": "Towed"}
    new_operation = make_operation(
        "G15", "2023-05-01", "2023-05-03", "drift", "H3", "P9", "r11", success=1
    )
    violations = {
        "incident": [
            incident("beacon", 320),
            incident("wreck", 302),
            incident("wreck", 320),
            incident("fog", None),
        ],
        "team_leader": [make_leader("H13", None)],
        "field_agent": [
            make_agent(
                "A9", None, "skilled", first_name="Ysmer", last_name="Kvoldrath"
            ),
            make_agent("K21", 15000, "novice"),
            make_agent("U5", 15000, None),
        ],
        "equipment_type": [{"type_code": 91, "ordinal": 16, "type_name": "x" * 21}],
        "equipment": [
            make_item("w60", 91, 16),
            make_item("w61", 91, 16),
            make_item("w61", 91, 16),
        ],
        "agent_equipment": [make_favourite("P9", "w60")],
        "operation_ongoing": [
            make_operation("Y02", "2023-01-20", "2023-02-05", "fog", "H3", "U5", "w60")
        ],
        "operation_completed": [
            make_operation(
                "C44",
                "2023-03-05",
                "2023-02-20",
                "drift",
                "M40",
                "A9",
                "w61",
                success=0,
            )
        ],
        "final_report": [
            make_report("2020-02-20", "Towed", "S64", "drift", report_type="memo"),
            make_report("2020-03-01", "x" * 31, "Q1", "ghost"),
        ],
        "report_entry": [
            report_key | {"entry_kind": kind}
            for kind in ("line", "line", "follow_up", "note")
        ],
        "observation": [
            {"incident_no": 302, "grade": grade}
            for grade in (Decimal(1), Decimal(2), Decimal(2), None)
        ],
        "write_request": [
            make_request(
                "insert",
                "operation_completed",
                **new_operation | {"end_date": "2023-9-1", "agent_no": "+009"},
            ),
            make_request("insert", "operation_completed", **new_operation),
            make_request(
                "insert",
                "operation_completed",
                **new_operation | {"success": 128, "end_date": "2023-02-30"},
            ),
            make_request(
                "insert",
                "incident",
                incident_name="flare",
                incident_no=330,
                place="quay",
            ),
            make_request(
                "insert",
                "incident",
                incident_name="smoke",
                incident_no=310,
                place="quay",
            ),
            make_request("insert", "final_report", title="Extra", n_lines=2),
        ],
    }
    tables = small_tables()
    for name, rows in _assign_row_ids(violations, start=101).items():
        duplicates = (
            [] if name in ("team_leader", "field_agent", "equipment_type") else rows[:1]
        )
        tables[name] = [*rows, *tables.get(name, []), *duplicates]
    return tables


def _assign_row_ids(tables, start):
    return {
        name: with_row_ids(({"entered_at": ENTERED_AT} | row for row in rows), start)
        for name, rows in tables.items()
    }


def _parse_key(text_column, number_column, key):
    return {text_column: key[0], number_column: int(key[1:])}
