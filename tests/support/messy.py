"""Generate a small, dirty dataset with frequent key collisions.

All names, logins and malformed strings are synthetic. Values are drawn from low-cardinality pools,
so duplicate keys, conflict chains, orphan records and boundary cases are common.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tableguard.model.tables import (
    FIELD_AGENT,
    INCIDENT,
    MODEL,
    OBSERVATION,
    OPERATION_TABLES,
    REPORT_ENTRY,
)

_ROW_COUNTS = {
    "team_leader": 30,
    "field_agent": 40,
    "equipment_type": 12,
    "incident": 60,
    "equipment": 24,
    "agent_equipment": 80,
    "operation_ongoing": 400,
    "operation_completed": 700,
    "final_report": 120,
    "report_entry": 200,
    "observation": 200,
}
_DIMENSION_TABLES = ("team_leader", "field_agent", "equipment_type")

_LETTER = (["A", "B", "Ö"], ["", "a", "AB", "A ", "A\u030a"])
_NUMBER = ([1, 7, 99], [0, 13, 100, 127, 128, -128, -129])
_DATES = (
    [date(2017, 1, 1), date(2017, 1, 7), date(2023, 12, 1)],
    [
        date(1970, 1, 1),
        date(2099, 12, 31),
        date(2016, 12, 31),
        date(1000, 1, 1),
        date(1582, 10, 10),
    ],
)
_COUNT = ([0, 3], [-1, 2**31 - 1])
_NOTE = (["kit", "lamp"], ["", "x" * 20, "x" * 26, "📎" * 30, "x" * 31])

# Maps each column to (typical values, edge cases). Null is an implicit edge case for every column except actor.
_VALUE_POOLS = {
    "leader_letter": _LETTER,
    "agent_letter": _LETTER,
    "leader_no": _NUMBER,
    "agent_no": _NUMBER,
    "salary": (
        [12000, 12345, 25000, None],
        [0, -5, 11999, 25001, 35001, 59999, 60000, 2**31 - 1, -(2**31)],
    ),
    "first_name": (["Alva", "Ysmer", "Hedrix"], ["ysmer", "x" * 26]),
    "last_name": (["Berg", "Lund", "Kvoldrath", "Vaskelöv"], ["Vaskelo\u0308v"]),
    "n_successful": _COUNT,
    "n_operations": _COUNT,
    "n_lines": _COUNT,
    "n_follow_ups": _COUNT,
    "success_share": ([Decimal("0.50")], [Decimal("-9.99")]),
    "competence": (
        ["zon", "åter", "Äldre", "över"],
        ["", "ÅTER", "a\u030ater", "x" * 31],
    ),
    "specialty": (["diving", "signals"], ["", "Diving "]),
    "user_name": (["agent.one", "agent.two", "agent.three"], ["Agent.one", "o'hara"]),
    "type_code": ([10, 32767], [32768, -32769]),
    "ordinal": ([1, 15], [0, 16, 200]),
    "type_name": _NOTE,
    "description": _NOTE,
    "report_comment": _NOTE,
    "place": _NOTE,
    "item_name": (["rope", "lamp"], ["", "Rope", "rope/1", "x" * 21]),
    "item_no": ([1, 2], [-32768, 40000]),
    "incident_name": (
        ["fog", "hum", "glow"],
        ["", " ", "Fog", "FOG  ", " fog", "Hum ", "ÖN", "ön", "x" * 31],
    ),
    "incident_no": (list(range(1, 16)), [0, -1, 2**40]),
    "actor": (["leader.one", "leader.two"], ["x" * 25, "x" * 26]),
    "code_name": (["Q42", "A00"], ["q42", "Ö42", "Q4", "Q42\n", "Q４2", ""]),
    "operation_type": (["watch"], ["Watch", "watch ", "x" * 41]),
    "start_date": _DATES,
    "report_date": _DATES,
    "end_date": (
        [
            date(2017, 2, 5),
            date(2017, 2, 11),
            date(2017, 2, 12),
            date(2023, 12, 9),
            date(2024, 6, 1),
        ],
        [date(2017, 1, 1), date(2016, 6, 1), *_DATES[1]],
    ),
    "success": ([0, 1, 1], [-1, 2, 100, 127, 200, -200]),
    "title": (["Debrief", "Summary", "Notes"], ["", "debrief", "x" * 31]),
    "report_type": (
        ["Ledningsrapport", "Fältrapport"],
        ["", "fältrapport", "Fa\u0308ltrapport"],
    ),
    "entry_kind": (["line", "follow_up"], ["Line", "note"]),
    "seq": _COUNT,
    "entry_text": (["budget plan", "mud rain"], ["", "a\nb", "mud " * 6000]),
    "grade": (
        [Decimal("0.01"), Decimal("7.35"), Decimal("10")],
        [Decimal("-99"), Decimal("9999999999.99")],
    ),
}
_BAD_TEXTS = [
    " 7",
    "7 ",
    "7\n",
    "12.5",
    "1e2",
    "n/a",
    "",
    "+",
    "٧",
    "9" * 20,
    "2024-02-30",
    "0999-01-01",
    "2017-1",
]


def generate_messy_tables(seed, n_requests=1500):
    """Return each table as a shuffled list of dicts, with duplicate rows in all but the dimension tables."""
    rng = random.Random(seed)
    tables = {
        spec.name: _random_rows(rng, spec)
        for spec in (*MODEL, REPORT_ENTRY, OBSERVATION)
    }
    tables["write_request"] = [_random_request(rng, tables) for _ in range(n_requests)]
    for name, rows in tables.items():
        for index, row in enumerate(rows):
            row["row_id"] = 2**33 + 3 * index
        if name not in _DIMENSION_TABLES:
            rows += rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
    corrections = [
        _random_request(rng, tables) | {"row_id": 2**33 + index}
        for index in range(n_requests // 4)
    ]
    return tables | {"correction_request": corrections + corrections[::7]}


def _random_rows(rng, spec):
    rows = [
        _random_values(rng, spec.columns[1:]) for _ in range(_ROW_COUNTS[spec.name])
    ]
    if spec.name == "incident":
        # Extra names lengthen the conflict chains. A final valid row per typical name ensures it gets registered.
        for row in rows[::3] + rows[1::3]:
            row["incident_name"] = rng.choice(["Glow ", "GLOW", *"abcdefgh"])
        for incident_no, name in enumerate(_VALUE_POOLS["incident_name"][0], start=100):
            rows.append(
                _random_values(rng, spec.columns[1:], 0)
                | {"incident_name": name, "incident_no": incident_no}
            )
    return rows


def _random_values(rng, columns, edge_case_rate=None):
    edge_case_rate = rng.choice([0, 0.2]) if edge_case_rate is None else edge_case_rate
    return {column: _random_value(rng, column, edge_case_rate) for column in columns}


def _random_value(rng, column, edge_case_rate):
    if column == "entered_at":
        return _random_timestamp(rng)
    if column == "observed_at":
        return rng.choice([None, _random_timestamp(rng), _random_timestamp(rng)])
    typical_values, edge_cases = _VALUE_POOLS[column]
    if rng.random() >= edge_case_rate:
        return rng.choice(typical_values)
    return rng.choice(edge_cases if column == "actor" else [None, None, *edge_cases])


def _random_timestamp(rng):
    """Return a timestamp within days of a daylight saving time transition, often in the skipped hour."""
    return datetime(2024, 3, 29, 2) + timedelta(
        days=rng.randrange(4), microseconds=rng.randrange(4) * 999_999
    )


def _random_request(rng, tables):
    spec = rng.choice([*MODEL, *OPERATION_TABLES, FIELD_AGENT, INCIDENT])
    verb = rng.choices(["insert", "update", "raise", "delete"], [20, 20, 3, 1])[0]
    values = _random_values(rng, spec.declared)
    if verb == "raise":
        percent = rng.choice([10, 7, -3, 127, -128, 128, None])
        values = {"percent": percent, "below": rng.choice([20000, 2**31 - 1])}
    elif rng.random() < 0.4:
        existing_row = rng.choice(tables[spec.name])
        values |= {name: existing_row[name] for name in spec.key}
    elif rng.random() < 0.6:
        new_key_values = {
            "agent_letter": "N",
            "leader_letter": "N",
            "incident_name": rng.choice("uvwxyz"),
            "item_no": 3,
        }
        new_key_values["incident_no"] = rng.randrange(20, 27)
        values |= {
            name: value
            for name, value in new_key_values.items()
            if name in values and rng.random() < 0.7
        }
    elif "code_name" in values:
        values["code_name"] = "N01"
    inclusion_rate = 0.55 if verb == "update" else 0.97
    return {
        "entered_at": _random_timestamp(rng),
        "actor": _random_value(rng, "actor", 0.1),
        "actor_role": rng.choices(
            ["owner", "leader", "agent", "Leader", None], [20, 10, 2, 1, 1]
        )[0],
        "verb": verb,
        "target_table": (
            spec.name
            if rng.random() < 0.97
            else rng.choice(["incident_log", "Incident"])
        ),
        "cells": _random_cells(
            rng,
            {
                k: v
                for k, v in values.items()
                if k in spec.key or rng.random() < inclusion_rate
            },
        ),
    }


def _random_cells(rng, values):
    cells = [
        {"col_name": name, "col_text": _random_cell_text(rng, value)}
        for name, value in values.items()
    ]
    rng.shuffle(cells)
    if rng.random() < 0.94:
        return cells
    unknown_cell = {"col_name": "row_id", "col_text": "1"}
    unnamed_cell = {"col_name": None, "col_text": "1"}
    return rng.choice(
        [
            None,
            [],
            [*cells, unknown_cell],
            [*cells, unnamed_cell],
            [*cells, None],
            [*cells, *cells[:1]],
        ]
    )


def _random_cell_text(rng, value):
    if value is None:
        return None
    if rng.random() < 0.02:
        return rng.choice(_BAD_TEXTS)
    if rng.random() < 0.2 and isinstance(value, int):
        return f"{value:+024d}"
    if rng.random() < 0.2 and isinstance(value, date):
        return f"{value.year}-{value.month}-{value.day}"
    return str(value)
