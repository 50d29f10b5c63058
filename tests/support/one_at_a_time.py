"""Plain Python reference implementation that applies write requests sequentially, used to verify the bulk replay."""

import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from tableguard.model.roles import ROLES
from tableguard.model.tables import MODEL, RAISE_CALL

_SPECS = {spec.name: spec for spec in MODEL}
_ROLES = {role.name: role for role in ROLES}


def compute_raised_salary(salary, percent):
    return int(
        (Decimal(salary) * (100 + percent) / 100).to_integral_value(ROUND_HALF_UP)
    )


def replay(tables, requests):
    """Apply requests in place to ``tables`` (dicts of rows by key) and return each request's verdict by ``row_id``."""
    requests_by_id = {request["row_id"]: request for request in requests}
    return {
        row_id: _apply_request(tables, requests_by_id[row_id])
        for row_id in sorted(requests_by_id)
    }


def load(tables, submitted):
    """Insert each table's deduplicated rows in ``row_id`` order and return ``(row, verdict)`` pairs by table."""
    results = {}
    for name, rows in submitted.items():
        spec, rows_by_id = _SPECS[name], {row["row_id"]: row for row in rows}
        results[name] = [
            (row, _insert_submitted_row(tables, spec, row))
            for row in map(rows_by_id.get, sorted(rows_by_id))
        ]
    return results


def missing_parents(tables, spec, row):
    return sorted(
        parent.name for parent in spec.parents if _is_orphan(tables, parent, row)
    )


def _insert_submitted_row(tables, spec, row):
    for field in spec.all_fields:
        value = row[field.name]
        too_long = field.width and len(value or "") > field.width
        if too_long or (
            field.bits
            and not -(2 ** (field.bits - 1)) <= (value or 0) < 2 ** (field.bits - 1)
        ):
            return "limit"
    return _insert(tables, spec, {name: row[name] for name in spec.declared})


def _apply_request(tables, request):
    role = _ROLES.get(request["actor_role"])
    verb = request["verb"]
    target = request["target_table"]
    if not role or not (
        role.unrestricted
        or target in {"insert": role.inserts, "update": role.updates}.get(verb, ())
    ):
        return "denied"
    if target not in _SPECS:
        return "unknown_table"
    if verb not in ("insert", "update") and (verb, target) != ("raise", "field_agent"):
        return "unsupported"
    spec = _SPECS[target]
    try:
        values = _parse_cells(request["cells"], RAISE_CALL if verb == "raise" else spec)
    except ValueError:
        return "malformed"
    if verb == "raise":
        return _raise_salaries(
            tables[target].values(), values.get("percent"), values.get("below")
        )
    if verb == "update":
        return _update(tables, spec, values)
    if spec.audited and len(request["actor"]) > 25:
        return "limit"
    return _insert(tables, spec, dict.fromkeys(spec.declared) | values)


def _insert(tables, spec, row):
    if None in _get_values(row, spec.not_null):
        return "missing"
    if any(_is_orphan(tables, parent, row) for parent in spec.parents):
        return "orphan"
    if _get_values(row, spec.key) in tables[spec.name] or _violates_unique_constraint(
        tables, spec, row
    ):
        return "duplicate"
    if "salary" in row and row["salary"] is None:
        row["salary"] = 13000
    if (
        row.get("end_date")
        and int(row["end_date"].strftime("%U")) - int(row["start_date"].strftime("%U"))
        > 5
    ):
        row["end_date"] = date.fromordinal(row["start_date"].toordinal() + 35)
    tables[spec.name][_get_values(row, spec.key)] = row
    return "accepted"


def _update(tables, spec, values):
    changed_parents = [
        parent
        for parent in spec.parents
        if set(parent.key) & set(values) - set(spec.key)
    ]
    if any(values.get(column, "") is None for column in spec.required):
        return "missing"
    if any(_is_orphan(tables, parent, values) for parent in changed_parents):
        return "orphan"
    row = tables[spec.name].get(_get_values(values, spec.key))
    if row is None:
        return "unmatched"
    if any(_is_orphan(tables, parent, row | values) for parent in changed_parents):
        return "orphan"
    if _violates_unique_constraint(tables, spec, row | values):
        return "duplicate"
    row.update(values)
    return "accepted"


def _raise_salaries(agents, percent, threshold):
    if percent is None or threshold is None:
        return "missing"
    for agent in agents:
        if agent["salary"] is not None and agent["salary"] < threshold:
            salary = compute_raised_salary(agent["salary"], percent)
            if -(2**31) <= salary < 2**31:
                agent["salary"] = salary
    return "accepted"


def _get_values(row, columns):
    return tuple(row.get(column) for column in columns)


def _is_orphan(tables, parent, row):
    foreign_key = _get_values(row, parent.key)
    return None not in foreign_key and foreign_key not in tables[parent.name]


def _violates_unique_constraint(tables, spec, row):
    return any(
        _get_values(existing_row, columns) == _get_values(row, columns)
        and key != _get_values(row, spec.key)
        for columns in spec.unique
        for key, existing_row in tables[spec.name].items()
    )


def _parse_cells(cells, spec):
    fields = {field.name: field for field in spec.fields}
    column_names = [cell and cell["col_name"] for cell in cells or ()]
    if cells is None or len(set(column_names) & set(fields)) != len(column_names):
        raise ValueError(column_names)
    return {
        cell["col_name"]: _parse(cell["col_text"], fields[cell["col_name"]])
        for cell in cells
    }


def _parse(text, field):
    if text is None or (
        field.type == "string" and len(text) <= (field.width or len(text))
    ):
        return text
    if field.type == "date" and re.fullmatch(r"[1-9]\d{3}-\d\d?-\d\d?", text, re.ASCII):
        return date(*map(int, text.split("-")))
    if field.type.startswith("decimal") and re.fullmatch(
        r"[+-]?0*\d(\.\d\d?)?", text, re.ASCII
    ):
        return Decimal(text)
    if field.type in ("int", "bigint") and re.fullmatch(r"[+-]?\d+", text, re.ASCII):
        bound = 2 ** ((field.bits or {"int": 32, "bigint": 64}[field.type]) - 1)
        if -bound <= int(text) < bound:
            return int(text)
    raise ValueError(text)
