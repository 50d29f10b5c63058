"""Table definitions for a field organization: staff, equipment, incidents, operations and reports."""

from dataclasses import replace

from tableguard.model.rules import (
    AllowedValues,
    CapDuration,
    DateOrder,
    Denylist,
    FillDefault,
    Pattern,
    Range,
    RangeExcluding,
)
from tableguard.model.spec import Field, TableSpec

# Business constants: pay scale, maximum operation duration, and the standard raise.
DEFAULT_SALARY = 13000
MINIMUM_SALARY = 12000
AGENT_SALARY_CEILING = 25000
LEADER_SALARY_CEILING = 35000
MAX_OPERATION_WEEKS = 5
STANDARD_RAISE_PERCENT = 10
STANDARD_RAISE_LIMIT = 60000

# Allowed report_type values for final reports.
MANAGEMENT_REPORT = "Ledningsrapport"
FIELD_REPORT = "Fältrapport"

# Denylist of (first name, last name) pairs that cannot be registered.
BANNED_NAMES = (
    ("Orvo Tal", "Brunnivex"),
    ("Ysmer", "Kvoldrath"),
    ("Hedrix", "Vaskelöv"),
)

LEADER_KEY = ("leader_letter", "leader_no")
AGENT_KEY = ("agent_letter", "agent_no")
TYPE_KEY = ("type_code", "ordinal")
ITEM_KEY = ("item_name", "item_no")
INCIDENT_KEY = ("incident_name",)
REPORT_KEY = ("report_date", "title")
# An operation spans several rows, one for each item and agent.
OPERATION_KEY = ("code_name", "operation_type", "start_date", "incident_name")

LEADER_NUMBER = RangeExcluding("number", "leader_no", 0, 99, excluded=(13,))
AGENT_NUMBER = RangeExcluding("number", "agent_no", 1, 99, excluded=(13,))
BANNED_NAME = Denylist("banned_name", ("first_name", "last_name"), BANNED_NAMES)
CODE_NAME = Pattern("code_name", "code_name", "[A-Z][0-9]{2}")
DATE_ORDER = DateOrder("date_order", "start_date", "end_date")
REPORT_TYPE = AllowedValues(
    "report_type", "report_type", (MANAGEMENT_REPORT, FIELD_REPORT)
)

SALARY_DEFAULT = FillDefault("salary", DEFAULT_SALARY)
DURATION_CAP = CapDuration("end_date", start="start_date", weeks=MAX_OPERATION_WEEKS)

_LEADER = (
    Field("leader_letter", "string", width=1),
    Field("leader_no", "bigint", bits=8),
)
_AGENT = (Field("agent_letter", "string", width=1), Field("agent_no", "bigint", bits=8))
_TYPE = (Field("type_code", "bigint", bits=16), Field("ordinal", "bigint", bits=8))
_ITEM = (Field("item_name", "string", width=20), Field("item_no", "bigint", bits=16))
_INCIDENT_NAME = Field("incident_name", "string", width=30)
_ENTERED_AT = Field("entered_at", "timestamp_ntz")
_EMPLOYEE = (
    Field("salary", "int", stored_type="bigint"),
    Field("first_name", "string", width=25),
    Field("last_name", "string", width=25),
)
_OPERATION = (
    Field("code_name", "string", width=3),
    Field("operation_type", "string", width=40),
    Field("start_date", "date"),
    Field("end_date", "date"),
    _INCIDENT_NAME,
)

TEAM_LEADER = TableSpec(
    "team_leader",
    fields=(
        *_LEADER,
        *_EMPLOYEE,
        Field("n_successful", "int", stored_type="bigint"),
        Field("n_operations", "int", stored_type="bigint"),
        Field("success_share", "decimal(3,2)"),
    ),
    key=LEADER_KEY,
    checks=(
        Range("salary", "salary", MINIMUM_SALARY, LEADER_SALARY_CEILING),
        LEADER_NUMBER,
        Range("success_count", "n_successful", 0),
        BANNED_NAME,
    ),
    repairs=(SALARY_DEFAULT,),
)

FIELD_AGENT = TableSpec(
    "field_agent",
    fields=(
        *_AGENT,
        *_EMPLOYEE,
        Field("competence", "string", width=30),
        Field("specialty", "string", width=30),
    ),
    extras=(Field("user_name", "string"),),
    key=AGENT_KEY,
    required=("competence", "specialty"),
    checks=(
        Range("salary", "salary", MINIMUM_SALARY, AGENT_SALARY_CEILING),
        AGENT_NUMBER,
        BANNED_NAME,
    ),
    repairs=(SALARY_DEFAULT,),
)

EQUIPMENT_TYPE = TableSpec(
    "equipment_type",
    fields=(*_TYPE, Field("type_name", "string", width=20)),
    key=TYPE_KEY,
    checks=(Range("ordinal", "ordinal", 1, 15),),
)

INCIDENT = TableSpec(
    "incident",
    fields=(
        _INCIDENT_NAME,
        Field("incident_no", "bigint"),
        Field("place", "string", width=30),
    ),
    extras=(Field("actor", "string", width=25), _ENTERED_AT),
    key=INCIDENT_KEY,
    unique=(("incident_no",),),
    required=("incident_no", "place"),
    audited=True,
)

EQUIPMENT = TableSpec(
    "equipment",
    fields=(*_ITEM, Field("description", "string", width=30), *_TYPE),
    key=ITEM_KEY,
    parents=(EQUIPMENT_TYPE,),
)

AGENT_EQUIPMENT = TableSpec(
    "agent_equipment",
    fields=(*_ITEM, *_AGENT),
    key=(*ITEM_KEY, *AGENT_KEY),
    parents=(EQUIPMENT, FIELD_AGENT),
)

OPERATION_ONGOING = TableSpec(
    "operation_ongoing",
    fields=(*_OPERATION, *_LEADER, *_ITEM, *_AGENT),
    extras=(_ENTERED_AT,),
    key=(*OPERATION_KEY, *ITEM_KEY, *AGENT_KEY),
    parents=(INCIDENT, EQUIPMENT, FIELD_AGENT, TEAM_LEADER),
    checks=(CODE_NAME, DATE_ORDER),
    repairs=(DURATION_CAP,),
)

OPERATION_COMPLETED = replace(
    OPERATION_ONGOING,
    name="operation_completed",
    fields=(*_OPERATION, Field("success", "int", bits=8), *_LEADER, *_ITEM, *_AGENT),
)

FINAL_REPORT = TableSpec(
    "final_report",
    fields=(
        Field("report_date", "date"),
        Field("title", "string", width=30),
        Field("n_lines", "int"),
        Field("report_comment", "string", width=25),
        *_AGENT,
        *_LEADER,
        _INCIDENT_NAME,
        Field("report_type", "string"),
        Field("n_follow_ups", "int"),
    ),
    extras=(_ENTERED_AT,),
    key=REPORT_KEY,
    parents=(FIELD_AGENT, TEAM_LEADER, INCIDENT),
    checks=(REPORT_TYPE, Range("follow_up_count", "n_follow_ups", 0)),
)

REPORT_ENTRY = TableSpec(
    "report_entry",
    fields=(
        Field("report_date", "date"),
        Field("title", "string"),
        Field("entry_kind", "string"),
        Field("seq", "int"),
        Field("entry_text", "string"),
    ),
)

OBSERVATION = TableSpec(
    "observation",
    fields=(
        Field("incident_no", "bigint"),
        Field("grade", "decimal(12,2)"),
        Field("observed_at", "timestamp_ntz"),
    ),
)

WRITE_REQUEST = TableSpec(
    "write_request",
    fields=(
        _ENTERED_AT,
        Field("actor", "string"),
        Field("actor_role", "string"),
        Field("verb", "string"),
        Field("target_table", "string"),
        Field("cells", "array<struct<col_name: string, col_text: string>>"),
    ),
)

# Requests submitted after a load to correct its records.
CORRECTION_REQUEST = replace(WRITE_REQUEST, name="correction_request")

# Parameters that a salary raise request passes in its cells instead of target table columns.
RAISE_CALL = TableSpec(
    "raise_call",
    fields=(Field("percent", "int", bits=8), Field("below", "int")),
    required=("percent", "below"),
)

STAFF_TABLES = (TEAM_LEADER, FIELD_AGENT)
OPERATION_TABLES = (OPERATION_ONGOING, OPERATION_COMPLETED)

# Tables with enforced constraints, in dependency order (parents before children).
MODEL = (
    *STAFF_TABLES,
    EQUIPMENT_TYPE,
    INCIDENT,
    EQUIPMENT,
    AGENT_EQUIPMENT,
    *OPERATION_TABLES,
    FINAL_REPORT,
)

PARENT_TABLES = tuple(
    spec for spec in MODEL if any(spec in child.parents for child in MODEL)
)

ALL_TABLES = (*MODEL, REPORT_ENTRY, OBSERVATION, WRITE_REQUEST, CORRECTION_REQUEST)


def table_named(name: str) -> TableSpec:
    """Look up a table spec by name."""
    for spec in ALL_TABLES:
        if spec.name == name:
            return spec
    raise ValueError(
        f"unknown table {name!r}; choose from {[spec.name for spec in ALL_TABLES]}"
    )
