"""Load jobs for individual subject areas. Each stores accepted rows, quarantines the rest and records warnings."""

from pyspark.sql import DataFrame, SparkSession

from tableguard.functions.dates import truncate_to_seconds
from tableguard.functions.predicates import literal, concat_matching_names
from tableguard.model.spec import TableSpec
from tableguard.model.tables import (
    AGENT_EQUIPMENT,
    EQUIPMENT,
    EQUIPMENT_TYPE,
    FINAL_REPORT,
    INCIDENT,
    OPERATION_TABLES,
    STAFF_TABLES,
)
from tableguard.operators.unions import union_table_results
from tableguard.operators.verdicts import ACCEPTED
from tableguard.plans.loading.loader import load_tables
from tableguard.sources.workspace import Workspace

# Maps the short reason codes shown to report authors to the recorded rejection reasons they match.
_REPORT_REASONS = {
    "limit": "limit:",
    "missing": "missing:",
    "no_agent": "orphan:field_agent",
    "no_leader": "orphan:team_leader",
    "no_incident": "orphan:incident",
    "duplicate": "duplicate:",
}


def load_staff(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load leaders and agents, and return each row's salary, verdict and warning flag.

    Missing salaries are filled with the default before validation.
    """
    load_result = load_tables(Workspace(spark, data_dir, out), STAFF_TABLES)

    def read_verdicts(spec: TableSpec) -> DataFrame:
        letter_col, number_col = spec.key
        return load_result.outcome(spec).selectExpr(
            "row_id",
            f"{letter_col} AS letter",
            f"{number_col} AS staff_no",
            "CAST(salary AS INT) AS salary",
            "verdict",
            "failed_checks != '' AS warned",
        )

    return union_table_results(STAFF_TABLES, read_verdicts)


def load_incidents(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load incidents, enforcing unique names and unique numbers, and log each accepted incident.

    Returns every row's verdict. A row that is a duplicate on both keys is reported as ``duplicate_name``.
    """
    outcomes = load_tables(Workspace(spark, data_dir, out), [INCIDENT]).outcome(
        INCIDENT
    )
    duplicate_verdict = (
        "IF(startswith(reasons, 'duplicate:key'), 'duplicate_name', 'duplicate_no')"
    )
    return outcomes.selectExpr(
        "row_id",
        "incident_name",
        "incident_no",
        f"IF(verdict = 'duplicate', {duplicate_verdict}, verdict) AS verdict",
        f"IF({ACCEPTED}, {truncate_to_seconds('entered_at')}, NULL) AS logged_at",
    )


def load_equipment(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load equipment types, items and favourites. Rejections cascade from parent rows to their children."""
    specs = (EQUIPMENT_TYPE, EQUIPMENT, AGENT_EQUIPMENT)
    load_result = load_tables(Workspace(spark, data_dir, out), specs)
    return union_table_results(
        specs, lambda spec: load_result.outcome(spec).select("row_id", "verdict")
    )


def load_operations(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load both operation tables, and return each row's verdict and capped end date."""
    load_result = load_tables(Workspace(spark, data_dir, out), OPERATION_TABLES)
    return union_table_results(
        OPERATION_TABLES,
        lambda spec: load_result.outcome(spec).select("row_id", "end_date", "verdict"),
    )


def load_final_reports(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load final reports, and return all of each row's rejection reasons so they can be fixed in one pass."""
    outcomes = load_tables(Workspace(spark, data_dir, out), [FINAL_REPORT]).outcome(
        FINAL_REPORT
    )
    reasons = concat_matching_names(
        {
            code: f"contains(reasons, {literal(reason)})"
            for code, reason in _REPORT_REASONS.items()
        }
    )
    return outcomes.selectExpr(
        "row_id", f"{ACCEPTED} AS accepted", f"{reasons} AS reasons"
    )
