"""Jobs that reload every table in the model and report the results."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.model.tables import INCIDENT, MODEL
from tableguard.operators.unions import (
    union_all,
    union_table_results,
    table_placeholders,
)
from tableguard.operators.verdicts import ACCEPTED
from tableguard.plans.loading.loader import (
    get_check_names,
    load_tables,
    require_known_checks,
)
from tableguard.sources.workspace import Workspace


def rebuild_dataset(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Reload all tables with checks as warnings, and return each table's row counts by outcome."""
    load_result = load_tables(Workspace(spark, data_dir, out), MODEL)
    outcomes = union_table_results(
        MODEL,
        lambda spec: load_result.outcome(spec).selectExpr(
            "verdict", "repaired", "failed_checks"
        ),
    )
    table_counts = (
        union_all([outcomes, table_placeholders(spark, MODEL)])
        .groupBy("table_name")
        .agg(
            F.expr("count(verdict) AS n_offered"),
            *(
                F.expr(f"count_if(verdict = '{verdict}') AS n_{verdict}")
                for verdict in ("accepted", "limit", "missing", "orphan", "duplicate")
            ),
            F.expr(f"count_if({ACCEPTED} AND repaired) AS n_repaired"),
            F.expr(f"count_if({ACCEPTED} AND failed_checks != '') AS n_warned"),
        )
    )
    incident_log = load_result.space.log(INCIDENT).written(load_result.label)
    log_counts = incident_log.selectExpr(
        "'incident_log' AS table_name",
        "count(*) AS n_offered",
        "count(*) AS n_accepted",
    )
    return union_all([table_counts, log_counts]).fillna(0)


def rebuild_dataset_strict(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    warn_only: Collection[str] = (),
) -> DataFrame:
    """Reload all tables with checks enforced, and return each quarantined row with its first rejection reason.

    ``warn_only`` lists checks, such as ``field_agent.salary``, that should warn instead of rejecting rows.
    """
    require_known_checks(warn_only, MODEL)
    load_result = load_tables(
        Workspace(spark, data_dir, out),
        MODEL,
        enforced=get_check_names(MODEL) - set(warn_only),
    )
    return union_table_results(
        MODEL,
        lambda spec: load_result.refused(spec).selectExpr(
            "row_id", "verdict AS reason"
        ),
    )
