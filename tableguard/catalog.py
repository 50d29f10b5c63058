"""Register tables, views and functions for use in Spark SQL."""

from pyspark.sql import SparkSession

from tableguard.functions.dates import add_weeks, sunday_week
from tableguard.functions.numbers import add_percent, percent_label
from tableguard.model.tables import ALL_TABLES, OPERATION_COMPLETED
from tableguard.plans.access.own_rows import register_user_views
from tableguard.plans.access.views import VIEWS
from tableguard.plans.reports.scorecards import score_agent_numbers
from tableguard.sources.files import has_table
from tableguard.sources.workspace import Workspace

_FUNCTIONS = {
    "sunday_week(day DATE)": sunday_week("day"),
    "add_weeks(day DATE, weeks INT)": add_weeks("day", "weeks"),
    "add_percent(amount BIGINT, percentage INT)": add_percent("amount", "percentage"),
    "percent_label(total BIGINT, n BIGINT)": percent_label("total", "n"),
}


def register_views_and_functions(
    spark: SparkSession, data_dir: str, user: str | None = None
) -> list[str]:
    """Register the SQL functions and temporary views over ``data_dir``, and return the view names.

    The views cover the tables, the role views, ``agent_scorecard``, and ``my_operations`` and
    ``my_equipment`` for ``user`` (default: the session user). A load's output root also exposes
    ``<table>_quarantine``, ``<table>_warnings``, ``<table>_waiting`` and ``incident_log``.
    """
    workspace = Workspace(spark, data_dir, out=data_dir)
    views = {
        spec.name: workspace.submitted(spec)
        for spec in ALL_TABLES
        if has_table(spark, data_dir, spec)
    }
    for spec in ALL_TABLES:
        if (table := workspace.table(spec)).exists():
            views |= {
                f"{spec.name}_quarantine": table.quarantine(),
                f"{spec.name}_warnings": table.warnings(),
            }
        if workspace.waiting(spec).exists():
            views[f"{spec.name}_waiting"] = workspace.waiting(spec).quarantine()
        if spec.audited and workspace.log(spec).exists():
            views[f"{spec.name}_log"] = workspace.log(spec).read()
    for view in VIEWS:
        if all(spec.name in views for spec in (view.source, view.known_in) if spec):
            views[view.name] = view.rows(lambda spec: views[spec.name])
    if OPERATION_COMPLETED.name in views:
        views["agent_scorecard"] = score_agent_numbers(views[OPERATION_COMPLETED.name])

    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for signature, body in _FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
    return [*views, *register_user_views(spark, data_dir, user)]
