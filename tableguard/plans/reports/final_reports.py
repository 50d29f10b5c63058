"""Reconcile final reports with their entries and with completed operations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.functions.predicates import all_not_null
from tableguard.model.tables import (
    AGENT_KEY,
    FINAL_REPORT,
    OPERATION_COMPLETED,
    REPORT_ENTRY,
    REPORT_KEY,
)
from tableguard.operators.joins import lookup
from tableguard.operators.keys import drop_copies, first_per_key
from tableguard.sources.files import read_table


def report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's actual line and follow-up counts alongside its stated line count."""
    entry_counts = (
        drop_copies(
            read_table(spark, data_dir, REPORT_ENTRY), *REPORT_KEY, "entry_kind"
        )
        .groupBy(*REPORT_KEY)
        .agg(
            F.expr("count_if(entry_kind = 'line') AS line_count"),
            F.expr("count_if(entry_kind = 'follow_up') AS follow_up_count"),
        )
    )
    return (
        first_per_key(read_table(spark, data_dir, FINAL_REPORT), REPORT_KEY)
        .join(entry_counts, list(REPORT_KEY), "left")
        .selectExpr(
            *REPORT_KEY, "line_count", "follow_up_count", "n_lines AS stated_lines"
        )
        .fillna(0, ["line_count", "follow_up_count"])
    )


def reports_before_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports that predate their agent's first completed operation on the incident, or match no such operation."""
    join_key = ("incident_name", *AGENT_KEY)
    first_starts = (
        read_table(spark, data_dir, OPERATION_COMPLETED)
        .groupBy(*join_key)
        .agg(F.min("start_date").alias("first_start"))
    )
    reports = read_table(spark, data_dir, FINAL_REPORT).filter(
        all_not_null(("report_date", *join_key))
    )
    return drop_copies(
        lookup(reports, first_starts, join_key).filter(
            "first_start IS NULL OR report_date < first_start"
        ),
        "IF(first_start IS NULL, 'no_operation', 'too_early') AS finding",
        "first_start",
        "datediff(first_start, report_date) AS days_early",
    )
