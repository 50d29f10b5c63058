"""Incident summaries. Each source is aggregated to one row per incident before it is joined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.functions.numbers import exact_ratio
from tableguard.model.tables import (
    AGENT_KEY,
    FINAL_REPORT,
    INCIDENT,
    OBSERVATION,
    OPERATION_KEY,
    REPORT_KEY,
)
from tableguard.operators.joins import lookup
from tableguard.operators.keys import drop_copies, first_per_key
from tableguard.plans.operation_rows import IS_COMPLETED, read_operations
from tableguard.sources.files import read_table


def summarize_grades(observations: DataFrame) -> DataFrame:
    """Compute observation counts, exact mean grade and latest observation time per incident number.

    The input may be a batch or streaming DataFrame and must already be deduplicated.
    """
    return (
        observations.filter("incident_no IS NOT NULL")
        .groupBy("incident_no")
        .agg(
            F.count("*").alias("n_observations"),
            F.count("grade").alias("n_graded"),
            F.expr(
                exact_ratio("sum(grade)", "count(grade)", precision=16, scale=6)
            ).alias("mean_grade"),
            F.max("observed_at").alias("last_observed_at"),
        )
    )


def incident_mean_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observation counts and mean grade for each incident number in the incident table."""
    grades = summarize_grades(drop_copies(read_table(spark, data_dir, OBSERVATION)))
    return (
        first_per_key(read_table(spark, data_dir, INCIDENT), ["incident_no"])
        .join(grades, "incident_no", "left")
        .select(
            "incident_no", "incident_name", "n_observations", "n_graded", "mean_grade"
        )
        .fillna(0, ["n_observations", "n_graded"])
    )


def incident_dossier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each incident's operations, agents, reports and mean observation grade.

    An operation present in both the ongoing and completed tables counts only as completed.
    """
    operation_rows = read_operations(spark, data_dir)
    operation_stats = (
        operation_rows.groupBy(*OPERATION_KEY)
        .agg(F.expr(f"bool_or({IS_COMPLETED}) AS completed"))
        .groupBy("incident_name")
        .agg(
            F.expr("count_if(completed) AS n_completed"),
            F.expr("count_if(NOT completed) AS n_ongoing"),
            F.min("start_date").alias("first_start"),
        )
    )
    agent_counts = operation_rows.groupBy("incident_name").agg(
        F.count_distinct(*AGENT_KEY).alias("n_agents")
    )
    report_counts = (
        read_table(spark, data_dir, FINAL_REPORT)
        .groupBy("incident_name")
        .agg(F.count_distinct(*REPORT_KEY).alias("n_reports"))
    )
    summaries = (
        first_per_key(read_table(spark, data_dir, INCIDENT), INCIDENT.key)
        .join(operation_stats, "incident_name", "left")
        .join(agent_counts, "incident_name", "left")
        .join(report_counts, "incident_name", "left")
    )
    grades = summarize_grades(drop_copies(read_table(spark, data_dir, OBSERVATION)))
    return (
        lookup(summaries, grades, ["incident_no"])
        .select(
            *INCIDENT.declared,
            "n_completed",
            "n_ongoing",
            "n_agents",
            "first_start",
            "n_reports",
            "mean_grade",
        )
        .fillna(0, ["n_completed", "n_ongoing", "n_agents", "n_reports"])
    )
