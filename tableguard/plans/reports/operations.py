"""Operation-level reports built from denormalized tables with one row per operation, item and agent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.functions.dates import exceeds_weeks, sunday_week
from tableguard.functions.predicates import all_not_null
from tableguard.functions.text import concat_parts
from tableguard.model.tables import (
    AGENT_KEY,
    ITEM_KEY,
    LEADER_KEY,
    MAX_OPERATION_WEEKS,
    OPERATION_COMPLETED,
    OPERATION_KEY,
)
from tableguard.operators.joins import distinct_keys
from tableguard.operators.skew import aggregate_with_distinct_counts
from tableguard.plans.operation_rows import (
    IS_COMPLETED,
    SUCCEEDED,
    keep_latest_status,
    read_all_rows,
    read_completed,
    read_operations,
)
from tableguard.sources.files import read_table
from tableguard.sources.workspace import Workspace

_EXCEEDS_MAX_DURATION = exceeds_weeks(
    "start_date", "end_date", MAX_OPERATION_WEEKS, "elapsed"
)


def all_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the ongoing and completed operation rows into one table with a status column."""
    return read_all_rows(spark, data_dir).selectExpr(
        "status", *OPERATION_COMPLETED.declared
    )


def operation_agent_bridge(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the bridge table linking operations to their agents."""
    bridge = distinct_keys(read_all_rows(spark, data_dir), (*OPERATION_KEY, *AGENT_KEY))
    return Workspace(spark, data_dir, out).save("operation_agent", bridge)


def operation_item_bridge(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the bridge table linking operations to the items they used."""
    bridge = distinct_keys(read_all_rows(spark, data_dir), (*OPERATION_KEY, *ITEM_KEY))
    return Workspace(spark, data_dir, out).save("operation_item", bridge)


def normalize_operations(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write one row per operation, flagging those with conflicting end dates, leaders or outcomes.

    Completed rows override ongoing ones. End date and leader come from the first row submitted.
    """
    header_expr = f"struct(end_date, {', '.join(LEADER_KEY)})"
    versions = aggregate_with_distinct_counts(
        read_operations(spark, data_dir),
        (*OPERATION_KEY, "status"),
        {
            "n_agents": concat_parts(AGENT_KEY),
            "n_items": concat_parts(ITEM_KEY),
            "n_variants": f"struct({header_expr}, success)",
        },
        F.expr(f"min_by({header_expr}, row_id) AS header"),
        F.expr("min(success) AS success"),
    )
    operations = keep_latest_status(versions).selectExpr(
        *OPERATION_KEY,
        "status",
        "header.*",
        "success",
        "n_agents",
        "n_items",
        "n_variants > 1 AS conflicting",
    )
    return Workspace(spark, data_dir, out).save("operation", operations)


def operations_in_both_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operations listed as both completed and ongoing, and compare their assignments.

    An assignment is an (item, agent) pair.
    """
    assignment_key = (*ITEM_KEY, *AGENT_KEY)
    is_assigned = all_not_null(assignment_key)
    return (
        read_operations(spark, data_dir)
        .groupBy(*OPERATION_KEY, *assignment_key)
        .agg(
            F.expr(f"bool_or(NOT {IS_COMPLETED}) AS ongoing"),
            F.expr(f"bool_or({IS_COMPLETED}) AS completed"),
        )
        .groupBy(*OPERATION_KEY)
        .agg(
            F.expr("bool_or(ongoing) AND bool_or(completed) AS in_both"),
            F.expr(f"count_if({is_assigned} AND ongoing AND completed) AS n_shared"),
            F.expr(f"count_if({is_assigned} AND NOT completed) AS n_only_ongoing"),
            F.expr(f"count_if({is_assigned} AND NOT ongoing) AS n_only_completed"),
        )
        .filter("in_both")
        .drop("in_both")
    )


def weekly_operation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed operations, successes and overruns by start week (weeks begin on Sunday)."""
    return (
        read_completed(spark, data_dir)
        .groupBy(*OPERATION_KEY)
        .agg(F.expr(f"{SUCCEEDED} AS succeeded"), F.max("end_date").alias("end_date"))
        .groupBy(
            F.year("start_date").alias("start_year"),
            F.expr(sunday_week("start_date")).alias("start_week"),
        )
        .agg(
            F.count("*").alias("n_operations"),
            F.count_if("succeeded").alias("n_successful"),
            F.expr(f"count_if({_EXCEEDS_MAX_DURATION}) AS n_overran"),
        )
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration percentiles per operation type, for comparison with the five-week limit.

    Durations are whole days, so a histogram is smaller than a quantile sketch, supports map-side
    aggregation equally well, and gives exact results.
    """
    histogram = (
        read_table(spark, data_dir, OPERATION_COMPLETED)
        .filter("operation_type IS NOT NULL AND end_date > start_date")
        .groupBy("operation_type", F.datediff("end_date", "start_date").alias("days"))
        .agg(F.count("*").alias("n"))
    )
    cdf_expr = "sum(n) OVER (PARTITION BY operation_type ORDER BY days) / sum(n) OVER (PARTITION BY operation_type)"
    return (
        histogram.withColumn("share_so_far", F.expr(cdf_expr))
        .groupBy("operation_type")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr(f"sum(IF(days > {7 * MAX_OPERATION_WEEKS}, n, 0)) AS n_over_cap"),
            *(
                F.expr(
                    f"min(days) FILTER (WHERE share_so_far >= {p / 100}) AS p{p}_days"
                )
                for p in (50, 90, 99)
            ),
        )
    )
