"""Success scorecards for individual agents and agent pairs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.functions.numbers import percent_label
from tableguard.functions.predicates import all_not_null
from tableguard.model.tables import AGENT_KEY, OPERATION_COMPLETED, OPERATION_KEY
from tableguard.operators.cooccurrence import sum_cooccurrence_weights
from tableguard.plans.operation_rows import SUCCEEDED, read_completed
from tableguard.sources.files import read_table


def success_label(column: str = "success") -> Column:
    """Return an aggregate that formats the mean of the non-null outcomes as a label such as ``58 %``."""
    return F.expr(percent_label(f"sum({column})", f"count({column})"))


def score_agent_numbers(completed: DataFrame) -> DataFrame:
    """Compute the scorecard per agent number, merging agents who share a number under their lowest letter."""
    # min() on a string column forces a sort aggregate, so reduce the input with a hash aggregate first.
    return (
        completed.filter("agent_no IS NOT NULL")
        .groupBy("agent_no", "agent_letter")
        .agg(
            F.sum("success").alias("total"),
            F.count("success").alias("known"),
            F.count("code_name").alias("n"),
        )
        .groupBy("agent_no")
        .agg(
            F.min("agent_letter").alias("agent_letter"),
            F.expr(percent_label("sum(total)", "sum(known)")).alias("success_label"),
            F.sum("n").alias("n_operations"),
        )
        .select(*AGENT_KEY, "success_label", "n_operations")
    )


def score_agents(completed: DataFrame) -> DataFrame:
    """Compute the scorecard per agent letter and number from a batch or streaming DataFrame."""
    return (
        completed.filter(all_not_null(AGENT_KEY))
        .groupBy(*AGENT_KEY)
        .agg(
            success_label().alias("success_label"),
            F.count("code_name").alias("n_operations"),
        )
    )


def agent_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the success percentage and count of completed operation rows per agent number.

    This counts rows, so an operation with two items is counted twice.
    """
    return score_agent_numbers(read_table(spark, data_dir, OPERATION_COMPLETED))


def agent_scorecard_full_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecard per agent letter and number, so agents who share a number are scored separately."""
    return score_agents(read_table(spark, data_dir, OPERATION_COMPLETED))


def agent_pair_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared completed operations and successes for each pair of agents who have worked together."""
    member_expr = (
        f"IF({all_not_null(AGENT_KEY)}, struct({', '.join(AGENT_KEY)}), NULL) AS member"
    )
    weights = {"n_operations": "1L", "n_successful": f"CAST({SUCCEEDED} AS BIGINT)"}
    totals = sum_cooccurrence_weights(
        read_completed(spark, data_dir).selectExpr("*", member_expr),
        OPERATION_KEY,
        weights,
    )
    return totals.selectExpr(
        "first.agent_letter AS first_letter",
        "first.agent_no AS first_no",
        "second.agent_letter AS second_letter",
        "second.agent_no AS second_no",
        "n_operations",
        "n_successful",
    )
