"""Operation counts per agent and leader. Each operation counts once, regardless of its number of rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.functions.numbers import exact_ratio
from tableguard.functions.predicates import all_not_null
from tableguard.model.spec import Key
from tableguard.model.tables import (
    AGENT_KEY,
    FIELD_AGENT,
    INCIDENT_KEY,
    ITEM_KEY,
    LEADER_KEY,
    OPERATION_KEY,
    TEAM_LEADER,
)
from tableguard.operators.joins import distinct_keys, lookup
from tableguard.operators.sketches import approx_distinct
from tableguard.plans.operation_rows import (
    IS_COMPLETED,
    SUCCEEDED,
    read_all_rows,
    read_operations,
)
from tableguard.sources.commits import Mode
from tableguard.sources.files import read_table
from tableguard.sources.workspace import Workspace

# Maps each statistics column in the team leader table to the expression for its recomputed value.
_REGISTER_STATISTICS = {
    "n_successful": "fresh.n_successful",
    "n_operations": "fresh.n_total",
    "success_share": "fresh.success_share",
}


def count_operations(staff: DataFrame, operations: DataFrame, key: Key) -> DataFrame:
    """Count total, completed and successful operations per person in ``staff``, using only that person's rows."""
    counts = (
        operations.filter(all_not_null(key))
        .groupBy(*key, *OPERATION_KEY)
        .agg(
            F.expr(f"bool_or({IS_COMPLETED}) AS completed"),
            F.expr(f"{SUCCEEDED} AS succeeded"),
        )
        .groupBy(*key)
        .agg(
            F.count("*").alias("n_total"),
            F.count_if("completed").alias("n_completed"),
            F.count_if("succeeded").alias("n_successful"),
        )
    )
    return distinct_keys(staff, key).join(counts, list(key), "left").fillna(0)


def agent_operation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each agent's total, completed and successful operations; agents with no operations get zeros."""
    return count_operations(
        read_table(spark, data_dir, FIELD_AGENT),
        read_operations(spark, data_dir),
        AGENT_KEY,
    )


def leader_operation_stats(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute each leader's operation counts and success rate, and update the team leader table.

    The success rate is successful divided by completed operations, or null if none are completed.
    """
    workspace = Workspace(spark, data_dir, out)
    leaders = workspace.current(TEAM_LEADER)
    counts = count_operations(leaders, read_operations(spark, data_dir), LEADER_KEY)
    success_rate = exact_ratio("n_successful", "n_completed", precision=3, scale=2)
    statistics = workspace.save(
        "leader_operation_stats",
        counts.selectExpr("*", f"{success_rate} AS success_share"),
    )

    refreshed = lookup(
        leaders, statistics.selectExpr(*LEADER_KEY, "struct(*) AS fresh"), LEADER_KEY
    )
    columns = (
        f"{_REGISTER_STATISTICS.get(name, name)} AS {name}"
        for name in TEAM_LEADER.columns
    )
    workspace.table(TEAM_LEADER).write(refreshed.selectExpr(*columns), Mode.SNAPSHOT)
    return statistics


def approx_leader_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each leader's distinct operation, incident and item counts; only sketches are shuffled."""
    metric_keys = {
        "approx_operations": OPERATION_KEY,
        "approx_incidents": INCIDENT_KEY,
        "approx_items": ITEM_KEY,
    }
    return (
        read_all_rows(spark, data_dir)
        .filter(all_not_null(LEADER_KEY))
        .groupBy(*LEADER_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            *(
                approx_distinct(columns).alias(name)
                for name, columns in metric_keys.items()
            ),
        )
    )
