"""Jobs that preview, apply and replay salary raises for field agents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.model.tables import (
    AGENT_KEY,
    AGENT_SALARY_CEILING,
    FIELD_AGENT,
    RAISE_CALL,
    STANDARD_RAISE_LIMIT,
    STANDARD_RAISE_PERCENT,
    WRITE_REQUEST,
)
from tableguard.operators.joins import with_match
from tableguard.operators.keys import first_per_key
from tableguard.operators.raises import raise_salaries, replay_salaries
from tableguard.operators.requests import parse_requests, sets_column, filter_requests
from tableguard.operators.validation import (
    MIN_SEQUENCE_SQL,
    missing_value_conditions,
    apply_repairs,
)
from tableguard.operators.verdicts import (
    ACCEPTED,
    NO_VIOLATIONS,
    add_rejection_reasons,
    with_verdict,
)
from tableguard.sources.commits import Mode
from tableguard.sources.files import read_table
from tableguard.sources.intake import apply_once
from tableguard.sources.workspace import Workspace


def apply_raise(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    percent: int = STANDARD_RAISE_PERCENT,
    below: int = STANDARD_RAISE_LIMIT,
    batch: str | None = None,
) -> DataFrame:
    """Raise every agent salary under ``below`` by ``percent``, write a snapshot and return old and new salaries.

    Rerunning the same raise against the same output root is a no-op. To apply it again
    intentionally, pass a new ``batch`` name.
    """
    workspace = Workspace(spark, data_dir, out)
    table = workspace.table(FIELD_AGENT)
    label = f"raise-{batch or f'{percent}-below-{below}'}"
    table.write(
        raise_salaries(workspace.current(FIELD_AGENT), percent, below),
        Mode.SNAPSHOT,
        label,
    )
    return table.written(label, extra="old_salary bigint, raised boolean").selectExpr(
        "row_id",
        *AGENT_KEY,
        "CAST(old_salary AS INT) AS old_salary",
        "salary AS new_salary",
        "raised",
    )


def raise_payroll_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    percent: int = STANDARD_RAISE_PERCENT,
    below: int = STANDARD_RAISE_LIMIT,
) -> DataFrame:
    """Preview, per competence, the payroll and number of agents over the salary ceiling before and after a raise."""
    agents = agent_register(read_table(spark, data_dir, FIELD_AGENT)).filter(
        "competence IS NOT NULL"
    )
    return (
        raise_salaries(agents, percent, below)
        .groupBy("competence")
        .agg(
            F.count("*").alias("n_agents"),
            F.sum("old_salary").alias("payroll_before"),
            F.sum("salary").alias("payroll_after"),
            F.expr(f"count_if(old_salary > {AGENT_SALARY_CEILING}) AS n_over_before"),
            F.expr(f"count_if(salary > {AGENT_SALARY_CEILING}) AS n_over_after"),
        )
    )


def salary_history_replay(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    batch: str | None = None,
) -> DataFrame:
    """Replay salary updates and compounding raises in order, write a snapshot and return each agent's salary."""
    workspace = Workspace(spark, data_dir, out)
    table = workspace.table(FIELD_AGENT)

    def replay_batch(requests: DataFrame, label: str) -> None:
        if table.has(label):
            return
        agents = workspace.current(FIELD_AGENT, prepare=agent_register)
        updates = parse_requests(requests.filter("verb = 'update'"), FIELD_AGENT)
        updates = updates.filter(f"{NO_VIOLATIONS} AND {sets_column('salary')}")
        initial_salaries = first_per_key(agents, AGENT_KEY).selectExpr(
            f"{MIN_SEQUENCE_SQL} AS row_id", *AGENT_KEY, "salary"
        )
        changes = initial_salaries.unionByName(
            with_match(updates.select(*initial_salaries.columns), agents, AGENT_KEY)
        )
        final_salaries = replay_salaries(
            changes, parse_salary_raise_requests(requests).filter(ACCEPTED), AGENT_KEY
        )
        agents_before = agents.withColumn(
            "start_salary", F.expr("CAST(salary AS INT)")
        ).drop("salary")
        table.write(
            agents_before.join(final_salaries, list(AGENT_KEY), "left"),
            Mode.SNAPSHOT,
            label,
        )

    submitted = filter_requests(
        workspace.submitted(WRITE_REQUEST), FIELD_AGENT, "update", "raise"
    )
    label = apply_once(
        workspace, "salaries", submitted, [FIELD_AGENT], replay_batch, batch
    ).label
    return table.written(label, extra="start_salary int, n_raises bigint").selectExpr(
        *AGENT_KEY, "start_salary", "CAST(salary AS INT) AS final_salary", "n_raises"
    )


def agent_register(submitted: DataFrame) -> DataFrame:
    """Deduplicate to the first submitted row per agent and fill in the default salary."""
    return apply_repairs(first_per_key(submitted, AGENT_KEY), FIELD_AGENT).drop(
        "repaired"
    )


def parse_salary_raise_requests(requests: DataFrame) -> DataFrame:
    """Parse the agent salary raises in ``requests`` and add a verdict. The input must already be deduplicated."""
    raise_requests = parse_requests(
        filter_requests(requests, FIELD_AGENT, "raise"), RAISE_CALL
    )
    return with_verdict(
        add_rejection_reasons(raise_requests, missing_value_conditions(RAISE_CALL))
    )
