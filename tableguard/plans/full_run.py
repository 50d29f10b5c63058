"""End-to-end pipeline, from raw submissions to published datasets and salary raises."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tableguard.concurrency import run_concurrently
from tableguard.model.roles import AGENT, LEADER
from tableguard.model.tables import (
    AGENT_KEY,
    FIELD_AGENT,
    MODEL,
    OPERATION_COMPLETED,
    STANDARD_RAISE_LIMIT,
    STANDARD_RAISE_PERCENT,
)
from tableguard.operators.raises import raise_salaries
from tableguard.plans.access.publishing import publish_for_role
from tableguard.plans.loading.loader import load_tables
from tableguard.plans.reports.scorecards import score_agent_numbers
from tableguard.sources.commits import Mode
from tableguard.sources.workspace import Workspace

__all__ = ["full_run"]


def full_run(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    percent: int = STANDARD_RAISE_PERCENT,
    below: int = STANDARD_RAISE_LIMIT,
    run: str | None = None,
) -> DataFrame:
    """Rebuild all tables, publish datasets for both roles, write the scorecard, and then raise agent salaries.

    Returns each stored agent's new salary, joined to the scorecard on agent number. All stages commit
    under the load's label, so a restart resumes where it stopped and never applies a raise twice.
    """
    workspace = Workspace(spark, data_dir, out)
    last_stage = f"raise-{percent}-below-{below}"
    load = load_tables(workspace, MODEL, run=run, last_stage=last_stage)

    publish = partial(
        publish_for_role,
        workspace,
        read=load.accepted,
        has_copies=False,
        label=load.label,
    )
    save_scorecard = partial(
        workspace.save,
        "agent_scorecard",
        score_agent_numbers(load.accepted(OPERATION_COMPLETED)),
        load.label,
    )
    scorecard, *_ = run_concurrently(
        spark,
        lambda stage: stage(),
        [save_scorecard, partial(publish, LEADER), partial(publish, AGENT)],
    )

    agent_table = workspace.table(FIELD_AGENT)
    raise_label = f"{load.label}-{last_stage}"
    agent_table.write(
        raise_salaries(load.accepted(FIELD_AGENT), percent, below),
        Mode.SNAPSHOT,
        raise_label,
    )
    return (
        agent_table.written(raise_label)
        .join(scorecard.drop("agent_letter"), "agent_no", "left")
        .selectExpr(
            *AGENT_KEY,
            "salary",
            "coalesce(n_operations, 0) AS n_operations",
            "success_label",
        )
    )
