"""Merge partial updates into the operation tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.functions.predicates import all_not_null
from tableguard.model.spec import TableSpec
from tableguard.model.tables import (
    AGENT_KEY,
    OPERATION_COMPLETED,
    OPERATION_ONGOING,
    TEAM_LEADER,
    WRITE_REQUEST,
)
from tableguard.operators.keys import first_per_key
from tableguard.operators.requests import parse_requests, sets_column, filter_requests
from tableguard.operators.sieve import apply_to_duplicates, measured
from tableguard.operators.unions import union_all
from tableguard.operators.updates import apply_patches, build_patches, validate_updates
from tableguard.operators.verdicts import ACCEPTED, REJECTED, mark_accepted
from tableguard.plans.reports.scorecards import success_label
from tableguard.scratch import staged
from tableguard.sources.commits import Mode
from tableguard.sources.intake import apply_once
from tableguard.sources.workspace import Workspace


def merge_operation_updates(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    batch: str | None = None,
) -> DataFrame:
    """Merge end date and leader updates into the ongoing operations, keeping the latest value per column.

    Returns every stored row with its final values and the number of new updates applied to it. Updates
    that are malformed, reference an unknown leader or match no row are quarantined.
    """
    workspace = Workspace(spark, data_dir, out)
    spec = OPERATION_ONGOING

    def merge_batch(requests: DataFrame, label: str) -> None:
        parents = workspace.parent_keys([TEAM_LEADER])
        _commit_updates(
            workspace,
            spec,
            _stored_rows(workspace, spec),
            parse_requests(requests, spec),
            spec.updatable,
            parents,
            label,
        )

    submitted = filter_requests(workspace.submitted(WRITE_REQUEST), spec, "update")
    label = apply_once(workspace, "merge", submitted, [spec], merge_batch, batch).label
    return (
        workspace.table(spec)
        .written(label, extra="n_updates bigint")
        .select("row_id", *spec.updatable, "n_updates")
    )


def scorecard_after_corrections(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    batch: str | None = None,
) -> DataFrame:
    """Merge corrected outcomes into the completed operations, and write each agent's score before and after.

    A correction is an update that sets ``success``; any other columns it sets are left unchanged.
    """
    workspace = Workspace(spark, data_dir, out)
    spec = OPERATION_COMPLETED

    def apply_corrections(requests: DataFrame, label: str) -> None:
        stored = _stored_rows(workspace, spec).selectExpr(
            "*", "success AS success_before"
        )
        _commit_updates(
            workspace,
            spec,
            stored,
            parse_requests(requests, spec).filter(sets_column("success")),
            ["success"],
            {},
            label,
        )

    submitted = filter_requests(workspace.submitted(WRITE_REQUEST), spec, "update")
    label = apply_once(
        workspace, "correct", submitted, [spec], apply_corrections, batch
    ).label
    scorecard = (
        workspace.table(spec)
        .written(label, extra="success_before int")
        .groupBy(*AGENT_KEY)
        .agg(
            F.count("*").alias("n_operations"),
            F.expr("count_if(success IS DISTINCT FROM success_before) AS n_changed"),
            success_label("success_before").alias("label_before"),
            success_label("success").alias("label_after"),
        )
    )
    scorecard_table = workspace.derived("corrected_scorecard", scorecard)
    scorecard_table.write(scorecard, Mode.SNAPSHOT, label)
    return scorecard_table.written(label)


def _stored_rows(workspace: Workspace, spec: TableSpec) -> DataFrame:
    def deduplicate_by_key(submitted: DataFrame) -> DataFrame:
        keyed = submitted.filter(all_not_null(spec.key))
        return apply_to_duplicates(
            keyed,
            spec.key,
            lambda duplicates: measured(first_per_key(duplicates, spec.key)),
        )

    return workspace.current(spec, prepare=deduplicate_by_key)


def _commit_updates(
    workspace: Workspace,
    spec: TableSpec,
    stored: DataFrame,
    updates: DataFrame,
    columns: Sequence[str],
    parents: Mapping[str, DataFrame],
    label: str,
) -> None:
    """Commit the updated rows as a new snapshot, together with the rejected updates."""
    table = workspace.table(spec)
    if table.has(label):
        return
    with (
        staged(workspace.spark, updates) as staged_updates,
        staged(
            workspace.spark,
            validate_updates(staged_updates, spec, workspace.current(spec), parents),
        ) as validated,
    ):
        merged = apply_patches(
            stored,
            build_patches(validated.filter(ACCEPTED), spec.key, columns),
            spec.key,
            columns,
        )
        table.write(
            union_all([mark_accepted(merged), validated.filter(REJECTED)]),
            Mode.SNAPSHOT,
            label,
        )
