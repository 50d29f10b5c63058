"""Reports on a load. They read the tables stored under ``out``, or else in the input directory, without modifying them.

Tables that have not been loaded yet are loaded first.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.functions.predicates import literal
from tableguard.functions.text import concat_parts
from tableguard.model.spec import TableSpec
from tableguard.model.tables import MODEL, PARENT_TABLES
from tableguard.operators.joins import lookup, with_match, without_match
from tableguard.operators.keys import first_per_key
from tableguard.operators.unions import union_all, union_table_results
from tableguard.operators.verdicts import ACCEPTED
from tableguard.plans.loading.loader import IS_ORPHANED_ROW, ensure_loaded
from tableguard.sources.store import StoredTable
from tableguard.sources.workspace import Workspace


def load_warnings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """For each check, count the accepted rows that would have been rejected had it been enforced."""
    workspace = _get_loaded_workspace(spark, data_dir, out)

    def read_check_failures(spec: TableSpec) -> DataFrame:
        warnings_df = workspace.table(spec).warnings().filter(ACCEPTED)
        return warnings_df.selectExpr(
            "row_id", "explode(split(failed_checks, ',')) AS check_name"
        )

    return (
        union_table_results(
            [spec for spec in MODEL if spec.checks], read_check_failures
        )
        .groupBy("table_name", "check_name")
        .agg(F.count("*").alias("n_rows"), F.min("row_id").alias("first_row_id"))
    )


def rejected_parent_impact(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """List the rejected parents of orphaned rows, with their rejection reasons and the impact of fixing each.

    ``n_children`` counts the orphans that reference the parent. ``n_freed`` counts the rows that a retry would
    release if only this parent were fixed: children with no other rejection reason and no key conflict, and
    recursively their children. A key that was rejected several times is listed under its first submission.
    """
    workspace = _get_loaded_workspace(spark, data_dir, out)

    def summarize_rejected_parents(parent: TableSpec) -> DataFrame:
        rejected_df = first_per_key(workspace.table(parent).quarantine(), parent.key)
        return rejected_df.join(
            _compute_missing_parent_impact(workspace, parent), list(parent.key)
        ).selectExpr(
            "row_id",
            f"{concat_parts(parent.key)} AS parent_key",
            "verdict",
            "reasons",
            "n_children",
            "n_freed",
        )

    return union_table_results(PARENT_TABLES, summarize_rejected_parents)


def _get_loaded_workspace(
    spark: SparkSession, data_dir: str, out: str | None
) -> Workspace:
    if not out and all(
        StoredTable.of(spark, data_dir, spec).exists() for spec in MODEL
    ):
        out = data_dir
    workspace = Workspace(spark, data_dir, out)
    ensure_loaded(workspace)
    return workspace


def _compute_missing_parent_impact(
    workspace: Workspace, parent: TableSpec
) -> DataFrame:
    """Compute ``n_children`` and ``n_freed`` for each missing key of a parent table."""
    orphan_reason = literal(f"orphan:{parent.name}")
    count_dfs = []
    for child in (spec for spec in MODEL if parent in spec.parents):
        table = workspace.table(child)
        orphans = table.quarantine().filter(
            f"{IS_ORPHANED_ROW} AND array_contains(split(reasons, ','), {orphan_reason})"
        )
        candidates = (
            orphans.filter(f"reasons = {orphan_reason}")
            .select(*dict.fromkeys((*parent.key, *child.key)))
            .distinct()
        )
        releasable_df = without_match(
            candidates,
            with_match(table.read().select(*child.key), candidates, child.key),
            child.key,
        )
        count_dfs += [
            orphans.selectExpr(*parent.key, "1 AS n_children"),
            releasable_df.selectExpr(*parent.key, "1 AS n_freed"),
        ]
        if child in PARENT_TABLES:
            count_dfs.append(
                lookup(
                    releasable_df,
                    _compute_missing_parent_impact(workspace, child),
                    child.key,
                    "inner",
                ).select(*parent.key, "n_freed")
            )
    totals = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("n_children", "n_freed")
    )
    return union_all(count_dfs).groupBy(*parent.key).agg(*totals)
