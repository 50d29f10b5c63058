"""Retry quarantined orphan rows after their parent tables have been corrected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.concurrency import run_in_dependency_order
from tableguard.functions.predicates import one_of
from tableguard.model.spec import TableSpec
from tableguard.model.tables import CORRECTION_REQUEST, MODEL, PARENT_TABLES
from tableguard.operators.unions import union_all, union_table_results
from tableguard.operators.validation import judge
from tableguard.plans.changes.inserts import apply_table_inserts
from tableguard.plans.loading.loader import IS_ORPHANED_ROW, ensure_loaded
from tableguard.sources.commits import Mode
from tableguard.sources.intake import apply_once
from tableguard.sources.workspace import Workspace


def retry_quarantine(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    batch: str | None = None,
) -> DataFrame:
    """Insert corrected parent rows and release the orphans that are now valid, cascading to their children.

    Corrections are the inserts into parent tables in ``correction_request``. In dependency order, each
    table applies its corrections and then revalidates its orphans. Stored rows are never overwritten. Only
    tables missing from ``out`` are loaded; the others resume from their existing rows and quarantine.

    Returns every orphan from the load as ``released``, ``duplicate`` if another row now has its key, or
    ``waiting``, along with the tables in which its parent rows are still missing.
    """
    workspace = Workspace(spark, data_dir, out)
    ensure_loaded(workspace)
    is_correction = f"verb = 'insert' AND {one_of('target_table', (spec.name for spec in PARENT_TABLES))}"

    def correct_and_retry(corrections: DataFrame, label: str) -> None:
        def process_table(spec: TableSpec, _: object) -> None:
            if spec in PARENT_TABLES:
                apply_table_inserts(workspace, spec, corrections, label)
            if spec.parents:
                retry_orphans(workspace, spec)

        run_in_dependency_order(spark, process_table, MODEL)

    submitted = workspace.submitted(CORRECTION_REQUEST).filter(is_correction)
    apply_once(
        workspace, "correct-parents", submitted, PARENT_TABLES, correct_and_retry, batch
    )
    return union_table_results(
        [spec for spec in MODEL if spec.parents],
        lambda spec: _get_orphan_outcomes(workspace, spec),
    )


def retry_orphans(workspace: Workspace, spec: TableSpec) -> None:
    """Revalidate a table's orphans, unless its parent tables are unchanged since the last retry.

    A single commit stores the valid rows and overwrites the quarantine with the rest, with updated reasons.
    """
    table = workspace.table(spec)
    parents = {parent.name: workspace.table(parent) for parent in spec.parents}
    label = "retry-at-" + ".".join(
        str(parent.commits.history()[-1].number) for parent in parents.values()
    )
    if table.has(label):
        return
    quarantine = table.quarantine()
    orphans = quarantine.filter(IS_ORPHANED_ROW).selectExpr(
        *spec.columns, "request_id", "request", "repaired AS was"
    )
    validated = judge(
        orphans,
        spec,
        {name: parent.read() for name, parent in parents.items()},
        stored=table.read(),
    )
    validated = validated.withColumn("repaired", F.col("was")).drop("was")
    table.write(
        union_all([validated, quarantine.filter(f"NOT {IS_ORPHANED_ROW}")]),
        Mode.RETRY,
        label,
    )


def _get_orphan_outcomes(workspace: Workspace, spec: TableSpec) -> DataFrame:
    table = workspace.table(spec)
    orphans = table.refused(table.commits.history()[0].label).filter(
        "verdict = 'orphan' AND request IS NULL"
    )
    missing_parents_sql = (
        "array_join(array_sort(split(replace(reasons, 'orphan:'), ',')), ',')"
    )
    return (
        orphans.select("row_id")
        .join(table.quarantine().filter("request IS NULL"), "row_id", "left")
        .selectExpr(
            "row_id",
            "IF(verdict IS NULL, 'released', IF(verdict = 'orphan', 'waiting', 'duplicate')) AS outcome",
            f"IF(verdict = 'orphan', {missing_parents_sql}, '') AS missing_parents",
        )
    )
