"""Deduplicate incidents registered under different spellings of the same name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.concurrency import run_concurrently
from tableguard.functions.predicates import all_not_null
from tableguard.functions.text import normalize_text
from tableguard.model.spec import TableSpec
from tableguard.model.tables import (
    FINAL_REPORT,
    INCIDENT,
    OBSERVATION,
    OPERATION_TABLES,
)
from tableguard.operators.joins import distinct_keys, lookup
from tableguard.operators.keys import drop_copies, first_per_key
from tableguard.operators.sieve import (
    apply_to_duplicates,
    sparse_join,
    sparse_lookup,
    with_sparse_match,
)
from tableguard.operators.unions import union_all, union_table_results
from tableguard.operators.verdicts import (
    ACCEPTED,
    mark_accepted,
    add_rejection_reasons,
    with_verdict,
)
from tableguard.scratch import materialize, staged
from tableguard.sources.commits import Mode
from tableguard.sources.workspace import Workspace

_CHILDREN = (*OPERATION_TABLES, FINAL_REPORT, OBSERVATION)
_NORMALIZED_NAME = f"{normalize_text('incident_name')} AS folded_name"
_SURVIVOR_KEY = ("survivor_name", "survivor_no")


def merge_incident_spellings(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    batch: str | None = None,
) -> DataFrame:
    """Merge incidents whose names differ only in case or trailing spaces, and remap foreign keys to them.

    The first incident in each group is the survivor. Operations and reports are remapped to its name, and
    observations to its number. A remapped operation row is quarantined if its new key is a duplicate;
    unchanged rows never are. ``incident_merges`` maps each merged row to its survivor. A rerun is a no-op
    unless the incidents have changed or a new ``batch`` name is given.

    Returns every child row that changed, with its survivor, as ``repointed`` or ``dropped``.
    """
    workspace = Workspace(spark, data_dir, out)
    label = f"spellings-{batch}" if batch else _get_merge_label(workspace)
    if not workspace.table(INCIDENT).has(label):
        _merge_incidents(workspace, label)

    def get_changed_rows(spec: TableSpec) -> DataFrame:
        outcomes = workspace.table(spec).outcome(
            label, extra="survivor_name string, survivor_no bigint"
        )
        return outcomes.filter("survivor_no IS NOT NULL").selectExpr(
            "row_id",
            "survivor_name AS incident_name",
            "survivor_no AS incident_no",
            f"IF({ACCEPTED}, 'repointed', 'dropped') AS action",
        )

    return union_table_results(_CHILDREN, get_changed_rows)


def _get_merge_label(workspace: Workspace) -> str:
    """Return a label for the incident table's current version, reusing the last commit's if it was a merge."""
    history = workspace.table(INCIDENT).commits.history()
    if history and history[-1].label.startswith("spellings-"):
        return history[-1].label
    return f"spellings-at-{history[-1].number if history else 0}"


def _merge_incidents(workspace: Workspace, label: str) -> None:
    """Run the merge, committing the incident table last so an interrupted run restarts from the same input."""
    incidents = workspace.current(INCIDENT, prepare=_drop_exact_duplicates)
    normalized = incidents.selectExpr(
        "row_id", "incident_name", "incident_no", _NORMALIZED_NAME
    ).dropna()
    survivors = first_per_key(normalized, ["folded_name"]).selectExpr(
        "folded_name",
        "row_id AS survivor_id",
        "incident_name AS survivor_name",
        "incident_no AS survivor_no",
    )
    with staged(
        workspace.spark, lookup(normalized, survivors, ["folded_name"])
    ) as survivor_mapping:
        run_concurrently(
            workspace.spark,
            lambda spec: _remap_foreign_keys(workspace, spec, survivor_mapping, label),
            _CHILDREN,
        )
        merged = survivor_mapping.filter("row_id != survivor_id").drop("folded_name")
        workspace.derived("incident_merges", merged).write(merged, Mode.APPEND, label)
        workspace.table(INCIDENT).write(
            incidents.join(merged, "row_id", "left_anti"), Mode.SNAPSHOT, label
        )


def _drop_exact_duplicates(rows: DataFrame) -> DataFrame:
    """Drop exact duplicates, materializing the retained copy so that every evaluation sees the same one."""
    return apply_to_duplicates(
        rows, ["row_id"], lambda duplicates: materialize(drop_copies(duplicates))
    )


def _remap_foreign_keys(
    workspace: Workspace, spec: TableSpec, survivor_mapping: DataFrame, label: str
) -> None:
    if workspace.table(spec).has(label):
        return
    if spec is OBSERVATION:
        fk_column = "incident_no"
        survivor_column = "survivor_no"
        resolved = first_per_key(survivor_mapping, [fk_column])
    else:
        fk_column = "incident_name"
        survivor_column = "survivor_name"
        survivors = survivor_mapping.filter("row_id = survivor_id").select(
            "folded_name", *_SURVIVOR_KEY
        )
        referenced_names = distinct_keys(workspace.current(spec), [fk_column])
        resolved = lookup(
            referenced_names.selectExpr("*", _NORMALIZED_NAME),
            survivors,
            ["folded_name"],
        )
    key_changes = materialize(
        resolved.filter(f"{fk_column} != {survivor_column}").select(
            fk_column, *_SURVIVOR_KEY
        )
    )

    child_rows = workspace.current(spec, prepare=_drop_exact_duplicates)
    unchanged = (
        sparse_lookup(child_rows, [(key_changes, [fk_column])])
        .filter(f"{survivor_column} IS NULL")
        .select(*spec.columns)
    )
    updated = sparse_join(child_rows, key_changes, [fk_column]).withColumn(
        fk_column, F.col(survivor_column)
    )
    with staged(
        workspace.spark, updated.select(*spec.columns, *_SURVIVOR_KEY)
    ) as remapped:
        validated = (
            _reject_key_collisions(remapped, unchanged, spec)
            if spec in OPERATION_TABLES
            else mark_accepted(remapped)
        )
        workspace.table(spec).write(
            union_all([mark_accepted(unchanged), validated]), Mode.SNAPSHOT, label
        )


def _reject_key_collisions(
    remapped: DataFrame, unchanged: DataFrame, spec: TableSpec
) -> DataFrame:
    """Reject remapped rows whose key collides with an unchanged row or an earlier remapped row."""
    existing_keys = with_sparse_match(unchanged.select(*spec.key), remapped, spec.key)
    all_keys = union_all(
        [
            remapped.filter(all_not_null(spec.key)).select(*spec.key, "row_id"),
            existing_keys,
        ]
    )
    key_stats = all_keys.groupBy(*spec.key).agg(
        F.expr("bool_or(row_id IS NULL) AS is_held"), F.expr("min(row_id) AS first")
    )
    validated = add_rejection_reasons(
        lookup(remapped, key_stats, spec.key),
        {"duplicate:key": "is_held OR first < row_id"},
    )
    return with_verdict(validated.drop("is_held", "first"))
