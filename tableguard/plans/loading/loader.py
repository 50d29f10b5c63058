"""Core load logic: validate each table against its accepted parent rows and commit the result."""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tableguard.concurrency import run_in_dependency_order, with_ancestors
from tableguard.model.spec import TableSpec
from tableguard.model.tables import MODEL
from tableguard.operators.joins import distinct_keys
from tableguard.operators.requests import IS_INSERT
from tableguard.operators.validation import judge
from tableguard.operators.verdicts import ACCEPTED
from tableguard.scratch import materialize
from tableguard.sources.commits import Mode
from tableguard.sources.workspace import Workspace

# Matches quarantined rows with a missing parent. Rejected updates are excluded: they can never be released as new rows.
IS_ORPHANED_ROW = f"(verdict = 'orphan' AND (request IS NULL OR {IS_INSERT}))"


@dataclass(frozen=True)
class LoadResult:
    """Provides access to the results of a completed load."""

    space: Workspace
    label: str

    def accepted(self, spec: TableSpec) -> DataFrame:
        """Return the rows that the load stored."""
        return self.space.table(spec).written(self.label)

    def refused(self, spec: TableSpec) -> DataFrame:
        """Return the rows that the load quarantined, with their rejection reasons."""
        return self.space.table(spec).refused(self.label)

    def outcome(self, spec: TableSpec) -> DataFrame:
        """Return every input row after repairs, with its verdict."""
        return self.space.table(spec).outcome(self.label)


def get_check_names(specs: Iterable[TableSpec]) -> frozenset[str]:
    """Return the ``<table>.<check>`` name of every check on the given tables."""
    return frozenset(
        f"{spec.name}.{check.name}" for spec in specs for check in spec.checks
    )


def require_known_checks(names: Collection[str], specs: Sequence[TableSpec]) -> None:
    """Raise ``ValueError`` for unknown check names, so that typos are not silently ignored."""
    if unknown := set(names) - get_check_names(specs):
        raise ValueError(
            f"unknown checks {sorted(unknown)}; choose from {sorted(get_check_names(specs))}"
        )


def load_tables(
    workspace: Workspace,
    specs: Sequence[TableSpec],
    *,
    enforced: Collection[str] = (),
    run: str | None = None,
    keep_stored: bool = False,
    last_stage: str = "",
) -> LoadResult:
    """Overwrite the given tables with the valid input rows, leaving other tables unchanged.

    Parent tables outside ``specs`` are also validated from the input, but only their keys are kept, in
    scratch storage. A table starts loading as soon as its parents are validated. Rerunning an interrupted
    load on the same input skips what was already committed. A table is reloaded if it or the input has
    changed since, or if the ``run`` name differs.

    Args:
        workspace: The workspace to read from and write to.
        specs: The tables to load.
        enforced: The ``<table>.<check>`` names of the checks that reject rows. Other checks only warn.
        run: A name for this load, overriding the one derived from the input files.
        keep_stored: Load only the tables missing from the workspace root, leaving existing tables unchanged.
        last_stage: A commit labelled ``<load label>-<last_stage>`` counts as part of the load, not a later change.
    """
    required_specs = with_ancestors(specs)
    require_known_checks(enforced, required_specs)
    label = workspace.label("run", run, required_specs, sorted(enforced))

    def load_table(spec: TableSpec, parents: dict[str, DataFrame]) -> DataFrame:
        def validate_input() -> DataFrame:
            enforced_checks = [
                check.name
                for check in spec.checks
                if f"{spec.name}.{check.name}" in enforced
            ]
            return judge(
                workspace.submitted(spec), spec, parents, enforced=enforced_checks
            )

        if spec not in specs:
            return materialize(validate_input().filter(ACCEPTED).select(*spec.key))
        table = workspace.table(spec)
        if not table.commits.is_as_loaded(label, apart_from=f"{label}-{last_stage}"):
            if keep_stored and table.exists():
                return distinct_keys(table.read(), spec.key)
            table.write(validate_input(), Mode.LOAD, label)
        accepted_df = table.written(label)
        workspace.log_inserts(spec, accepted_df, Mode.LOAD, label)
        return accepted_df

    run_in_dependency_order(workspace.spark, load_table, required_specs)
    return LoadResult(workspace, label)


def ensure_loaded(workspace: Workspace) -> None:
    """Load any model tables missing from the workspace root, leaving existing tables unchanged."""
    if not all(workspace.table(spec).exists() for spec in MODEL):
        load_tables(workspace, MODEL, keep_stored=True)
