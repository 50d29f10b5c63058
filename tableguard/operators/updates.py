"""Partial updates with per-column last-write-wins semantics.

A *patch* contains, for one key, each column's value, ``<column>_set_by`` (the request that set it)
and ``n_updates``. Merging patches is commutative and associative, so updates to a frequently edited
row are combined before the shuffle, and late-arriving updates can still be merged.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableguard.model.spec import TableSpec
from tableguard.operators.joins import lookup
from tableguard.operators.requests import sets_column
from tableguard.operators.sieve import sparse_lookup, with_sparse_match
from tableguard.operators.validation import reject_invalid_and_orphaned_rows
from tableguard.operators.verdicts import add_rejection_reasons, with_verdict


def validate_updates(
    updates: DataFrame,
    spec: TableSpec,
    target: DataFrame,
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Validate parsed updates against ``target`` and add a verdict. Each is accepted or rejected as a whole."""
    # Filter the target to the updated keys first to avoid shuffling it when there are few updates.
    existing_keys = with_sparse_match(
        target.selectExpr(*spec.key), updates, spec.key
    ).distinct()
    joined = lookup(
        prevalidate_updates(updates, spec, parents),
        existing_keys.selectExpr("*", "true AS is_stored"),
        spec.key,
    )
    return with_verdict(
        add_rejection_reasons(joined, {"unmatched:key": "is_stored IS NULL"}).drop(
            "is_stored"
        )
    )


def prevalidate_updates(
    updates: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Reject updates that set a required column to null, or set a complete foreign key not found in ``parents``.

    Repairs and checks do not run on update.
    """
    null_violations = {
        f"missing:{name}": f"{name} IS NULL AND {sets_column(name)}"
        for name in spec.required
    }
    parent_specs = [
        parent for parent in updatable_parents(spec) if parent.name in parents
    ]
    return reject_invalid_and_orphaned_rows(
        updates, null_violations, parent_specs, parents
    )


def updatable_parents(spec: TableSpec) -> list[TableSpec]:
    """Return the parents whose foreign key is not contained in the primary key and can therefore be updated."""
    return [parent for parent in spec.parents if not set(parent.key) <= set(spec.key)]


def patch_schema(columns: Sequence[str]) -> str:
    """Return the DDL for the metadata columns added by ``apply_patches``."""
    return ", ".join(
        (*(f"{column}_set_by bigint" for column in columns), "n_updates bigint")
    )


def build_patches(
    updates: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Build one patch per parsed update request, covering the given columns."""
    set_by_exprs = (
        f"IF({sets_column(column)}, row_id, NULL) AS {column}_set_by"
        for column in columns
    )
    return updates.selectExpr(*key, *columns, *set_by_exprs, "1L AS n_updates")


def apply_patches(
    target: DataFrame, patches: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Merge patches into ``target`` by key, ignoring patches with no matching row.

    The output rows include the merged patch's metadata columns, so they can be reused as patches.
    """
    set_by_columns = [f"{column}_set_by" for column in columns]
    merged_patches = patches.groupBy(*key).agg(
        *(
            F.expr(f"max_by({column}, {column}_set_by) AS new_{column}")
            for column in columns
        ),
        *(F.expr(f"max({name}) AS {name}") for name in set_by_columns),
        F.expr("sum(n_updates) AS n_updates"),
    )
    value_exprs = (
        (
            f"IF({name}_set_by IS NULL, {name}, new_{name}) AS {name}"
            if name in columns
            else name
        )
        for name in target.columns
    )
    return sparse_lookup(target, [(merged_patches, key)]).selectExpr(
        *value_exprs, *set_by_columns, "coalesce(n_updates, 0) AS n_updates"
    )
