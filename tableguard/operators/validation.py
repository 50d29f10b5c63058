"""Repair and validate rows in bulk, enforcing constraints as a database would on insert.

Invalid rows are not dropped and do not raise: each row is returned with a verdict. Validations run in
a fixed order (``limit``, ``missing``, ``check``, ``orphan``, ``stored``, ``duplicate``), and only rows
that pass the first four take part in the uniqueness checks.
"""

from collections.abc import Collection, Iterable, Mapping
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableguard.functions.predicates import all_not_null, any_of, concat_matching_names
from tableguard.model.spec import TableSpec
from tableguard.operators.claims import find_rejected_claims
from tableguard.operators.joins import is_broadcastable, lookup
from tableguard.operators.keys import drop_copies, flag_first
from tableguard.operators.sieve import (
    apply_to_duplicates,
    sparse_lookup,
    measured,
    with_sparse_match,
)
from tableguard.operators.skew import hot_key_test
from tableguard.operators.verdicts import (
    NO_VIOLATIONS,
    add_rejection_reasons,
    with_verdict,
)
from tableguard.scratch import materialize

# Sequence number for pre-existing rows, which sort before all submitted rows.
MIN_SEQUENCE_SQL = f"{-(2**63)}L"


def judge(
    rows: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame],
    *,
    stored: DataFrame | None = None,
    enforced: Collection[str] = (),
) -> DataFrame:
    """Validate rows as if they were inserted one at a time in ``row_id`` order. Exact duplicates count once.

    Args:
        rows: The rows to insert. Existing ``reasons`` are preserved.
        spec: The target table's schema and constraints.
        parents: Parent tables by name, each with one row per key. If a parent has a ``since`` column,
            its rows are only visible to child rows with a higher ``row_id``.
        stored: The table's existing rows, whose keys cannot be reused.
        enforced: The names of the checks that reject a row. The others only warn.

    Returns:
        The repaired rows with ``verdict``, ``reasons``, ``failed_checks`` and ``repaired``.
    """
    prevalidated = prevalidate_rows(rows, spec, parents, enforced)
    if stored is not None:
        prevalidated = refuse_stored_keys(prevalidated, spec, stored, offered=rows)
    reject_duplicates = partial(refuse_duplicates, spec=spec, offered=rows)
    if spec.unique or not spec.key:
        return with_verdict(reject_duplicates(prevalidated))
    return with_verdict(
        apply_to_duplicates(
            prevalidated,
            spec.key,
            reject_duplicates,
            keys_from=apply_repairs(rows, spec),
        )
    )


def apply_repairs(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply the table's repair rules and add a ``repaired`` flag indicating whether the row changed."""
    repair_exprs = {rule.column: rule.value for rule in spec.repairs}
    is_changed = any_of(
        f"{column} IS DISTINCT FROM {expr}" for column, expr in repair_exprs.items()
    )
    select_exprs = [
        f"{repair_exprs[name]} AS {name}" if name in repair_exprs else name
        for name in rows.columns
    ]
    return rows.selectExpr(*select_exprs, f"{is_changed} AS repaired")


def missing_value_conditions(spec: TableSpec) -> dict[str, str]:
    """Map rejection reasons to SQL conditions that detect nulls in key and required columns."""
    return {f"missing:{column}": f"{column} IS NULL" for column in spec.not_null}


def prevalidate_rows(
    rows: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame],
    enforced: Collection[str] = (),
) -> DataFrame:
    """Repair the rows and validate every constraint except uniqueness."""
    violations = {
        f"limit:{field.name}": field.over_limit for field in spec.limited_fields
    }
    violations |= missing_value_conditions(spec)
    violations |= {
        f"check:{check.name}": check.fails
        for check in spec.checks
        if check.name in enforced
    }
    failed_checks = concat_matching_names(
        {check.name: check.fails for check in spec.checks}
    )

    rows = reject_invalid_and_orphaned_rows(
        apply_repairs(rows, spec), violations, spec.parents, parents
    )
    return rows.selectExpr("*", f"{failed_checks} AS failed_checks")


def reject_invalid_and_orphaned_rows(
    rows: DataFrame,
    violations: Mapping[str, str],
    parent_specs: Iterable[TableSpec],
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Reject rows that match a condition in ``violations`` or have a fully non-null foreign key with no parent.

    Joining a large input to a large parent would shuffle full rows, so only the distinct foreign keys are joined.
    The few missing from the parent at first use are materialized and joined back to the affected rows.
    """
    violations = dict(violations)
    temp_columns = []
    orphan_lookups = []
    flagged = rows
    for spec in parent_specs:
        parent = parents[spec.name]
        found_column = f"{spec.name}_found"
        candidate_column = f"{spec.name}_doubted"
        since_expr, first_use_expr = (
            ("since", "min(row_id)")
            if "since" in parent.columns
            else (MIN_SEQUENCE_SQL, MIN_SEQUENCE_SQL)
        )
        parent_keys = parent.selectExpr(*spec.key, f"{since_expr} AS {found_column}")
        is_parent_missing = f"({found_column} <= row_id) IS NOT TRUE"
        if is_broadcastable(parent_keys) or is_broadcastable(rows):
            flagged = lookup(flagged, parent_keys, spec.key)
            violations[f"orphan:{spec.name}"] = (
                f"{all_not_null(spec.key)} AND {is_parent_missing}"
            )
        else:
            foreign_keys = (
                rows.filter(all_not_null(spec.key))
                .groupBy(*spec.key)
                .agg(F.expr(f"{first_use_expr} AS row_id"))
            )
            orphan_candidates = materialize(
                foreign_keys.join(parent_keys, list(spec.key), "left")
                .filter(is_parent_missing)
                .drop("row_id")
            )
            orphan_lookups.append(
                (
                    orphan_candidates.selectExpr("*", f"true AS {candidate_column}"),
                    spec.key,
                )
            )
            violations[f"orphan:{spec.name}"] = (
                f"{candidate_column} AND {is_parent_missing}"
            )
        temp_columns += [found_column, candidate_column]
    validated = add_rejection_reasons(
        sparse_lookup(flagged, orphan_lookups), violations
    ).drop(*temp_columns)
    # Restore the column order: each join moves its key to the front, and join order depends on parent size.
    return validated.selectExpr(*dict.fromkeys([*rows.columns, *validated.columns]))


def refuse_stored_keys(
    rows: DataFrame, spec: TableSpec, stored: DataFrame, offered: DataFrame
) -> DataFrame:
    """Reject rows with a key that already exists in ``stored``. ``offered`` is a cheap source of the incoming keys."""
    violations, lookups = {}, []
    for index, (name, key) in enumerate(spec.keys.items()):
        # Filter the table to the incoming keys first to avoid shuffling it when the batch is small.
        existing_keys = measured(
            with_sparse_match(stored.selectExpr(*key), offered, key).distinct()
        )
        violations[f"stored:{name}"] = f"taken_{index}"
        lookups.append((existing_keys.selectExpr("*", f"true AS taken_{index}"), key))
    validated = add_rejection_reasons(sparse_lookup(rows, lookups), violations).drop(
        *violations.values()
    )
    # Resolving conflicts on multiple keys takes several passes, so materialize to avoid rescanning the table.
    return materialize(validated) if spec.unique else validated


def refuse_duplicates(
    rows: DataFrame, spec: TableSpec, offered: DataFrame
) -> DataFrame:
    """Drop exact duplicates and reject rows that share a key with an earlier accepted row.

    ``offered`` is a cheap source of the incoming keys, used to detect hot keys.
    """
    if not spec.keys:
        return drop_copies(rows)
    if len(spec.keys) == 1:
        ((name, key),) = spec.keys.items()
        flagged = flag_first(
            rows, key, among=NO_VIOLATIONS, is_hot=hot_key_test(offered, key)
        )
        return add_rejection_reasons(
            flagged, {f"duplicate:{name}": "NOT is_first"}
        ).drop("is_first")

    keys = list(spec.keys.values())
    candidates = rows.filter(NO_VIOLATIONS).selectExpr(
        "row_id", *dict.fromkeys(chain(*keys))
    )
    violations = {
        f"duplicate:{name}": f"lost[{index}]" for index, name in enumerate(spec.keys)
    }
    return add_rejection_reasons(
        drop_copies(rows).join(
            find_rejected_claims(candidates, keys), "row_id", "left"
        ),
        violations,
    ).drop("lost")
