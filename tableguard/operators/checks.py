"""Find rows that violate each type of constraint. Duplicate deliveries are reported once, except for orphans."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableguard.functions.predicates import all_not_null, any_of, literal
from tableguard.model.rules import Check
from tableguard.model.spec import Key, TableSpec
from tableguard.operators.joins import distinct_keys, is_broadcastable, lookup
from tableguard.operators.keys import drop_copies, find_conflict_candidates
from tableguard.operators.sieve import sparse_join, sparse_lookup, measured
from tableguard.operators.skew import apply_with_skew_split, hot_key_test
from tableguard.operators.unions import union_all, union_table_results


class ColumnCheck(NamedTuple):
    """A column's failure predicate and the details to report, as SQL expressions."""

    column: str
    fails: str
    details: Mapping[str, str] = {}


def find_failing_rows(
    df: DataFrame, checks: Iterable[Check], *columns: str
) -> DataFrame:
    """Return ``row_id`` and the given columns or expressions for rows that fail any check."""
    return drop_copies(df.filter(any_of(check.fails for check in checks)), *columns)


def find_failing_values(df: DataFrame, checks: Sequence[ColumnCheck]) -> DataFrame:
    """Return one row per ``row_id`` and failed check, with ``column_name`` and details, in a single scan."""

    def build_result_struct(check: ColumnCheck) -> str:
        fields = {
            "is_bad": check.fails,
            "column_name": literal(check.column),
            **check.details,
        }
        return (
            f"struct({', '.join(f'{expr} AS {name}' for name, expr in fields.items())})"
        )

    return (
        df.filter(any_of(check.fails for check in checks))
        .selectExpr(
            "row_id", f"inline(array({', '.join(map(build_result_struct, checks))}))"
        )
        .filter("is_bad")
        .drop("is_bad")
        .distinct()
    )


def find_duplicate_key_rows(
    df: DataFrame, key: Sequence[str], *columns: str, **aggregates: str
) -> DataFrame:
    """Return all rows with a duplicate key, including the first occurrence. Keys containing nulls are ignored.

    Each row includes the given ``columns``, the key's ``n_holders`` and ``first_row_id``, and any
    additional SQL ``aggregates``. Counts are aggregated and joined back, because a window function
    would send all rows of a hot key to one task.
    """
    keyed_df = (
        df.filter(all_not_null(key)).selectExpr("row_id", *key, *columns).distinct()
    )
    aggregates = {"n_holders": "count(*)", "first_row_id": "min(row_id)", **aggregates}
    key_stats_df = keyed_df.groupBy(*key).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items())
    )
    return lookup(keyed_df, key_stats_df.filter("n_holders > 1"), key, "inner")


def find_duplicate_key_rows_by_table(
    tables: Mapping[str, DataFrame], keys: Sequence[tuple[str, Key]]
) -> DataFrame:
    """Run ``find_duplicate_key_rows`` for multiple (table name, key) pairs, sharing one set of shuffles."""
    candidate_dfs = find_conflict_candidates(
        [(tables[name], key) for name, key in keys]
    )
    combined_df = union_all(
        df.selectExpr(
            "row_id",
            f"{literal(name)} AS table_name",
            f"array('{index}', {', '.join(f'CAST({column} AS STRING)' for column in key)}) AS key",
        )
        for index, (df, (name, key)) in enumerate(zip(candidate_dfs, keys))
    )
    return find_duplicate_key_rows(combined_df, ["table_name", "key"]).drop("key")


def find_orphans_by_table(
    tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]
) -> DataFrame:
    """Return ``table_name``, ``row_id`` and ``parent_table`` for each foreign key violation, keeping duplicates."""

    def find_orphans_for_parent(parent: TableSpec) -> DataFrame:
        children = [spec for spec in specs if parent in spec.parents]
        child_df = union_table_results(
            children, lambda spec: tables[spec.name].selectExpr("row_id", *parent.key)
        )
        orphans_df = find_orphans(child_df, tables[parent.name], parent.key)
        return orphans_df.selectExpr(
            "table_name", "row_id", f"{literal(parent.name)} AS parent_table"
        )

    return union_all(
        map(
            find_orphans_for_parent,
            dict.fromkeys(parent for spec in specs for parent in spec.parents),
        )
    )


def find_orphans(df: DataFrame, parent_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose foreign key matches no parent row. Keys containing nulls are ignored.

    Only distinct foreign keys are joined to a large parent, so a hot key's rows do not end up in one task.
    """
    child_df = df.filter(all_not_null(key))
    parent_keys_df = distinct_keys(parent_df, key)
    if is_broadcastable(parent_keys_df):
        return lookup(child_df, F.broadcast(parent_keys_df), key, "left_anti").select(
            *df.columns
        )
    return sparse_join(
        child_df,
        measured(_find_unmatched_keys(df, parent_keys_df, key)),
        key,
        "left_semi",
    ).select(*df.columns)


def filter_with_parent(
    df: DataFrame, parent_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows whose foreign key matches a parent row. Only candidate orphans with non-hot keys are shuffled."""
    child_df = df.filter(all_not_null(key))
    parent_keys_df = distinct_keys(parent_df, key)
    if is_broadcastable(parent_keys_df):
        return lookup(child_df, F.broadcast(parent_keys_df), key, "left_semi").select(
            *df.columns
        )
    orphan_keys_df = _find_unmatched_keys(df, parent_keys_df, key).selectExpr(
        "*", "true AS is_orphan"
    )
    is_hot = hot_key_test(child_df, key)
    return apply_with_skew_split(
        child_df,
        is_hot,
        ordinary=lambda cold_df: sparse_lookup(cold_df, [(orphan_keys_df, key)])
        .filter("is_orphan IS NULL")
        .drop("is_orphan"),
        hot=lambda hot_df: lookup(
            hot_df, F.broadcast(parent_keys_df.filter(is_hot)), key, "left_semi"
        ),
    ).select(*df.columns)


def _find_unmatched_keys(
    df: DataFrame, parent_keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    return distinct_keys(df, key).join(parent_keys_df, list(key), "left_anti")
