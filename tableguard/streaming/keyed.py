"""Micro-batch upserts into keyed tables, with a cost that scales with batch size rather than table size."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableguard.functions.predicates import any_of
from tableguard.model.spec import TableSpec
from tableguard.operators.joins import with_match
from tableguard.operators.unions import union_all
from tableguard.operators.validation import refuse_duplicates
from tableguard.operators.verdicts import REJECTED, with_verdict
from tableguard.sources.commits import Mode
from tableguard.sources.workspace import Workspace

# Above this many months, neighbouring date ranges are merged to keep the predicate short.
_MAX_DATE_RANGES = 48


def get_referenced_parent_keys(
    space: Workspace, parents: Iterable[TableSpec], batch: DataFrame
) -> dict[str, DataFrame]:
    """Return each parent's current keys that the batch references. A small batch avoids shuffling the parents."""
    return {
        parent.name: with_match(
            space.current(parent).select(*parent.key), batch, parent.key
        ).distinct()
        for parent in parents
    }


def upsert_first_per_key(
    space: Workspace,
    spec: TableSpec,
    prevalidated_df: DataFrame,
    batch: DataFrame,
    label: str,
) -> None:
    """Upsert a batch's prevalidated rows, keeping the lowest ``row_id`` seen so far for each key.

    A stored row that is replaced by a late-arriving row is quarantined. If the key includes a date
    column, files are sorted by it and only the months present in ``batch`` are read.
    """
    table = space.table(spec)
    if table.has(label):
        return
    date_column = next(
        (
            field.name
            for field in spec.fields
            if field.type == "date" and field.name in spec.key
        ),
        None,
    )
    candidates_df = prevalidated_df.selectExpr("*", "true AS is_new")
    if table.exists():
        existing_df = table.read(
            keys_of=batch,
            where=build_month_filter(batch, date_column) if date_column else "true",
        )
        candidates_df = union_all(
            [
                candidates_df,
                existing_df.selectExpr("*", "'' AS reasons", "false AS is_new"),
            ]
        )
    validated_df = with_verdict(refuse_duplicates(candidates_df, spec, offered=batch))
    table.write(
        validated_df.filter(f"is_new OR {REJECTED}").drop("is_new"),
        Mode.UPSERT,
        label,
        sorted_by=date_column,
    )
    table.compact_if_due(sorted_by=date_column)


def build_month_filter(df: DataFrame, date_column: str) -> str:
    """Build a SQL predicate covering each month's range of dates in ``df``, for Parquet predicate pushdown."""
    date_ranges = sorted(
        df.dropna(subset=date_column)
        .groupBy(F.trunc(date_column, "month"))
        .agg(F.min(date_column), F.max(date_column))
        .collect()
    )
    group_size = -(-len(date_ranges) // _MAX_DATE_RANGES) or 1
    groups = (
        date_ranges[start : start + group_size]
        for start in range(0, len(date_ranges), group_size)
    )
    return any_of(
        f"{date_column} >= DATE '{group[0][1]}' AND {date_column} <= DATE '{group[-1][2]}'"
        for group in groups
    )
