"""Deduplication, key conflict detection and first-row-per-key selection.

Several operators here filter a window on ``row_number() = 1``. Spark plans that as a window group
limit, which is also applied before the shuffle, so each task shuffles only one row for a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableguard.functions.predicates import all_not_null
from tableguard.operators.skew import apply_with_skew_split
from tableguard.operators.unions import union_all
from tableguard.scratch import materialize


def drop_copies(rows: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by ``row_id``, first projecting to the given columns or expressions, if any."""
    return _first_row_per_window(
        rows.selectExpr("row_id", *columns) if columns else rows,
        "PARTITION BY row_id ORDER BY row_id",
    )


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: str = "row_id"
) -> DataFrame:
    """Return the entire first row by ``order`` for each non-null key, including any null values."""
    return _first_row_per_window(
        rows.filter(all_not_null(key)), f"{_partition_by_key(key)} ORDER BY {order}"
    )


def _first_row_per_window(rows: DataFrame, window: str) -> DataFrame:
    return (
        rows.selectExpr("*", f"row_number() OVER ({window}) AS nth")
        .filter("nth = 1")
        .drop("nth")
    )


def _partition_by_key(key: Sequence[str]) -> str:
    """Build a PARTITION BY clause, prefixing wide keys with a hash so the sort compares one number, not many strings."""
    columns = ", ".join(key)
    return (
        f"PARTITION BY xxhash64({columns}), {columns}"
        if len(key) > 2
        else f"PARTITION BY {columns}"
    )


def flag_first(
    rows: DataFrame, key: Sequence[str], among: str, is_hot: str | None
) -> DataFrame:
    """Deduplicate and add ``is_first``, true for each key's lowest ``row_id`` that satisfies ``among``.

    Exact duplicates share a key, so for non-skewed keys one shuffle and sort does both. That would
    send a hot key to a single task, so rows matching ``is_hot`` (from ``hot_key_test``) are
    partitioned by ``row_id`` instead and compared with their key's minimum. The minimums are
    safe to broadcast because ``MAX_HOT_KEYS`` bounds their number.
    """
    is_eligible = f"(({among}) AND {all_not_null(key)}) IS TRUE"

    def flag_with_window(subset: DataFrame) -> DataFrame:
        return (
            subset.selectExpr(
                "*",
                f"lag(row_id) OVER ({_partition_by_key(key)} ORDER BY {is_eligible} DESC, row_id) AS previous",
            )
            .filter("previous IS DISTINCT FROM row_id")
            .selectExpr(
                "* EXCEPT (previous)", f"previous IS NULL AND {is_eligible} AS is_first"
            )
        )

    def flag_with_broadcast(subset: DataFrame) -> DataFrame:
        first_row_ids = (
            subset.filter(is_eligible)
            .groupBy(*key)
            .agg(F.expr("min(row_id) AS row_id"))
        )
        flags = F.broadcast(first_row_ids.selectExpr("row_id", "true AS is_first"))
        return (
            drop_copies(subset)
            .join(flags, "row_id", "left")
            .fillna(False, ["is_first"])
        )

    return apply_with_skew_split(rows, is_hot, flag_with_window, flag_with_broadcast)


def find_conflicting_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the non-null keys shared by more than one ``row_id``, each with its ``first_row_id``."""
    return (
        rows.filter(all_not_null(key))
        .groupBy(*key)
        .agg(
            F.expr("min(row_id) AS first_row_id"), F.expr("max(row_id) AS last_row_id")
        )
        .filter("first_row_id < last_row_id")
        .drop("last_row_id")
    )


def find_conflict_candidates(
    keyed_tables: Sequence[tuple[DataFrame, Sequence[str]]],
) -> list[DataFrame]:
    """For each table and key, return a small superset of the rows that share a key with another ``row_id``.

    Conflicts are rare, so rows are prefiltered on 64-bit key hashes, in one shuffle of narrow rows
    for all tables. A hash collision only adds a false positive for the exact check that follows.
    """
    hashed_tables = [
        rows.filter(all_not_null(key)).selectExpr(
            "*", f"xxhash64({index}, {', '.join(key)}) AS digest"
        )
        for index, (rows, key) in enumerate(keyed_tables)
    ]
    duplicate_hashes = find_conflicting_keys(
        union_all(rows.selectExpr("row_id", "digest") for rows in hashed_tables),
        ["digest"],
    )
    duplicate_hashes = materialize(duplicate_hashes.select("digest"))
    return [
        rows.join(duplicate_hashes, "digest", "left_semi").drop("digest")
        for rows in hashed_tables
    ]


def find_conflict_candidates_any_key(
    rows: DataFrame, keys: Sequence[Sequence[str]]
) -> DataFrame:
    """Return the rows of one table that may conflict on any of the keys, deduplicated and materialized."""
    return materialize(
        drop_copies(union_all(find_conflict_candidates([(rows, key) for key in keys])))
    )
