"""Skew-tolerant lookup joins.

Adaptive query execution (AQE) splits a skewed join partition only if both inputs come directly
from a shuffle. The right side here has usually just been aggregated by the join key, so Spark would
reuse that partitioning and process a hot key in a single task. Adding a hash to the join key forces
a new shuffle on that side, and lets the sort compare one number instead of several strings.

No broadcast hints are used. Spark broadcasts a side automatically when it is under the threshold.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tableguard.functions.predicates import all_not_null


def lookup(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` with one or a few rows per key."""
    left_types = dict(rows.dtypes)
    right_types = dict(table.dtypes)
    if mismatched_cols := [
        column for column in key if left_types[column] != right_types[column]
    ]:
        raise TypeError(
            f"key columns {mismatched_cols} must have the same type on both sides"
        )
    hash_expr = f"xxhash64({', '.join(key)}) AS key_digest"
    joined = rows.selectExpr("*", hash_expr).join(
        table.selectExpr("*", hash_expr), ["key_digest", *key], how
    )
    return joined.drop("key_digest")


def distinct_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the distinct key values, excluding any that contain a null."""
    return rows.filter(all_not_null(key)).selectExpr(*key).distinct()


def with_match(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other`` (left semi join)."""
    return lookup(rows, distinct_keys(other, key), key, "left_semi").selectExpr(
        *rows.columns
    )


def without_match(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``other`` (left anti join). Keys containing a null never match."""
    return lookup(rows, distinct_keys(other, key), key, "left_anti").selectExpr(
        *rows.columns
    )


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the session's auto-broadcast join threshold."""
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )
