"""Handle data skew by detecting hot keys and processing them separately."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableguard.functions.predicates import one_of

Transform = Callable[[DataFrame], DataFrame]

# Approximate row count at which a key is considered hot.
HOT_KEY_THRESHOLD = 10_000
# Any hot key beyond this limit accounts for less than 0.01% of the table.
MAX_HOT_KEYS = 10_000
# Target number of rows per task when repartitioning.
ROWS_PER_TASK = 250_000
_SAMPLES_PER_HOT_KEY = 20


def hot_key_test(
    rows: DataFrame, key: Sequence[str], hot_rows: int = HOT_KEY_THRESHOLD
) -> str | None:
    """Return a SQL predicate matching rows with hot keys, or None if there are no hot keys.

    Hot keys are estimated from a sample. The predicate only selects the execution strategy for a key,
    so an unrepresentative sample can hurt performance but never changes the result.
    """
    hash_expr = f"xxhash64({', '.join(key)})"
    sampled_hashes = rows.selectExpr(f"{hash_expr} AS digest").sample(
        min(1.0, _SAMPLES_PER_HOT_KEY / hot_rows), seed=0
    )
    frequent_hashes = (
        sampled_hashes.groupBy("digest")
        .count()
        .filter(f"count >= {min(_SAMPLES_PER_HOT_KEY, hot_rows)}")
    )
    top_hashes = frequent_hashes.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    return one_of(hash_expr, (row.digest for row in top_hashes)) if top_hashes else None


def apply_with_skew_split(
    rows: DataFrame, is_hot: str | None, ordinary: Transform, hot: Transform
) -> DataFrame:
    """Apply ``hot`` to hot keys and the cheaper ``ordinary`` (each key in one task) to the rest, then union."""
    if is_hot is None:
        return ordinary(rows)
    return ordinary(rows.filter(f"NOT {is_hot}")).unionByName(hot(rows.filter(is_hot)))


def make_key_partitioner(rows: DataFrame, key: Sequence[str]) -> Transform:
    """Return a transform that repartitions by a non-skewed key.

    The partition count scales with ``rows`` to keep partition size bounded. A subsequent grouping
    that includes the key needs no additional shuffle.
    """
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism, rows.count() // ROWS_PER_TASK
    )
    return lambda df: df.repartition(num_partitions, *key)


def aggregate_with_distinct_counts(
    rows: DataFrame,
    key: Sequence[str],
    distinct_exprs: Mapping[str, str],
    *aggregations: Column,
    hot_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Group by ``key`` and compute ``aggregations`` plus an exact distinct count for each of ``distinct_exprs``.

    With multiple ``count(DISTINCT)`` aggregates, Spark expands each row once per count and shuffles twice.
    That only pays off for hot keys. Other keys have few values, so they use ``collect_set`` in a single shuffle.
    """

    def make_aggregator(count_template: str) -> Transform:
        counts = [
            F.expr(count_template.format(expr)).cast("bigint").alias(name)
            for name, expr in distinct_exprs.items()
        ]
        return lambda df: df.groupBy(*key).agg(*aggregations, *counts)

    is_hot = hot_key_test(rows, key, hot_rows)
    return apply_with_skew_split(
        rows,
        is_hot,
        make_aggregator("size(collect_set({}))"),
        make_aggregator("count(DISTINCT {})"),
    )
