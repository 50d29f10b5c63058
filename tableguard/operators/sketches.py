"""Mergeable, fixed-size sketches that approximate counts without a full shuffle."""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableguard.functions.predicates import all_not_null, literal

# A scan may have a million tasks, so pre-merge their sketches in groups before the final single-task merge.
_MERGE_GROUP = "pmod(spark_partition_id(), 512) AS merge_group"


def hash_columns_sql(columns: Sequence[str]) -> str:
    """Return SQL for a combined 64-bit hash of the columns, which is null if any column is null."""
    return f"IF({all_not_null(columns)}, xxhash64({', '.join(columns)}), NULL)"


def approx_distinct(columns: Sequence[str], precision: int = 12) -> Column:
    """Return a HyperLogLog aggregate that estimates the distinct count of the columns, ignoring rows with nulls.

    The standard error is 1.04 / sqrt(2 ** precision), 1.6% by default. Unlike with
    ``approx_count_distinct``, small counts are nearly exact.
    """
    return F.expr(
        f"hll_sketch_estimate(hll_sketch_agg({hash_columns_sql(columns)}, {precision}))"
    )


def count_rows_and_hashes(
    rows: DataFrame, group_col: str, precision: int = 14
) -> DataFrame:
    """Count rows and hashes for each of a few very large groups.

    Returns ``n_rows`` (non-null ``row_id``), ``n_digests`` (non-null ``digest``) and
    ``approx_distinct`` (estimated distinct digests).
    """
    return (
        rows.selectExpr("*", _MERGE_GROUP)
        .groupBy(group_col, "merge_group")
        .agg(
            F.count("row_id").alias("n_rows"),
            F.count("digest").alias("n_digests"),
            F.hll_sketch_agg("digest", precision).alias("sketch"),
        )
        .groupBy(group_col)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_digests").alias("n_digests"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def find_heavy_hitters(
    rows: DataFrame, value_exprs: Mapping[str, str], min_fraction: float
) -> DataFrame:
    """Find values that occur in at least ``min_fraction`` of the rows, for several string expressions in one scan.

    Returns ``kind`` (a name from ``value_exprs``), ``value`` and ``approx_rows``. A frequent-items sketch
    with m counters has an error of at most 3.5 / m of the rows, here under a quarter of ``min_fraction``.
    So no heavy hitter is missed, and no value below half of ``min_fraction`` is reported.
    """
    top_k = ceil(2 / min_fraction)
    n_counters = ceil(15 / min_fraction)
    sketches = ", ".join(
        f"{literal(kind)}, approx_top_k_accumulate({value_expr}, {n_counters}) FILTER (WHERE {value_expr} IS NOT NULL)"
        for kind, value_expr in value_exprs.items()
    )
    return (
        rows.selectExpr("*", _MERGE_GROUP)
        .groupBy("merge_group")
        .agg(F.expr("count(*) AS n_rows"), F.expr(f"map({sketches}) AS sketches"))
        .selectExpr("n_rows", "explode(sketches) AS (kind, sketch)")
        .groupBy("kind")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch"),
        )
        .selectExpr(
            "n_rows",
            "kind",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (value, approx_rows)",
        )
        .filter(f"approx_rows >= {0.75 * min_fraction} * n_rows")
        .drop("n_rows")
    )
