"""Running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableguard.llm.corpus import get_shuffle_partitions

_MIN_SLICES = 4096


def uniform_hash(*exprs: object) -> str:
    """Return SQL that deterministically hashes the given expressions to a uniform value in [0, 1)."""
    return (
        f"(shiftrightunsigned(xxhash64({', '.join(map(str, exprs))}), 11) / {2**53}D)"
    )


def with_running_total(
    df: DataFrame,
    output_col: str,
    value_expr: str,
    order_expr: str,
    ties: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value_expr`` per ``by`` group, ordered by ``order_expr`` and ``ties``.

    ``order_expr`` must be uniformly distributed over [0, 1]. That range is split into buckets, each summed
    independently and offset by the total of the preceding buckets, so no task processes a whole group.
    The ``by`` columns must be non-null. ``df`` is scanned twice, so it should be materialized.
    """
    n_buckets = max(_MIN_SLICES, 4 * get_shuffle_partitions(df))
    bucketed_df = df.selectExpr("*", f"floor({order_expr} * {n_buckets}) AS slice")
    offset_window = (
        Window.partitionBy(*by)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        bucketed_df.groupBy(*by, "slice")
        .agg(F.expr(f"sum({value_expr}) AS slice_total"))
        .select(
            *by,
            "slice",
            F.coalesce(F.sum("slice_total").over(offset_window), F.lit(0)).alias(
                "slice_offset"
            ),
        )
    )
    bucket_window = (
        Window.partitionBy(*by, "slice")
        .orderBy(F.expr(order_expr), *ties)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.col("slice_offset") + F.sum(F.expr(value_expr)).over(
        bucket_window
    )
    return bucketed_df.join(offsets_df, [*by, "slice"]).select(
        *df.columns, running_total.alias(output_col)
    )
