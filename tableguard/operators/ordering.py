"""Global row numbers and running counts without moving all rows to a single partition."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableguard.scratch import materialize, materialize_in_order

# monotonically_increasing_id stores the row's index within its partition in the lower 33 bits.
_INDEX_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1})"


def with_row_number(rows: DataFrame, *order: str, name: str = "sort_no") -> DataFrame:
    """Sort by the expressions, ascending and nulls first, and number the rows from 1 without gaps.

    The sort is range-partitioned, and only one count per partition is collected to offset the local
    row numbers. ``order`` should end in a unique column, which also splits a skewed leading value
    across partitions. The result stays sorted, so written files are in order when listed by name.
    """
    ordered = materialize_in_order(rows.orderBy(*map(F.expr, order)))
    partition_counts = dict(ordered.groupBy(F.spark_partition_id()).count().collect())
    offset = _partition_offset(partition_counts, "spark_partition_id()")
    return ordered.selectExpr(f"{offset} + {_INDEX_IN_PARTITION} + 1 AS {name}", "*")


def with_preceding_counts(
    rows: DataFrame, conditions: Mapping[str, str], *order: str
) -> DataFrame:
    """Add a column per named condition, counting the preceding rows that satisfy it. ``order`` must be unique.

    As in ``with_row_number``, each range partition is counted separately and offset by the preceding totals.
    """
    partitioned = materialize(
        rows.repartitionByRange(*order).withColumn("range_no", F.spark_partition_id())
    )
    counts = {
        name: F.expr(f"count_if({condition})") for name, condition in conditions.items()
    }
    totals = (
        partitioned.groupBy("range_no")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .collect()
    )
    preceding_window = (
        Window.partitionBy("range_no")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = {
        name: F.expr(
            _partition_offset({row.range_no: row[name] for row in totals}, "range_no")
        )
        for name in counts
    }
    return partitioned.select(
        *rows.columns,
        *(
            (offsets[name] + counts[name].over(preceding_window)).alias(name)
            for name in counts
        ),
    )


def _partition_offset(partition_counts: Mapping[int, int], partition_expr: str) -> str:
    offsets = accumulate(
        (
            partition_counts.get(index, 0)
            for index in range(max(partition_counts, default=0))
        ),
        initial=0,
    )
    return (
        f"get(array({', '.join(f'{offset}L' for offset in offsets)}), {partition_expr})"
    )
