"""Union DataFrames by column name."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tableguard.functions.predicates import literal
from tableguard.model.spec import TableSpec


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_table_results(
    specs: Iterable[TableSpec], get_result: Callable[[TableSpec], DataFrame]
) -> DataFrame:
    """Union the per-table results, adding a leading ``table_name`` column."""
    return union_all(
        get_result(spec).selectExpr(f"{literal(spec.name)} AS table_name", "*")
        for spec in specs
    )


def table_placeholders(spark: SparkSession, specs: Iterable[TableSpec]) -> DataFrame:
    """Return one ``table_name``-only row per table. Union these in to keep empty tables in a summary."""
    return spark.sql(
        f"SELECT explode(array({', '.join(literal(spec.name) for spec in specs)})) AS table_name"
    )
