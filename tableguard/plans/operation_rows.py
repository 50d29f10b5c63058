"""Shared definitions and readers for jobs that process operations.

An operation is identified by an operation key with no null columns. It has one row per item and agent,
and may appear in both the ongoing and the completed table.
"""

from pyspark.sql import DataFrame, SparkSession

from tableguard.functions.predicates import all_not_null
from tableguard.model.tables import (
    OPERATION_COMPLETED,
    OPERATION_KEY,
    OPERATION_ONGOING,
)
from tableguard.operators.keys import first_per_key
from tableguard.operators.unions import union_all
from tableguard.sources.files import read_table

HAS_OPERATION_KEY = all_not_null(OPERATION_KEY)
IS_COMPLETED = "status = 'completed'"

# Aggregate expression: false if any row in the group failed or if every outcome is null.
SUCCEEDED = "((min(success) = 1) IS TRUE)"


def read_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the completed and ongoing tables, adding a ``status`` column that identifies the source."""
    completed_df = read_table(spark, data_dir, OPERATION_COMPLETED).selectExpr(
        "'completed' AS status", "*"
    )
    ongoing_df = read_table(spark, data_dir, OPERATION_ONGOING).selectExpr(
        "'ongoing' AS status", "*"
    )
    return union_all([completed_df, ongoing_df])


def read_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of both tables that have a complete operation key, with their ``status``."""
    return read_all_rows(spark, data_dir).filter(HAS_OPERATION_KEY)


def read_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of the completed table that have a complete operation key."""
    return read_table(spark, data_dir, OPERATION_COMPLETED).filter(HAS_OPERATION_KEY)


def keep_latest_status(operations: DataFrame) -> DataFrame:
    """Deduplicate by operation key, preferring the completed row. Expects one row per operation and ``status``."""
    return first_per_key(operations, OPERATION_KEY, order=f"{IS_COMPLETED} DESC")
