"""Audit logging for inserts: who added each row, and when."""

from pyspark.sql import DataFrame

from tableguard.functions.dates import truncate_to_seconds
from tableguard.model.spec import TableSpec


def log_rows(inserted_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Build one audit record per inserted row: actor, timestamp truncated to seconds, and declared columns.

    A missing or null ``actor`` or ``entered_at`` defaults to the session's user or current time.
    """

    def column_or_default(column: str, default: str) -> str:
        return (
            f"coalesce({column}, {default})"
            if column in inserted_df.columns
            else default
        )

    return inserted_df.selectExpr(
        f"{column_or_default('actor', 'current_user()')} AS actor",
        f"{truncate_to_seconds(column_or_default('entered_at', 'localtimestamp()'))} AS logged_at",
        *spec.declared,
    )
