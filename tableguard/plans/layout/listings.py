"""Full-table listings. Sorted listings are written so that file name order matches the sort order."""

from pyspark.sql import DataFrame, SparkSession

from tableguard.functions.text import swedish_sort_key
from tableguard.model.tables import (
    AGENT_KEY,
    FIELD_AGENT,
    OPERATION_COMPLETED,
    table_named,
)
from tableguard.operators.keys import drop_copies
from tableguard.operators.ordering import with_row_number
from tableguard.sources.files import read_table
from tableguard.sources.workspace import Workspace


def table_scan(
    spark: SparkSession, data_dir: str, *, table: str = OPERATION_COMPLETED.name
) -> DataFrame:
    """Return the declared columns of a table, unmodified."""
    spec = table_named(table)
    return read_table(spark, data_dir, spec).selectExpr(*spec.declared)


def agents_by_competence(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """List agents and their specialty by competence, in Swedish alphabetical order."""
    workspace = Workspace(spark, data_dir, out)
    agents = workspace.submitted(FIELD_AGENT).select(
        "row_id", *AGENT_KEY, "specialty", "competence"
    )
    sorted_agents = with_row_number(
        agents, swedish_sort_key("competence"), *AGENT_KEY, "row_id"
    )
    return workspace.save("agents_by_competence", sorted_agents.drop("row_id"))


def operations_by_end_date(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """List all completed operation rows by end date, nulls first, breaking ties by key."""
    workspace = Workspace(spark, data_dir, out)
    operations = drop_copies(
        workspace.submitted(OPERATION_COMPLETED), *OPERATION_COMPLETED.declared
    )
    return workspace.save(
        "operations_by_end_date",
        with_row_number(operations, "end_date", *OPERATION_COMPLETED.key, "row_id"),
    )
