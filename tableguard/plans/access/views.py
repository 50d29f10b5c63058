"""Views that expose a subset of a table to a role. They do not deduplicate on the projected columns."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tableguard.model.spec import TableSpec
from tableguard.model.tables import (
    INCIDENT,
    MODEL,
    OPERATION_COMPLETED,
    OPERATION_KEY,
    TEAM_LEADER,
)
from tableguard.operators.checks import filter_with_parent
from tableguard.operators.joins import distinct_keys
from tableguard.operators.sieve import drop_rare_copies
from tableguard.sources.files import read_table

TableReader = Callable[[TableSpec], DataFrame]


@dataclass(frozen=True)
class View:
    """A projection of a table, optionally filtered to rows whose parent exists in ``known_in``."""

    name: str
    source: TableSpec
    columns: tuple[str, ...]
    known_in: TableSpec | None = None

    def rows(self, read: TableReader, *, without_copies: bool = False) -> DataFrame:
        """Build the view from the tables returned by ``read``."""
        df = source_df = read(self.source)
        if self.known_in:
            df = filter_with_parent(df, read(self.known_in), self.known_in.key)
        if without_copies:
            return drop_rare_copies(
                df.selectExpr("row_id", *self.columns), keys_from=source_df
            ).drop("row_id")
        return df.selectExpr(*self.columns)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Build the view from the tables in ``data_dir``."""
        return self.rows(lambda spec: read_table(spark, data_dir, spec))


LEADER_STATS = View(
    "leader_stats",
    TEAM_LEADER,
    ("leader_letter", "n_successful", "n_operations", "success_share"),
)
LEADER_NAMES = View("leader_names", TEAM_LEADER, ("leader_letter",))
OPERATION_HISTORY = View(
    "operation_history",
    OPERATION_COMPLETED,
    (*OPERATION_KEY, "end_date", "success", "leader_letter"),
)
HISTORIC_INCIDENTS = View(
    "historic_incidents",
    OPERATION_COMPLETED,
    ("incident_name", "incident_name AS operation_incident_name"),
    known_in=INCIDENT,
)

VIEWS = (LEADER_STATS, LEADER_NAMES, OPERATION_HISTORY, HISTORIC_INCIDENTS)

# All datasets that can be granted to a role: the views, and each table's declared columns.
DATASETS = {
    view.name: view
    for view in (*VIEWS, *(View(spec.name, spec, spec.declared) for spec in MODEL))
}


def leader_stats_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leader's letter and stored statistics for the leader role, omitting number, salary and name."""
    return LEADER_STATS.read(spark, data_dir)


def leader_names_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only each leader's letter, for the agent role."""
    return LEADER_NAMES.read(spark, data_dir)


def operation_history_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed operations for the agent role, omitting agents, items and leader numbers."""
    return OPERATION_HISTORY.read(spark, data_dir)


def historic_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registered incident for each completed operation row."""
    return HISTORIC_INCIDENTS.read(spark, data_dir)


def historic_incidents_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct registered incidents that have a completed operation."""
    registered_incidents = distinct_keys(
        read_table(spark, data_dir, INCIDENT), INCIDENT.key
    )
    operation_incidents = distinct_keys(
        read_table(spark, data_dir, OPERATION_COMPLETED), INCIDENT.key
    )
    return registered_incidents.join(operation_incidents, "incident_name")
