"""Range-clustered copies of the tables that are queried by end date and by incident number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.model.spec import TableSpec
from tableguard.model.tables import INCIDENT, OBSERVATION, OPERATION_COMPLETED
from tableguard.operators.joins import distinct_keys
from tableguard.operators.keys import first_per_key
from tableguard.sources.clustering import cluster_by_range, verify_clustered
from tableguard.sources.workspace import Workspace


def clustered_write(
    workspace: Workspace, spec: TableSpec, column: str, files: int | None = None
) -> DataFrame:
    """Write a copy of a table clustered by ``column``, verify the per-file value ranges, and return the copy."""
    clustered = workspace.save(
        f"{spec.name}_by_{column}",
        cluster_by_range(workspace.submitted(spec), column, files),
    )
    verify_clustered(clustered, column)
    return clustered


def clustered_write_operations(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    files: int | None = None,
) -> DataFrame:
    """Cluster completed operations by end date and return a monthly summary of the written copy."""
    clustered = clustered_write(
        Workspace(spark, data_dir, out), OPERATION_COMPLETED, "end_date", files
    )
    return (
        clustered.groupBy(F.trunc("end_date", "month").alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            F.min("end_date").alias("first_end"),
            F.max("end_date").alias("last_end"),
        )
        .selectExpr(
            "coalesce(date_format(month, 'yyyy-MM'), 'none') AS end_month",
            "n_rows",
            "first_end",
            "last_end",
        )
    )


def clustered_incident_lookup(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    files: int | None = None,
) -> DataFrame:
    """Cluster incidents by number and look up every observed incident number in that copy."""
    workspace = Workspace(spark, data_dir, out)
    return find_incidents(
        clustered_write(workspace, INCIDENT, "incident_no", files),
        workspace.submitted(OBSERVATION),
    )


def find_incidents(incidents: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Resolve each ``incident_no`` in ``lookup_keys`` to the first matching incident.

    The minimum and maximum keys are pushed down to the scan as a range filter, so a narrow batch
    reads only the files it needs from a copy clustered by incident number.
    """
    min_key, max_key = lookup_keys.agg(
        F.min("incident_no"), F.max("incident_no")
    ).first()
    first_incidents = first_per_key(
        incidents.filter(F.col("incident_no").between(min_key, max_key)),
        ["incident_no"],
    )
    return (
        distinct_keys(lookup_keys, ["incident_no"])
        .join(first_incidents, "incident_no", "left")
        .selectExpr(
            "incident_no", "row_id IS NOT NULL AS found", "incident_name", "place"
        )
    )
