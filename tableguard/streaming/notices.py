"""Streaming jobs that emit an audit entry or notification exactly once per incident."""

from pyspark.sql import DataFrame, SparkSession

from tableguard.model.tables import INCIDENT, OPERATION_COMPLETED
from tableguard.operators.audit import log_rows
from tableguard.operators.unions import union_table_results
from tableguard.operators.validation import prevalidate_rows
from tableguard.operators.verdicts import NO_VIOLATIONS
from tableguard.sources.commits import Mode
from tableguard.sources.files import stream_table
from tableguard.sources.workspace import Workspace
from tableguard.streaming.runner import (
    BATCH_BYTES,
    make_table_handler,
    deduplicate_stream,
    run_stream,
)


def stream_audit(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Write one audit entry per incident name, from the first incoming row that passes row-level validation."""
    valid_df = prevalidate_rows(
        stream_table(spark, data_dir, INCIDENT, batch_bytes), INCIDENT, parents={}
    ).filter(NO_VIOLATIONS)
    audit_df = deduplicate_stream(log_rows(valid_df, INCIDENT), INCIDENT.key)
    return _write_notification_stream(
        Workspace(spark, data_dir, out), "incident_arrival_log", audit_df, every
    )


def stream_historic_incidents(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Emit a notification once both an incident and a completed operation referencing it have arrived.

    Incident names are deduplicated per table, so a name's count reaches two in exactly one batch.
    This keeps less state than a stream-stream join and needs no watermark.
    """
    incident_names_df = union_table_results(
        (INCIDENT, OPERATION_COMPLETED),
        lambda spec: stream_table(spark, data_dir, spec, batch_bytes)
        .select("incident_name")
        .dropna(),
    )
    matched_df = (
        deduplicate_stream(incident_names_df, incident_names_df.columns)
        .groupBy("incident_name")
        .count()
        .filter("count = 2")
    )
    return _write_notification_stream(
        Workspace(spark, data_dir, out),
        "announced_incidents",
        matched_df.drop("count"),
        every,
    )


def _write_notification_stream(
    space: Workspace, name: str, notifications_df: DataFrame, every: str | None
) -> DataFrame:
    table = space.derived(name, notifications_df)
    run_stream(
        space, name, notifications_df, make_table_handler(table, Mode.APPEND), every
    )
    return table.read()
