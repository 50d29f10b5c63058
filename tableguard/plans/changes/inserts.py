"""Append batches of text-encoded insert requests to stored tables without rewriting existing data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tableguard.concurrency import run_concurrently
from tableguard.functions.predicates import one_of
from tableguard.model.spec import TableSpec
from tableguard.model.tables import (
    FINAL_REPORT,
    INCIDENT,
    OPERATION_COMPLETED,
    OPERATION_TABLES,
    WRITE_REQUEST,
    table_named,
)
from tableguard.operators.joins import with_match
from tableguard.operators.keys import drop_copies
from tableguard.operators.requests import (
    parse_requests,
    offset_row_ids,
    get_requested_rows,
    filter_requests,
)
from tableguard.operators.unions import union_all, union_table_results
from tableguard.operators.validation import judge
from tableguard.operators.verdicts import ACCEPTED, with_verdict
from tableguard.scratch import staged
from tableguard.sources.commits import Mode
from tableguard.sources.files import read_table
from tableguard.sources.intake import apply_once
from tableguard.sources.workspace import Workspace


def conform_schema(
    spark: SparkSession, data_dir: str, *, table: str = OPERATION_COMPLETED.name
) -> DataFrame:
    """Cast a table's insert requests to its narrowest column types and report values that fail to convert.

    Invalid values become null and are listed in ``bad_columns``; a malformed payload is listed as ``cells``.
    """
    spec = table_named(table)
    return get_requested_rows(
        read_table(spark, data_dir, WRITE_REQUEST), spec, "insert"
    ).selectExpr(
        "row_id",
        *(
            f"CAST({field.name} AS {field.narrow_type}) AS {field.name}"
            for field in spec.fields
        ),
        "replace(reasons, 'malformed:') AS bad_columns",
    )


def append_rows(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    batch: str | None = None,
) -> DataFrame:
    """Append well-formed report inserts without further validation, then read back and return the table.

    Appended rows are returned with the ``row_id`` of their request. Malformed requests are quarantined.
    """
    workspace = Workspace(spark, data_dir, out)
    table = workspace.seeded(FINAL_REPORT, prepare=drop_copies)

    def append_batch(requests: DataFrame, label: str) -> None:
        parsed_rows = with_verdict(parse_requests(requests, FINAL_REPORT))
        table.write(offset_row_ids(parsed_rows, table.row_ids()), Mode.APPEND, label)

    submitted = filter_requests(
        workspace.submitted(WRITE_REQUEST), FINAL_REPORT, "insert"
    )
    apply_once(workspace, "append", submitted, [FINAL_REPORT], append_batch, batch)
    return table.read(extra="request_id bigint").selectExpr(
        "IF(request_id IS NULL, 'stored', 'appended') AS origin",
        "coalesce(request_id, row_id) AS row_id",
        *FINAL_REPORT.declared,
    )


def ingest_batch(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    batch: str | None = None,
) -> DataFrame:
    """Parse, repair, validate and append the inserts for both operation tables.

    Returns each request's verdict and, if it was accepted, the end date that was stored.
    """
    workspace = Workspace(spark, data_dir, out)
    outcomes = _insert_batch(workspace, "insert-operations", OPERATION_TABLES, batch)
    return outcomes.selectExpr(
        "request_id AS row_id",
        "table_name AS target_table",
        "verdict",
        f"IF({ACCEPTED}, end_date, NULL) AS end_date",
    )


def audit_incident_inserts(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    batch: str | None = None,
) -> DataFrame:
    """Insert the requested incidents whose name and number are not in use, and return their audit log entries."""
    workspace = Workspace(spark, data_dir, out)
    inserted = _insert_batch(workspace, "insert-incidents", [INCIDENT], batch).filter(
        ACCEPTED
    )
    return with_match(workspace.log(INCIDENT).read(), inserted, INCIDENT.declared)


def apply_table_inserts(
    workspace: Workspace, spec: TableSpec, requests: DataFrame, label: str
) -> None:
    """Validate, append and log the inserts for one stored table. Idempotent for a given ``label``."""
    table = workspace.table(spec)
    if not table.has(label):
        with staged(
            workspace.spark,
            parse_requests(filter_requests(requests, spec, "insert"), spec),
        ) as parsed_rows:
            validated = judge(
                parsed_rows,
                spec,
                workspace.parent_keys(spec.parents),
                stored=table.read(),
            )
            table.write(offset_row_ids(validated, table.row_ids()), Mode.APPEND, label)
    workspace.log_inserts(spec, table.written(label), Mode.APPEND, label)


def _insert_batch(
    workspace: Workspace, job_name: str, specs: Sequence[TableSpec], batch: str | None
) -> DataFrame:
    """Insert into tables with no foreign keys between them, and return the outcome of each submitted request.

    Requests already processed in an earlier batch are returned with their original verdict.
    """
    target_filter = one_of("target_table", (spec.name for spec in specs))
    submitted = workspace.submitted(WRITE_REQUEST).filter(
        f"verb = 'insert' AND {target_filter}"
    )

    def apply_inserts(requests: DataFrame, label: str) -> None:
        run_concurrently(
            workspace.spark,
            lambda spec: apply_table_inserts(workspace, spec, requests, label),
            specs,
        )

    run_concurrently(workspace.spark, workspace.seeded, specs)
    labels = apply_once(
        workspace, job_name, submitted, specs, apply_inserts, batch
    ).all_labels

    def read_outcomes(spec: TableSpec) -> DataFrame:
        table = workspace.table(spec)
        return union_all(
            table.outcome(commit.label)
            for commit in table.commits.history()
            if commit.label in labels
        )

    outcomes = union_table_results(specs, read_outcomes)
    if len(labels) == 1:
        return outcomes
    return with_match(
        outcomes,
        submitted.withColumnRenamed("row_id", "request_id"),
        ["request_id", "entered_at"],
    )
