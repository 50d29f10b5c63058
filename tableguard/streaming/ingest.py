"""Streaming jobs that repair and validate incoming rows, then route each to its table or quarantine."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.concurrency import run_concurrently
from tableguard.functions.predicates import literal, one_of
from tableguard.model.spec import TableSpec
from tableguard.model.tables import MODEL, OPERATION_ONGOING, WRITE_REQUEST, table_named
from tableguard.operators.requests import parse_requests, filter_requests
from tableguard.operators.unions import union_all
from tableguard.operators.validation import (
    missing_value_conditions,
    apply_repairs,
    prevalidate_rows,
)
from tableguard.operators.verdicts import (
    REJECTED,
    mark_accepted,
    add_rejection_reasons,
    with_verdict,
)
from tableguard.sources.commits import Mode
from tableguard.sources.files import stream_table
from tableguard.sources.store import StoredTable
from tableguard.sources.workspace import Workspace
from tableguard.streaming.keyed import upsert_first_per_key, get_referenced_parent_keys
from tableguard.streaming.runner import (
    BATCH_BYTES,
    make_batch_job_handler,
    deduplicate_stream,
    run_stream,
)

_KNOWN_TARGET = one_of("target_table", (spec.name for spec in MODEL))


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    table: str = OPERATION_ONGOING.name,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Repair and validate a table's incoming rows, and return each row's repaired values and current verdict.

    The row with the lowest ``row_id`` is kept for each key, even if it arrives late. The row it
    replaces is quarantined, so the result does not depend on arrival order.
    The table must have exactly one key.
    """
    space = Workspace(spark, data_dir, out)
    spec = table_named(table)
    if len(spec.keys) != 1:
        raise ValueError(
            f"{table} must have exactly one key to be ingested out of order"
        )
    stream_df = deduplicate_stream(stream_table(spark, data_dir, spec, batch_bytes))
    run_stream(
        space,
        f"ingest-{table}",
        stream_df,
        make_batch_job_handler(spark, partial(_ingest_batch, space, spec)),
        every,
    )

    stored_table = space.table(spec)
    repaired_columns = (rule.column for rule in spec.repairs)
    return union_all(
        [mark_accepted(stored_table.read()), stored_table.quarantine()]
    ).select("row_id", *repaired_columns, "verdict")


def _ingest_batch(
    space: Workspace, spec: TableSpec, batch: DataFrame, label: str
) -> None:
    upsert_first_per_key(
        space,
        spec,
        prevalidate_rows(
            batch, spec, get_referenced_parent_keys(space, spec.parents, batch)
        ),
        batch,
        label,
    )


def stream_route_requests(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Parse and repair a multi-table stream of inserts, write them to ``routed/<table>``, and count the outcomes.

    Uniqueness and foreign key checks are left to the downstream load. Requests for unknown tables are
    quarantined in ``routed/write_request``; other rejected requests go to their target table's quarantine.
    """
    space = Workspace(spark, data_dir, out)
    inserts_df = deduplicate_stream(
        stream_table(spark, data_dir, WRITE_REQUEST, batch_bytes).filter(
            "verb = 'insert'"
        )
    )
    run_stream(
        space,
        "route",
        inserts_df,
        make_batch_job_handler(spark, partial(_route_batch, space), "target_table"),
        every,
    )

    outcome_dfs = [
        _get_routed_table(space, WRITE_REQUEST)
        .quarantine()
        .selectExpr("target_table", "verdict AS outcome")
    ]
    for spec in MODEL:
        table = _get_routed_table(space, spec)
        target_expr = f"{literal(spec.name)} AS target_table"
        if table.exists():
            outcome_dfs.append(
                table.read().selectExpr(target_expr, "'routed' AS outcome")
            )
            outcome_dfs.append(
                table.quarantine().selectExpr(target_expr, "verdict AS outcome")
            )
    return (
        union_all(outcome_dfs)
        .groupBy("target_table", "outcome")
        .agg(F.count("*").alias("n_requests"))
    )


def _get_routed_table(space: Workspace, spec: TableSpec) -> StoredTable:
    return StoredTable.of(space.spark, f"{space.root}/routed", spec)


def _route_batch(space: Workspace, batch: DataFrame, label: str) -> None:
    def route_to_table(spec: TableSpec) -> None:
        if spec is WRITE_REQUEST:
            validated_df = with_verdict(
                add_rejection_reasons(
                    batch, {"unknown_table:target": f"NOT {_KNOWN_TARGET}"}
                )
            ).filter(REJECTED)
        else:
            parsed_df = parse_requests(filter_requests(batch, spec, "insert"), spec)
            validated_df = with_verdict(
                add_rejection_reasons(
                    apply_repairs(parsed_df, spec), missing_value_conditions(spec)
                )
            )
        _get_routed_table(space, spec).write(validated_df, Mode.APPEND, label)

    targets_df = batch.selectExpr(
        f"IF({_KNOWN_TARGET}, target_table, {literal(WRITE_REQUEST.name)})"
    ).distinct()
    run_concurrently(
        space.spark,
        route_to_table,
        [table_named(name) for (name,) in targets_df.collect()],
    )
