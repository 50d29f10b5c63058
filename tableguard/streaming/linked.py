"""Streaming ingestion of operations whose referenced staff rows may arrive later on two other streams."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tableguard.concurrency import run_concurrently
from tableguard.functions.predicates import literal, one_of
from tableguard.model.spec import TableSpec
from tableguard.model.tables import OPERATION_COMPLETED, STAFF_TABLES
from tableguard.operators.unions import union_all, union_table_results
from tableguard.operators.validation import prevalidate_rows
from tableguard.operators.verdicts import ACCEPTED, mark_accepted, with_verdict
from tableguard.scratch import staged
from tableguard.sources.commits import Mode
from tableguard.sources.files import stream_table
from tableguard.sources.workspace import Workspace
from tableguard.streaming.keyed import upsert_first_per_key, get_referenced_parent_keys
from tableguard.streaming.runner import (
    BATCH_BYTES,
    make_batch_job_handler,
    deduplicate_stream,
    run_stream,
)

_STREAMED = (*STAFF_TABLES, OPERATION_COMPLETED)
_ONLY_STAFF_MISSING = f"forall(split(reasons, ','), reason -> {one_of('reason', (f'orphan:{spec.name}' for spec in STAFF_TABLES))})"


def stream_linked_ingest(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Ingest leaders, agents and completed operations from three streams, in any arrival order.

    An operation whose only violation is a missing agent or leader is buffered as an ``orphan`` in
    ``operation_completed_waiting`` until both are stored. Returns each row's current verdict and,
    for accepted rows, the stored salary or end date.
    """
    space = Workspace(spark, data_dir, out)
    stream_df = union_table_results(
        _STREAMED, lambda spec: stream_table(spark, data_dir, spec, batch_bytes)
    )
    handler = make_batch_job_handler(spark, partial(_ingest_batch, space), "table_name")
    run_stream(
        space,
        "linked",
        deduplicate_stream(stream_df, ("table_name", "row_id")),
        handler,
        every,
    )

    def read_verdicts(spec: TableSpec) -> DataFrame:
        table = space.table(spec)
        return union_all(
            [
                mark_accepted(table.read()),
                table.quarantine(),
                space.waiting(spec).quarantine(),
            ]
        )

    return union_table_results(_STREAMED, read_verdicts).selectExpr(
        "table_name",
        "row_id",
        "verdict",
        f"IF({ACCEPTED}, CAST(salary AS INT), NULL) AS salary",
        f"IF({ACCEPTED}, end_date, NULL) AS end_date",
    )


def _ingest_batch(space: Workspace, batch: DataFrame, label: str) -> None:
    def get_table_rows(spec: TableSpec) -> DataFrame:
        return batch.filter(f"table_name = {literal(spec.name)}").select(*spec.columns)

    def ingest_staff(spec: TableSpec) -> None:
        upsert_first_per_key(
            space,
            spec,
            prevalidate_rows(get_table_rows(spec), spec, {}),
            get_table_rows(spec),
            label,
        )

    batch_tables = {name for (name,) in batch.select("table_name").distinct().collect()}
    staff_specs = [
        spec
        for spec in STAFF_TABLES
        if spec.name in batch_tables or not space.table(spec).exists()
    ]
    run_concurrently(space.spark, ingest_staff, staff_specs)

    # Only new staff can resolve pending rows, so batches without staff neither read nor rewrite them.
    spec = OPERATION_COMPLETED
    pending_table = space.waiting(OPERATION_COMPLETED)
    candidates_df = get_table_rows(spec)
    if staff_specs:
        candidates_df = candidates_df.unionByName(
            pending_table.quarantine(before=label).select(*spec.columns)
        )
    with staged(
        space.spark,
        prevalidate_rows(
            candidates_df,
            spec,
            get_referenced_parent_keys(space, spec.parents, candidates_df),
        ),
    ) as prevalidated_df:
        ready_df = prevalidated_df.filter(f"NOT {_ONLY_STAFF_MISSING}")
        upsert_first_per_key(space, spec, ready_df, ready_df, label)
        pending_table.write(
            with_verdict(prevalidated_df.filter(_ONLY_STAFF_MISSING)),
            Mode.RETRY if staff_specs else Mode.APPEND,
            label,
        )
