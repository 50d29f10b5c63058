"""Streaming upserts into the agent register from inserts and partial updates that may arrive out of order.

Each agent row tracks the request that inserted it and the request that last set each column, so
late requests can be merged without replaying history. An update that arrives before its agent is
buffered in ``field_agent_waiting``, separately from permanently rejected requests, and is applied if an
insert that precedes it in request order arrives later.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.functions.predicates import all_not_null
from tableguard.model.tables import AGENT_KEY, FIELD_AGENT, WRITE_REQUEST
from tableguard.operators.joins import lookup, with_match, without_match
from tableguard.operators.requests import (
    IS_INSERT,
    IS_UPDATE,
    parse_requests,
    offset_row_ids,
    filter_requests,
)
from tableguard.operators.sequences import reject_out_of_order, prevalidate_requests
from tableguard.operators.unions import union_all
from tableguard.operators.updates import apply_patches, build_patches, patch_schema
from tableguard.operators.validation import MIN_SEQUENCE_SQL
from tableguard.operators.verdicts import (
    ACCEPTED,
    REJECTED,
    NO_VIOLATIONS,
    add_rejection_reasons,
    with_verdict,
)
from tableguard.plans.changes.payroll import agent_register
from tableguard.scratch import staged
from tableguard.sources.commits import Mode
from tableguard.sources.files import stream_table
from tableguard.sources.workspace import Workspace
from tableguard.streaming.runner import (
    BATCH_BYTES,
    make_batch_job_handler,
    deduplicate_stream,
    run_stream,
)

_COLUMNS = FIELD_AGENT.updatable
_IS_RETRYABLE = f"verdict = 'unmatched' AND {all_not_null(AGENT_KEY)}"
_METADATA_SCHEMA = f"request_id bigint, {patch_schema(_COLUMNS)}"


def stream_agent_upserts(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Merge incoming agent inserts and updates into the register as if they arrived in ``row_id`` order.

    Default salaries apply only on insert. Returns each agent with the number of updates applied.
    """
    space = Workspace(spark, data_dir, out)
    table = space.seeded(FIELD_AGENT, prepare=agent_register)
    requests_df = filter_requests(
        stream_table(spark, data_dir, WRITE_REQUEST, batch_bytes),
        FIELD_AGENT,
        "insert",
        "update",
    )
    parsed_df = parse_requests(deduplicate_stream(requests_df), FIELD_AGENT)
    run_stream(
        space,
        "agent-upserts",
        parsed_df,
        make_batch_job_handler(spark, partial(_merge_batch, space)),
        every,
    )
    return table.read(extra=_METADATA_SCHEMA).selectExpr(
        *AGENT_KEY,
        "CAST(salary AS INT) AS salary",
        "competence",
        "specialty",
        "coalesce(n_updates, 0) AS n_updates",
    )


def _merge_batch(space: Workspace, batch: DataFrame, label: str) -> None:
    table = space.table(FIELD_AGENT)
    pending_table = space.waiting(FIELD_AGENT)
    register_df = table.read(before=label, extra=_METADATA_SCHEMA)
    # Only an insert can resolve pending updates, so batches without inserts skip reading them.
    pending_df = pending_table.quarantine(before=label)
    retryable_df = (
        pending_df.limit(0) if batch.filter(IS_INSERT).isEmpty() else pending_df
    )
    with staged(
        space.spark, _validate_requests(batch, register_df, retryable_df)
    ) as validated_df:
        accepted_df = validated_df.filter(ACCEPTED)
        inserts_df = offset_row_ids(
            accepted_df.filter(IS_INSERT), register_df.filter("request_id IS NULL")
        )
        inserts_df = inserts_df.select(
            *FIELD_AGENT.columns, "request_id", "reasons", "failed_checks"
        )

        # An accepted insert for an existing agent is an earlier request that arrived late, so it replaces the stored row.
        existing_df = lookup(
            register_df,
            inserts_df.selectExpr(*AGENT_KEY, "true AS is_displaced"),
            AGENT_KEY,
        )
        existing_df = add_rejection_reasons(
            existing_df, {"duplicate:key": "is_displaced"}
        )
        agents_df = with_verdict(
            union_all(
                [
                    inserts_df,
                    existing_df.select(*FIELD_AGENT.columns, "request_id", "reasons"),
                ]
            )
        )

        patches_df = build_patches(accepted_df.filter(IS_UPDATE), AGENT_KEY, _COLUMNS)
        agents_df = apply_patches(
            agents_df,
            union_all([patches_df, register_df.select(*patches_df.columns)]),
            AGENT_KEY,
            _COLUMNS,
        )
        rejected_df = validated_df.filter(f"is_new AND {REJECTED}").drop("is_new")
        table.write(
            union_all([agents_df, rejected_df.filter(f"NOT ({_IS_RETRYABLE})")]),
            Mode.SNAPSHOT,
            label,
        )

        resolved_df = accepted_df.filter("NOT is_new")
        unmatched_df = rejected_df.filter(_IS_RETRYABLE)
        if resolved_df.isEmpty():
            pending_table.write(unmatched_df, Mode.APPEND, label)
        else:
            pending_table.write(
                union_all(
                    [
                        without_match(pending_df, resolved_df, ["request_id"]),
                        unmatched_df,
                    ]
                ),
                Mode.RETRY,
                label,
            )


def _validate_requests(
    batch: DataFrame, register_df: DataFrame, pending_df: DataFrame
) -> DataFrame:
    """Validate new requests and revalidate pending updates for agents inserted in this batch."""
    batch = prevalidate_requests(batch, FIELD_AGENT, parents={})
    inserts_df = batch.filter(f"{IS_INSERT} AND {NO_VIOLATIONS}")
    keys_df = (
        union_all(
            df.select(*AGENT_KEY, "request_id") for df in (register_df, inserts_df)
        )
        .groupBy(*AGENT_KEY)
        .agg(F.expr(f"min(coalesce(request_id, {MIN_SEQUENCE_SQL})) AS since"))
    )
    retry_df = with_match(pending_df, inserts_df, AGENT_KEY)
    retry_df = retry_df.withColumn("reasons", F.lit("")).selectExpr(
        *batch.columns, "false AS is_new"
    )
    requests_df = batch.selectExpr("*", "true AS is_new").unionByName(retry_df)
    return with_verdict(reject_out_of_order(requests_df, keys_df, FIELD_AGENT))
