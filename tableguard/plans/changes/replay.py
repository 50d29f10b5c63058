"""Replay a log of mixed write requests, with the same result as applying them sequentially.

A row exists from the request that inserted it onward. A foreign key check therefore reduces to
comparing two sequence numbers, and each table can be validated as soon as its parents have been.
Only new and changed rows are written, so the stored tables are scanned but not rewritten.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tableguard.concurrency import run_concurrently, run_in_dependency_order
from tableguard.functions.predicates import literal, one_of
from tableguard.model.roles import ROLES, Role, is_authorized
from tableguard.model.spec import TableSpec
from tableguard.model.tables import (
    AGENT_KEY,
    FIELD_AGENT,
    MODEL,
    WRITE_REQUEST,
    table_named,
)
from tableguard.operators.joins import distinct_keys
from tableguard.operators.raises import replay_salaries
from tableguard.operators.requests import (
    IS_INSERT,
    IS_UPDATE,
    parse_requests,
    sets_column,
    offset_row_ids,
    filter_requests,
)
from tableguard.operators.sequences import (
    validate_in_sequence,
    get_key_first_seen,
    rows_concerned,
    prevalidate_requests,
)
from tableguard.operators.sieve import sparse_lookup, measured
from tableguard.operators.unions import union_all
from tableguard.operators.updates import apply_patches, build_patches
from tableguard.operators.validation import MIN_SEQUENCE_SQL
from tableguard.operators.verdicts import (
    ACCEPTED,
    REJECTED,
    mark_accepted,
    add_rejection_reasons,
    with_verdict,
)
from tableguard.plans.changes.payroll import parse_salary_raise_requests
from tableguard.plans.loading.loader import ensure_loaded
from tableguard.scratch import staged
from tableguard.sources.commits import Mode
from tableguard.sources.intake import apply_once
from tableguard.sources.workspace import Workspace

# Stages a DataFrame for the duration of the batch and returns the staged copy.
Materializer = Callable[[DataFrame], DataFrame]

# Deletes are unsupported, and raises apply only to agent salaries.
_SUPPORTED = f"verb IN ('insert', 'update') OR (verb = 'raise' AND target_table = {literal(FIELD_AGENT.name)})"


class _TableChange(NamedTuple):
    """A table's pre-replay snapshot, the stored rows the requests affect, and the parsed requests."""

    stored: DataFrame
    concerned: DataFrame
    requests: DataFrame


def replay_write_requests(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    feed: str = WRITE_REQUEST.name,
    roles: Sequence[Role] = ROLES,
    batch: str | None = None,
) -> DataFrame:
    """Apply inserts, updates and raises in order, enforcing grants, repair rules, and primary and foreign keys.

    Tables missing from ``out`` are first loaded from the input. New incidents are logged. Accepted
    requests are written to the ``request_journal`` table and rejected ones to its quarantine. Replay
    is incremental: a rerun processes only new requests. ``feed`` names the request table, such as
    ``correction_request``.

    Returns one row per new request. Its verdict is one of ``accepted``, ``denied``,
    ``unknown_table``, ``unsupported``, ``malformed``, ``limit``, ``missing``, ``orphan``,
    ``duplicate`` or ``unmatched``, with the details in ``reasons``.
    """
    workspace = Workspace(spark, data_dir, out)
    ensure_loaded(workspace)
    journal = workspace.table(replace(WRITE_REQUEST, name="request_journal"))

    def replay_batch(requests: DataFrame, label: str) -> None:
        if journal.has(label):
            return
        prevalidated = _prevalidate_requests(requests, roles)
        allowed = prevalidated.filter(ACCEPTED).select(*requests.columns)
        with ExitStack() as stack:
            verdicts = _apply_requests(
                workspace,
                allowed,
                label,
                keep=lambda df: stack.enter_context(staged(spark, df)),
            )
            rejections = measured(verdicts.filter(REJECTED).drop("verdict"))
            validated = with_verdict(
                sparse_lookup(allowed, [(rejections, ["row_id"])]).fillna(
                    {"reasons": ""}
                )
            )
            journal.write(
                validated.unionByName(prevalidated.filter(REJECTED)), Mode.APPEND, label
            )

    label = apply_once(
        workspace,
        "replay",
        workspace.submitted(table_named(feed)),
        MODEL,
        replay_batch,
        batch,
    ).label
    return journal.outcome(label).select(
        "row_id", "actor", "verb", "target_table", "verdict", "reasons"
    )


def _prevalidate_requests(requests: DataFrame, roles: Sequence[Role]) -> DataFrame:
    """Validate only the actor, target table and verb of each request."""
    rejection_rules = {
        "denied:grant": f"NOT {is_authorized(roles)}",
        "unknown_table:target": f"NOT {one_of('target_table', (spec.name for spec in MODEL))}",
        "unsupported:verb": f"NOT ({_SUPPORTED})",
    }
    return with_verdict(add_rejection_reasons(requests, rejection_rules))


def _apply_requests(
    workspace: Workspace, requests: DataFrame, label: str, keep: Materializer
) -> DataFrame:
    """Commit each table's changes and return the verdict and reasons for every request."""
    target_tables = {
        name for (name,) in requests.select("target_table").distinct().collect()
    }
    specs = [spec for spec in MODEL if spec.name in target_tables]
    raise_requests = keep(parse_salary_raise_requests(requests))
    changes = dict(
        zip(
            specs,
            run_concurrently(
                workspace.spark,
                lambda spec: _prepare_table_change(
                    workspace, spec, requests, label, keep
                ),
                specs,
            ),
        )
    )

    def validate_table(spec: TableSpec, parents: dict[str, DataFrame]) -> DataFrame:
        if spec not in changes:
            stored_keys = distinct_keys(workspace.table(spec).read(), spec.key)
            return stored_keys.selectExpr("*", f"{MIN_SEQUENCE_SQL} AS since")
        change = changes[spec]
        prevalidated = keep(prevalidate_requests(change.requests, spec, parents))
        validated = keep(
            validate_in_sequence(prevalidated, spec, change.concerned, parents)
        )
        changes[spec] = change._replace(requests=validated)
        return get_key_first_seen(change.stored, validated, spec)

    def commit_table(spec: TableSpec) -> None:
        change = changes[spec]
        accepted = change.requests.filter(ACCEPTED)
        upserts = _changed_rows(spec, change, workspace.table(spec).row_ids())
        if spec is FIELD_AGENT:
            upserts = upserts.drop("salary").join(
                _final_salaries(change.stored, accepted, raise_requests),
                list(AGENT_KEY),
            )
        workspace.table(spec).write(
            union_all([mark_accepted(upserts), change.requests.filter(REJECTED)]),
            Mode.UPSERT,
            label,
        )
        workspace.log_inserts(spec, accepted.filter(IS_INSERT), Mode.APPEND, label)

    run_in_dependency_order(workspace.spark, validate_table, specs)
    run_concurrently(workspace.spark, commit_table, specs)
    validated_dfs = (raise_requests, *(change.requests for change in changes.values()))
    return union_all(df.select("row_id", "verdict", "reasons") for df in validated_dfs)


def _prepare_table_change(
    workspace: Workspace,
    spec: TableSpec,
    requests: DataFrame,
    label: str,
    keep: Materializer,
) -> _TableChange:
    stored = workspace.table(spec).read(before=label)
    parsed = keep(
        parse_requests(filter_requests(requests, spec, "insert", "update"), spec)
    )
    # A salary raise can affect any agent.
    affected = (
        stored if spec is FIELD_AGENT else keep(rows_concerned(stored, parsed, spec))
    )
    return _TableChange(stored, affected, parsed)


def _changed_rows(
    spec: TableSpec, change: _TableChange, used_ids: DataFrame
) -> DataFrame:
    """Return the inserted rows and the affected stored rows, with accepted updates applied."""
    accepted = change.requests.filter(ACCEPTED)
    inserted = offset_row_ids(accepted.filter(IS_INSERT), used_ids)
    base_rows = union_all(
        [
            inserted.select(*spec.columns, "request_id", "failed_checks"),
            change.concerned,
        ]
    )
    patches = build_patches(accepted.filter(IS_UPDATE), spec.key, spec.updatable)
    return apply_patches(base_rows, patches, spec.key, spec.updatable).selectExpr(
        *base_rows.columns
    )


def _final_salaries(
    stored: DataFrame, accepted: DataFrame, raise_requests: DataFrame
) -> DataFrame:
    initial_salaries = stored.selectExpr(
        f"{MIN_SEQUENCE_SQL} AS row_id", *AGENT_KEY, "salary"
    )
    salary_changes = accepted.filter(f"{IS_INSERT} OR {sets_column('salary')}").select(
        *initial_salaries.columns
    )
    return replay_salaries(
        initial_salaries.unionByName(salary_changes),
        raise_requests.filter(ACCEPTED),
        AGENT_KEY,
    ).drop("n_raises")
