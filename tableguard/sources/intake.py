"""Ingest batches of write requests, applying each request exactly once even if it is redelivered.

A batch is identified by a content hash, so the same requests in another file or directory are the same
batch. Requests are saved to a write-ahead log under ``<root>/intake/<job>`` before they are applied.
The log is used to deduplicate later batches and to resume an interrupted one.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tableguard.functions.predicates import literal
from tableguard.model.spec import TableSpec
from tableguard.model.tables import WRITE_REQUEST
from tableguard.operators.sieve import drop_rare_copies
from tableguard.sources.commits import Mode
from tableguard.sources.store import StoredTable
from tableguard.sources.workspace import Workspace

# Request ids may collide across feeds, so requests are duplicates only if all their columns match.
_REQUEST_HASH = f"xxhash64({', '.join(WRITE_REQUEST.columns)}) AS digest"
# The commit number of the target table load that a request was applied to.
_LOAD_NO = "load_no int"


class Batch(NamedTuple):
    """A batch's commit label and the labels of all batches the job has ingested, including this one."""

    label: str
    all_labels: Sequence[str]


def apply_once(
    workspace: Workspace,
    job: str,
    requests: DataFrame,
    targets: Sequence[TableSpec],
    apply_batch: Callable[[DataFrame, str], None],
    batch_name: str | None = None,
) -> Batch:
    """Call ``apply_batch`` with the requests that are new to this job and the commit label to use.

    Args:
        workspace: The workspace that stores the request log.
        job: The job name, which identifies the request log.
        requests: The batch of requests, which may contain duplicates.
        targets: The tables that the requests modify. Reloading one allows its requests to be applied again.
        apply_batch: Must skip anything already committed under the label, as it may be called again.
        batch_name: An optional name to use instead of the batch's content hash.
    """
    request_log = StoredTable(
        workspace.spark, f"{workspace.root}/intake/{job}", WRITE_REQUEST.schema
    )
    load_numbers = {
        spec.name: workspace.table(spec).commits.last_load() for spec in targets
    }
    load_no_expr = f"decode(target_table, {', '.join(f'{literal(table)}, {number}' for table, number in load_numbers.items())}, 0)"

    def filter_to_current_load(df: DataFrame) -> DataFrame:
        return df.filter(f"load_no = {load_no_expr}").drop("load_no")

    label = f"{job}-{batch_name or fingerprint_requests(requests)}-on-{'.'.join(map(str, load_numbers.values()))}"
    labels = [commit.label for commit in request_log.commits.history()]
    if labels:
        latest_batch = filter_to_current_load(request_log.written(labels[-1], _LOAD_NO))
        if labels[-1] == label or not latest_batch.isEmpty():
            apply_batch(latest_batch, labels[-1])
    if label not in labels:
        new_requests = drop_rare_copies(requests)
        if labels:
            seen_keys = filter_to_current_load(
                request_log.read(extra=_LOAD_NO)
            ).selectExpr("row_id", _REQUEST_HASH)
            new_requests = (
                new_requests.selectExpr("*", _REQUEST_HASH)
                .join(seen_keys, ["row_id", "digest"], "left_anti")
                .drop("digest")
            )
        request_log.write(
            new_requests.selectExpr("*", f"{load_no_expr} AS load_no"),
            Mode.APPEND,
            label,
            sorted_by="target_table",
        )
        apply_batch(request_log.written(label), label)
        labels.append(label)
    return Batch(label, labels)


def fingerprint_requests(requests: DataFrame) -> str:
    """Return a fingerprint combining the distinct request count with an order-independent hash."""
    n_requests, combined_hash = (
        requests.selectExpr(_REQUEST_HASH)
        .distinct()
        .selectExpr("count(*)", "bit_xor(digest)")
        .first()
    )
    return f"{n_requests}x{(combined_hash or 0) % 2**64:016x}"
