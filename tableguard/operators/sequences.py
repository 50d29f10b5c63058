"""Validate a table's inserts and updates together, as if they ran sequentially.

Rows are never deleted and their keys are immutable, so a key exists from its first valid insert
onward. Comparing a request's ``row_id`` with that insert's validates nearly all requests in bulk.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableguard.model.spec import TableSpec
from tableguard.operators.in_order import (
    PAGE_ROWS,
    depends_on_order,
    validate_partial_fk_updates,
    validate_unique_column_updates,
)
from tableguard.operators.joins import is_broadcastable, lookup
from tableguard.operators.keys import drop_copies
from tableguard.operators.requests import IS_INSERT, IS_UPDATE
from tableguard.operators.sieve import sparse_lookup, measured, with_sparse_match
from tableguard.operators.unions import union_all
from tableguard.operators.updates import prevalidate_updates
from tableguard.operators.validation import (
    MIN_SEQUENCE_SQL,
    refuse_duplicates,
    refuse_stored_keys,
    prevalidate_rows,
)
from tableguard.operators.verdicts import (
    NO_VIOLATIONS,
    add_rejection_reasons,
    with_verdict,
)
from tableguard.scratch import materialize


def prevalidate_requests(
    requests: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Run the checks on parsed inserts and updates that don't depend on the table's own rows."""
    inserts = requests.filter(IS_INSERT)
    updates = requests.filter(IS_UPDATE)
    return union_all(
        [
            prevalidate_rows(inserts, spec, parents),
            prevalidate_updates(updates, spec, parents),
        ]
    )


def rows_concerned(
    stored: DataFrame, requests: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the stored rows that share a key or a unique value with any request."""
    matches = [with_sparse_match(stored, requests, key) for key in spec.keys.values()]
    return matches[0] if len(matches) == 1 else drop_copies(union_all(matches))


def validate_in_sequence(
    requests: DataFrame,
    spec: TableSpec,
    stored: DataFrame,
    parents: Mapping[str, DataFrame],
    page_rows: int = PAGE_ROWS,
) -> DataFrame:
    """Assign each prevalidated insert and update the verdict it would get if run in ``row_id`` order.

    A request is a ``duplicate`` if its key is already used by either a stored row or a new one.
    ``stored`` only needs the rows from ``rows_concerned``; both it and ``requests`` are read several times.
    ``parents`` holds the result of ``get_key_first_seen`` for each parent table.
    """
    is_order_dependent = not requests.filter(depends_on_order(spec)).isEmpty()
    if spec.unique:
        unique_results = (
            validate_unique_column_updates(requests, spec, stored, page_rows)
            if is_order_dependent
            else None
        )
        requests = materialize(
            _resolve_insert_conflicts(requests, spec, stored, unique_results)
        )
    validated = reject_out_of_order(
        requests, get_key_first_seen(stored, requests, spec), spec
    )
    if is_order_dependent and not spec.unique:
        validated = materialize(validated)
        fk_results = validate_partial_fk_updates(
            validated, spec, stored, parents, page_rows
        )
        validated = sparse_lookup(
            validated,
            [(measured(fk_results.withColumnRenamed("reasons", "folded")), ["row_id"])],
        )
        validated = validated.withColumn(
            "reasons", F.coalesce("folded", "reasons")
        ).drop("folded")
    return with_verdict(validated)


def get_key_first_seen(
    stored: DataFrame, requests: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return each key of a stored row or valid insert, with its earliest sequence number as ``since``."""
    inserted = requests.filter(f"{IS_INSERT} AND {NO_VIOLATIONS}").selectExpr(
        *spec.key, "row_id AS since"
    )
    keys = stored.selectExpr(*spec.key, f"{MIN_SEQUENCE_SQL} AS since").unionByName(
        inserted
    )
    return keys.groupBy(*spec.key).agg(F.expr("min(since) AS since"))


def reject_out_of_order(
    requests: DataFrame, key_first_seen: DataFrame, spec: TableSpec
) -> DataFrame:
    """Reject inserts whose key already exists at that point in the sequence, and updates whose key does not."""
    violations = {
        "duplicate:key": f"{IS_INSERT} AND since < row_id",
        "unmatched:key": f"{IS_UPDATE} AND (since < row_id) IS NOT TRUE",
    }
    if is_broadcastable(requests):
        return add_rejection_reasons(
            lookup(requests, key_first_seen, spec.key), violations
        ).drop("since")
    # The raw payload is most of a request's size, so drop it before the join to avoid shuffling it.
    projected = requests.filter(NO_VIOLATIONS).selectExpr(
        "row_id", *spec.key, "struct(request.verb AS verb) AS request"
    )
    rejected = add_rejection_reasons(
        lookup(projected, key_first_seen, spec.key), violations
    ).filter(f"NOT {NO_VIOLATIONS}")
    joined = sparse_lookup(
        requests,
        [(materialize(rejected.selectExpr("row_id", "reasons AS fault")), ["row_id"])],
    )
    return joined.withColumn("reasons", F.coalesce("fault", "reasons")).drop("fault")


def _resolve_insert_conflicts(
    requests: DataFrame,
    spec: TableSpec,
    stored: DataFrame,
    unique_results: DataFrame | None,
) -> DataFrame:
    """Resolve primary key and unique key conflicts for inserts.

    ``unique_results`` holds the reasons for requests that were already validated sequentially.
    """
    resolved = []
    if unique_results is not None:
        resolved.append(requests.drop("reasons").join(unique_results, "row_id"))
        requests = requests.join(unique_results, "row_id", "left_anti")
    pending_inserts = requests.filter(IS_INSERT)
    inserts = refuse_stored_keys(pending_inserts, spec, stored, pending_inserts)
    inserts = inserts.withColumn(
        "reasons", F.expr("replace(reasons, 'stored:', 'duplicate:')")
    )
    return union_all(
        [
            refuse_duplicates(inserts, spec, pending_inserts),
            requests.filter(IS_UPDATE),
            *resolved,
        ]
    )
