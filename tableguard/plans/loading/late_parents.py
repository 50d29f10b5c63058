"""Quarantine and retry rows that arrive before their parent incident, instead of dropping them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.concurrency import run_concurrently
from tableguard.model.spec import TableSpec
from tableguard.model.tables import INCIDENT, MODEL
from tableguard.operators.joins import is_broadcastable, lookup, without_match
from tableguard.operators.sieve import drop_rare_copies, sparse_lookup
from tableguard.operators.skew import apply_with_skew_split, hot_key_test
from tableguard.operators.unions import union_all, union_table_results
from tableguard.operators.verdicts import add_rejection_reasons, with_verdict
from tableguard.scratch import materialize
from tableguard.sources.commits import Mode
from tableguard.sources.store import StoredTable
from tableguard.sources.workspace import Workspace

_CHILDREN = tuple(spec for spec in MODEL if INCIDENT in spec.parents)
_ARRIVED_BEFORE_PARENT = (
    "incident_name IS NOT NULL AND (known_at <= entered_at) IS NOT TRUE"
)


def late_parent_retry(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Quarantine operations and reports entered before their incident, then release those whose incident has arrived.

    Returns the rows that were in quarantine for this retry, marked ``released`` or still ``waiting``. Rerun
    with the same ``out`` as more incidents arrive; no row is stored or released twice.
    """
    workspace = Workspace(spark, data_dir, out)
    label = workspace.label("arrivals", None, (INCIDENT, *_CHILDREN))
    known_incidents = materialize(
        workspace.submitted(INCIDENT)
        .groupBy(*INCIDENT.key)
        .agg(F.min("entered_at").alias("known_at"))
    )

    def load_and_retry(spec: TableSpec) -> None:
        table = workspace.table(spec)
        append_or_quarantine_rows(
            table, workspace.submitted(spec), known_incidents, label
        )
        release_quarantined_rows(table, known_incidents, f"{label}-retry")

    def read_retry_outcomes(spec: TableSpec) -> DataFrame:
        retried_df = workspace.table(spec).outcome(
            f"{label}-retry", extra="released_at timestamp_ntz"
        )
        return retried_df.filter("verdict IN ('accepted', 'held')").selectExpr(
            "row_id",
            "incident_name",
            "IF(verdict = 'held', 'waiting', 'released') AS outcome",
            "released_at",
        )

    run_concurrently(spark, load_and_retry, _CHILDREN)
    return union_table_results(_CHILDREN, read_retry_outcomes)


def append_or_quarantine_rows(
    table: StoredTable, incoming_df: DataFrame, known_incidents: DataFrame, label: str
) -> None:
    """Append new rows, quarantining those that reference an incident not yet known at their ``entered_at``."""
    if table.has(label):
        return
    new_df = drop_rare_copies(incoming_df)
    if table.exists():
        new_df = without_match(
            new_df, union_all([table.read(), table.quarantine()]), ["row_id"]
        )
    late_incidents = _late_incidents(incoming_df, known_incidents)
    is_hot = (
        None
        if is_broadcastable(late_incidents)
        else hot_key_test(incoming_df, INCIDENT.key)
    )
    joined_df = apply_with_skew_split(
        new_df,
        is_hot,
        ordinary=lambda df: sparse_lookup(df, [(late_incidents, INCIDENT.key)]),
        hot=lambda df: lookup(
            df, F.broadcast(late_incidents.filter(is_hot)), INCIDENT.key
        ),
    )
    validated_df = add_rejection_reasons(
        joined_df, {"held:incident": f"is_late AND {_ARRIVED_BEFORE_PARENT}"}
    )
    table.write(
        with_verdict(validated_df.drop("known_at", "is_late")), Mode.APPEND, label
    )


def _late_incidents(incoming_df: DataFrame, known_incidents: DataFrame) -> DataFrame:
    """Return incidents that were referenced before they were known. A null ``entered_at`` always counts as early."""
    earliest_entry = F.expr(
        "IF(bool_or(entered_at IS NULL), NULL, min(entered_at)) AS entered_at"
    )
    late_incidents = (
        incoming_df.groupBy(*INCIDENT.key)
        .agg(earliest_entry)
        .join(known_incidents, list(INCIDENT.key), "left")
        .filter(_ARRIVED_BEFORE_PARENT)
    )
    return materialize(
        late_incidents.selectExpr(*INCIDENT.key, "known_at", "true AS is_late")
    )


def release_quarantined_rows(
    table: StoredTable, known_incidents: DataFrame, label: str
) -> None:
    """Move held rows whose incident is now known from the quarantine to the table, in one commit."""
    quarantined_df = table.quarantine()
    is_hot = (
        None
        if is_broadcastable(known_incidents)
        else hot_key_test(quarantined_df, INCIDENT.key)
    )
    joined_df = apply_with_skew_split(
        quarantined_df,
        is_hot,
        ordinary=lambda df: lookup(df, known_incidents, INCIDENT.key),
        hot=lambda df: lookup(
            df, F.broadcast(known_incidents.filter(is_hot)), INCIDENT.key
        ),
    )
    with_release_time_df = joined_df.withColumn(
        "released_at", F.expr("IF(verdict = 'held', known_at, NULL)")
    )
    retried_df = with_release_time_df.withColumn(
        "reasons", F.expr("IF(released_at IS NULL, reasons, '')")
    )
    table.write(with_verdict(retried_df.drop("known_at")), Mode.RETRY, label)
