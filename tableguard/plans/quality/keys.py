"""Cross-row checks for key uniqueness, referential integrity and near-duplicate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.functions.predicates import any_null, literal
from tableguard.functions.text import normalize_text
from tableguard.model.tables import FINAL_REPORT, INCIDENT, MODEL, OPERATION_TABLES
from tableguard.operators.checks import (
    find_duplicate_key_rows,
    find_duplicate_key_rows_by_table,
    find_orphans,
    find_orphans_by_table,
)
from tableguard.operators.joins import lookup
from tableguard.operators.keys import drop_copies, find_conflict_candidates_any_key
from tableguard.operators.tangles import assign_connected_components
from tableguard.operators.unions import union_all, union_table_results
from tableguard.sources.files import read_table, read_tables

_NORMALIZED_NAME = f"{normalize_text('incident_name')} AS folded_name"


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose primary key contains a null or is duplicated. Every row with a duplicated key is listed."""
    tables = read_tables(spark, data_dir, MODEL)
    null_key_rows = union_table_results(
        MODEL,
        lambda spec: tables[spec.name].filter(any_null(spec.key)).selectExpr("row_id"),
    )
    duplicates = find_duplicate_key_rows_by_table(
        tables, [(spec.name, spec.key) for spec in MODEL]
    )
    return union_all(
        [
            null_key_rows.distinct().selectExpr("*", "'null_key' AS problem"),
            duplicates.selectExpr("*", "'repeated' AS problem"),
        ]
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents that share a number. A single name suggests a resubmission; several suggest a reused number."""
    incidents = read_table(spark, data_dir, INCIDENT)
    duplicates = find_duplicate_key_rows(
        incidents,
        ["incident_no"],
        "incident_name",
        n_names="count(DISTINCT incident_name)",
    )
    return duplicates.select(
        "row_id", "incident_no", "incident_name", "n_holders", "n_names"
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values in the model with no matching parent row. Invalid parent rows still count as matches."""
    return find_orphans_by_table(read_tables(spark, data_dir, MODEL), MODEL).distinct()


def check_key_ignoring_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incident names that would collide in a database that ignores case and trailing spaces."""
    named_incidents = read_table(spark, data_dir, INCIDENT).filter(
        "incident_name IS NOT NULL"
    )
    spellings = (
        drop_copies(named_incidents, "incident_name")
        .groupBy("incident_name")
        .agg(F.count("*").alias("n_rows"))
        .selectExpr("*", _NORMALIZED_NAME)
    )
    collisions = _group_spellings_by_normalized_name(named_incidents).filter(
        "has_variants"
    )
    return lookup(spellings, collisions, ["folded_name"], "inner").select(
        "incident_name", "folded_name", "n_rows", "first_spelling"
    )


def missing_parent_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unknown incident names with their orphaned row counts and a suggested existing spelling, if any."""
    incidents = read_table(spark, data_dir, INCIDENT)
    references = union_table_results(
        (*OPERATION_TABLES, FINAL_REPORT),
        lambda spec: read_table(spark, data_dir, spec).select(
            "row_id", "incident_name"
        ),
    )
    is_report = f"table_name = {literal(FINAL_REPORT.name)}"
    orphan_counts = (
        find_orphans(references, incidents, INCIDENT.key)
        .distinct()
        .groupBy("incident_name")
        .agg(
            F.expr(f"count_if(NOT {is_report}) AS n_operation_rows"),
            F.expr(f"count_if({is_report}) AS n_report_rows"),
        )
    )
    suggestions = lookup(
        orphan_counts.selectExpr("*", _NORMALIZED_NAME),
        _group_spellings_by_normalized_name(incidents),
        ["folded_name"],
    )
    return suggestions.selectExpr(
        *orphan_counts.columns, "first_spelling AS suggested_name"
    )


def incident_conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group incident rows into connected components by shared name or number, so each can be resolved as one case.

    A group is identified by its lowest ``row_id``. Rows without conflicts are excluded.
    """
    incidents = read_table(spark, data_dir, INCIDENT).select(
        "row_id", "incident_name", "incident_no"
    )
    keys = list(INCIDENT.keys.values())
    members = assign_connected_components(
        find_conflict_candidates_any_key(incidents, keys), keys
    ).select("row_id", "tangle")
    groups = members.groupBy("tangle").agg(
        F.min("row_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup(members, groups.filter("group_size > 1"), ["tangle"], "inner").drop(
        "tangle"
    )


def _group_spellings_by_normalized_name(incidents: DataFrame) -> DataFrame:
    return incidents.groupBy(F.expr(_NORMALIZED_NAME)).agg(
        F.expr("min_by(incident_name, row_id) AS first_spelling"),
        F.expr("min(incident_name) != max(incident_name) AS has_variants"),
    )
