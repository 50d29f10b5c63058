"""Jobs that profile raw tables before a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.functions.predicates import all_not_null, any_null, any_of, literal
from tableguard.functions.text import concat_parts
from tableguard.model.spec import Key, TableSpec
from tableguard.model.tables import (
    AGENT_KEY,
    INCIDENT_KEY,
    ITEM_KEY,
    LEADER_KEY,
    MODEL,
    OPERATION_COMPLETED,
)
from tableguard.operators.sieve import sparse_join
from tableguard.operators.sketches import (
    count_rows_and_hashes,
    find_heavy_hitters,
    hash_columns_sql,
)
from tableguard.operators.skew import (
    apply_with_skew_split,
    make_key_partitioner,
    hot_key_test,
)
from tableguard.operators.unions import (
    union_all,
    union_table_results,
    table_placeholders,
)
from tableguard.scratch import materialize
from tableguard.sources.files import read_table, read_tables

_ROW_KEY = ("table_name", "row_id")
_VIOLATION_KINDS = ("limit", "missing", "check", "orphan", "repeated")
_FOREIGN_KEYS = {
    "incident": INCIDENT_KEY,
    "item": ITEM_KEY,
    "agent": AGENT_KEY,
    "leader": LEADER_KEY,
}


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each table, count the rows with each kind of violation and the rows with none.

    Unlike a load, this applies no repairs and evaluates each kind independently. A row may count under
    several kinds, and an invalid row still takes part in duplicate detection and still serves as a parent.

    Two scans of the key columns find the few keys that are referenced but missing, or are duplicated,
    and the affected rows. A final scan checks the values, and only IDs and flags are shuffled.
    """
    tables = read_tables(spark, data_dir, MODEL)
    unique_key_cols = [
        f"held_{i}" for i in range(max(len(spec.keys) for spec in MODEL))
    ]
    foreign_key_cols = [
        f"named_{i}" for i in range(max(len(spec.parents) for spec in MODEL))
    ]

    def select_flags_and_hashes(spec: TableSpec) -> DataFrame:
        return tables[spec.name].selectExpr(
            "row_id",
            f"{any_of(field.over_limit for field in spec.limited_fields)} IS TRUE AS has_limit",
            f"{any_null(spec.not_null)} AS has_missing",
            f"{any_of(check.fails for check in spec.checks)} IS TRUE AS has_check",
            *(
                f"{_key_hash_sql(spec, key)} AS {column}"
                for column, key in zip(unique_key_cols, spec.keys.values())
            ),
            *(
                f"{_key_hash_sql(parent, parent.key)} AS {column}"
                for column, parent in zip(foreign_key_cols, spec.parents)
            ),
        )

    profiled_df = union_table_results(MODEL, select_flags_and_hashes)
    stack_args = [f"{column}, row_id" for column in unique_key_cols] + [
        f"{column}, bigint(NULL)" for column in foreign_key_cols
    ]
    key_occurrences = profiled_df.selectExpr(
        "table_name",
        "row_id",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (digest, holder)",
    )
    flags = union_all(
        [
            profiled_df.drop(*unique_key_cols, *foreign_key_cols),
            _find_key_violations(key_occurrences),
        ]
    )
    partition_by_key = make_key_partitioner(profiled_df, _ROW_KEY)
    # IDs and flags compress so well that partitions sized by bytes would put millions of rows in each task.
    row_violations = apply_with_skew_split(
        flags,
        hot_key_test(profiled_df, _ROW_KEY),
        lambda df: _aggregate_violations_per_row(partition_by_key(df)),
        hot=_aggregate_violations_per_row,
    )
    return (
        union_all([row_violations, table_placeholders(spark, MODEL)])
        .groupBy("table_name")
        .agg(
            F.expr("count(row_id) AS n_rows"),
            *(F.expr(f"count_if(has_{kind}) AS n_{kind}") for kind in _VIOLATION_KINDS),
            F.expr(
                f"count(row_id) FILTER (WHERE NOT {any_of(f'has_{kind}' for kind in _VIOLATION_KINDS)}) AS n_clean"
            ),
        )
    )


def _aggregate_violations_per_row(flags: DataFrame) -> DataFrame:
    return flags.groupBy(*_ROW_KEY).agg(
        *(
            F.expr(f"bool_or(has_{kind} IS TRUE) AS has_{kind}")
            for kind in _VIOLATION_KINDS
        )
    )


def _find_key_violations(key_occurrences: DataFrame) -> DataFrame:
    """Find key occurrences that make their row an orphan or a duplicate. A null ``holder`` marks a foreign key."""
    key_occurrences = (
        key_occurrences.filter("digest IS NOT NULL")
        .selectExpr("*", "digest.*", "holder IS NULL AS is_reference")
        .drop("digest")
    )
    violating_keys = materialize(
        key_occurrences.groupBy("low", "high")
        .agg(
            F.expr("min(holder) AS first_holder"), F.expr("max(holder) AS last_holder")
        )
        .filter("first_holder IS NULL OR first_holder < last_holder")
        .selectExpr(
            "low", "high", "first_holder IS NULL AS is_reference", "first_holder"
        )
    )
    return materialize(
        sparse_join(key_occurrences, violating_keys, ["low", "high", "is_reference"])
        .filter("is_reference OR first_holder < holder")
        .selectExpr(
            "table_name",
            "row_id",
            "is_reference AS has_orphan",
            "NOT is_reference AS has_repeated",
        )
    )


def _key_hash_sql(spec: TableSpec, key: Key) -> str:
    """Return SQL for a 128-bit key hash, wide enough to make collisions negligible. Null if any key column is null."""
    columns = ", ".join(key)
    hash_exprs = (
        f"xxhash64({literal(f'{half} {spec.name} {columns}')}, {columns}) AS {half}"
        for half in ("low", "high")
    )
    return f"IF({all_not_null(key)}, struct({', '.join(hash_exprs)}), NULL)"


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each table's distinct key count in one scan, to size a load and gauge duplication."""

    def read_key_hashes(spec: TableSpec) -> DataFrame:
        return read_table(spark, data_dir, spec).selectExpr(
            "row_id", f"{hash_columns_sql(spec.key)} AS digest"
        )

    counts = count_rows_and_hashes(
        union_all(
            [
                union_table_results(MODEL, read_key_hashes),
                table_placeholders(spark, MODEL),
            ]
        ),
        "table_name",
    )
    return counts.withColumnsRenamed(
        {"n_digests": "n_keyed", "approx_distinct": "approx_keys"}
    )


def approx_heavy_references(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find the incidents, items, agents and leaders referenced by at least ``share`` of the completed rows."""
    references = {kind: concat_parts(key) for kind, key in _FOREIGN_KEYS.items()}
    heavy_hitters = find_heavy_hitters(
        read_table(spark, data_dir, OPERATION_COMPLETED), references, share
    )
    return heavy_hitters.selectExpr(
        "kind AS ref_kind", "value AS ref_key", "approx_rows"
    )
