"""Equipment reports: agent favourites, item usage, and success counts per equipment type.

Dimension tables are deduplicated by keeping the first row per key.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableguard.functions.dates import add_weeks
from tableguard.functions.predicates import all_not_null
from tableguard.model.spec import TableSpec
from tableguard.model.tables import (
    AGENT_EQUIPMENT,
    AGENT_KEY,
    EQUIPMENT,
    EQUIPMENT_TYPE,
    FIELD_AGENT,
    ITEM_KEY,
    MAX_OPERATION_WEEKS,
    OPERATION_KEY,
    TYPE_KEY,
)
from tableguard.operators.joins import distinct_keys, lookup
from tableguard.operators.keys import first_per_key
from tableguard.operators.skew import (
    apply_with_skew_split,
    make_key_partitioner,
    hot_key_test,
)
from tableguard.operators.unions import union_all
from tableguard.plans.operation_rows import (
    SUCCEEDED,
    keep_latest_status,
    read_completed,
    read_operations,
)
from tableguard.sources.files import read_table


def agent_equipment_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each agent's favourite items with their description and, if known, their equipment type."""
    df = distinct_keys(
        read_table(spark, data_dir, AGENT_EQUIPMENT), AGENT_EQUIPMENT.key
    )
    df = lookup(
        df,
        _read_dimension(spark, data_dir, FIELD_AGENT, "specialty"),
        AGENT_KEY,
        "inner",
    )
    df = lookup(
        df,
        _read_dimension(spark, data_dir, EQUIPMENT, "description", *TYPE_KEY),
        ITEM_KEY,
        "inner",
    )
    df = lookup(
        df, _read_dimension(spark, data_dir, EQUIPMENT_TYPE, "type_name"), TYPE_KEY
    )
    return df.select(
        *AGENT_KEY, *ITEM_KEY, "specialty", "description", *TYPE_KEY, "type_name"
    )


def favourite_equipment_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each agent's favourite items, unused favourites, total item uses and uses of favourites."""
    agent_item_key = (*AGENT_KEY, *ITEM_KEY)
    favourites = read_table(spark, data_dir, AGENT_EQUIPMENT).selectExpr(
        *agent_item_key, "false AS is_use"
    )
    uses = read_operations(spark, data_dir).selectExpr(
        *agent_item_key, *OPERATION_KEY, "true AS is_use"
    )
    combined = union_all([favourites, uses]).filter(all_not_null(agent_item_key))
    partition_by_key = make_key_partitioner(combined, agent_item_key)

    def count_uses(df: DataFrame) -> DataFrame:
        grouped = df.distinct().groupBy(*agent_item_key)
        return grouped.agg(
            F.expr("bool_or(NOT is_use) AS is_favourite"),
            F.count_if("is_use").alias("uses"),
        )

    # Few uses are duplicates, so map-side aggregation would hold a whole input split in memory for little gain.
    return (
        apply_with_skew_split(
            combined,
            hot_key_test(combined, agent_item_key),
            ordinary=lambda df: count_uses(partition_by_key(df)),
            hot=count_uses,
        )
        .groupBy(*AGENT_KEY)
        .agg(
            F.expr("count_if(is_favourite) AS n_favourites"),
            F.expr("count_if(uses = 0) AS n_unused"),
            F.expr("sum(uses) AS n_uses"),
            F.expr("sum(IF(is_favourite, uses, 0)) AS n_favourite_uses"),
        )
    )


def equipment_type_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items, completed operations and successful operations per equipment type."""
    types = _read_dimension(
        spark, data_dir, EQUIPMENT_TYPE, "type_name", "row_id AS type_id"
    )
    items = lookup(
        _read_dimension(spark, data_dir, EQUIPMENT, *TYPE_KEY), types, TYPE_KEY, "inner"
    )
    completed = lookup(
        read_completed(spark, data_dir), items.select(*ITEM_KEY, "type_id"), ITEM_KEY
    )
    # Only types in the dimension table get an id, so its size bounds each operation's collect_set.
    usage = (
        completed.groupBy(*OPERATION_KEY)
        .agg(
            F.expr(f"{SUCCEEDED} AS succeeded"),
            F.collect_set("type_id").alias("type_ids"),
        )
        .selectExpr("explode(type_ids) AS type_id", "succeeded")
        .groupBy("type_id")
        .agg(
            F.count("*").alias("n_operations"),
            F.count_if("succeeded").alias("n_successful"),
        )
    )
    return (
        types.join(
            items.groupBy("type_id").agg(F.count("*").alias("n_items")),
            "type_id",
            "left",
        )
        .join(usage, "type_id", "left")
        .drop("type_id")
        .fillna(0)
    )


def equipment_double_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each item's days in use, days double-booked, and date of peak concurrent use.

    An operation uses its items from its start date up to but excluding its latest end date, or for five
    weeks if it has no end date. Completed rows override ongoing ones. Only days on which an item's usage
    changes are sorted, so even a hot item's window partition has at most one row per calendar day.
    """
    version_key = (*OPERATION_KEY, "status")
    uses = (
        read_operations(spark, data_dir)
        .groupBy(*version_key, *ITEM_KEY)
        .agg(F.expr("max(end_date) AS end_date"))
    )
    until_expr = f"coalesce(max(end_date), {add_weeks('start_date', MAX_OPERATION_WEEKS)}) AS until"
    operations = keep_latest_status(
        uses.groupBy(*version_key).agg(F.expr(until_expr))
    ).filter("until > start_date")
    item_window = Window.partitionBy(*ITEM_KEY).orderBy("day")
    return (
        lookup(uses.filter(all_not_null(ITEM_KEY)), operations, version_key, "inner")
        .selectExpr(*ITEM_KEY, "stack(2, start_date, 1, until, -1) AS (day, change)")
        .groupBy(*ITEM_KEY, "day")
        .agg(F.expr("sum(change) AS change"), F.expr("count_if(change > 0) AS started"))
        .withColumns(
            {
                "load": F.sum("change").over(item_window),
                "days": F.datediff(F.lead("day").over(item_window), "day"),
            }
        )
        .groupBy(*ITEM_KEY)
        .agg(
            F.expr("sum(started) AS n_operations"),
            F.expr("sum(IF(load > 0, days, 0)) AS days_used"),
            F.expr("sum(IF(load > 1, days, 0)) AS days_double_booked"),
            F.expr("max(load) AS peak_operations"),
            F.expr("min_by(day, struct(-load, day)) AS peak_date"),
        )
    )


def _read_dimension(
    spark: SparkSession, data_dir: str, spec: TableSpec, *columns: str
) -> DataFrame:
    return first_per_key(read_table(spark, data_dir, spec), spec.key).selectExpr(
        *spec.key, *columns
    )
