"""Row-level filtering of field agent data by user. A user owns every agent registered under their login."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.functions.predicates import all_not_null
from tableguard.model.tables import (
    AGENT_EQUIPMENT,
    AGENT_KEY,
    FIELD_AGENT,
    ITEM_KEY,
    OPERATION_KEY,
    OPERATION_TABLES,
)
from tableguard.operators.joins import distinct_keys, lookup
from tableguard.operators.sieve import sparse_lookup
from tableguard.operators.skew import (
    Transform,
    apply_with_skew_split,
    make_key_partitioner,
    hot_key_test,
)
from tableguard.plans.operation_rows import read_operations
from tableguard.sources.files import has_table, read_table


def own_equipment_rows(
    spark: SparkSession, data_dir: str, *, user: str | None = None
) -> DataFrame:
    """Return the favourite-equipment rows of each user's agents, optionally filtered to ``user``."""
    return _get_user_equipment(spark, data_dir, _read_identities(spark, data_dir, user))


def own_operations_view(
    spark: SparkSession, data_dir: str, *, user: str | None = None
) -> DataFrame:
    """Return the operations that each user's agents took part in, optionally filtered to ``user``.

    Each row has the operation's status, the number of items those agents used, how many of them are the
    user's favourites, and the number of other agents. Also creates the temp views from ``register_user_views``.
    """
    register_user_views(spark, data_dir, user)
    operations = read_operations(spark, data_dir)
    equipment = read_table(spark, data_dir, AGENT_EQUIPMENT)
    summarize = partial(
        _summarize_user_operations,
        equipment=equipment,
        identities=_read_identities(spark, data_dir, user),
    )
    summarize_partitioned = partial(
        summarize, deal=make_key_partitioner(operations, OPERATION_KEY)
    )
    return apply_with_skew_split(
        operations,
        hot_key_test(operations, OPERATION_KEY),
        summarize_partitioned,
        hot=summarize,
    )


def register_user_views(
    spark: SparkSession, data_dir: str, user: str | None = None
) -> list[str]:
    """Register the ``my_operations`` and ``my_equipment`` temp views, skipping any with missing source tables.

    The views are filtered to ``user`` (by default the session user) and are empty for a user with no agents.
    """
    view_definitions = {
        "my_operations": (_get_user_operations, OPERATION_TABLES),
        "my_equipment": (_get_user_equipment, [AGENT_EQUIPMENT]),
    }
    registered_views = []
    for name, (build_view, specs) in view_definitions.items():
        if all(has_table(spark, data_dir, spec) for spec in (FIELD_AGENT, *specs)):
            identities = _read_identities(
                spark, data_dir, F.current_user() if user is None else user
            )
            build_view(spark, data_dir, identities).createOrReplaceTempView(name)
            registered_views.append(name)
    return registered_views


def _read_identities(
    spark: SparkSession, data_dir: str, user: Column | str | None
) -> DataFrame:
    identities = distinct_keys(
        read_table(spark, data_dir, FIELD_AGENT), ("user_name", *AGENT_KEY)
    )
    return identities if user is None else identities.filter(F.col("user_name") == user)


def _get_user_equipment(
    spark: SparkSession, data_dir: str, identities: DataFrame
) -> DataFrame:
    user_equipment = lookup(
        read_table(spark, data_dir, AGENT_EQUIPMENT), identities, AGENT_KEY, "inner"
    )
    return user_equipment.select("user_name", *AGENT_EQUIPMENT.columns).distinct()


def _get_user_operations(
    spark: SparkSession, data_dir: str, identities: DataFrame
) -> DataFrame:
    return _summarize_user_operations(
        read_operations(spark, data_dir),
        read_table(spark, data_dir, AGENT_EQUIPMENT),
        identities,
    )


def _summarize_user_operations(
    rows: DataFrame,
    equipment: DataFrame,
    identities: DataFrame,
    deal: Transform | None = None,
) -> DataFrame:
    """Aggregate to one row per user and operation.

    If given, ``deal`` repartitions by operation, and distinct items and agents are counted with ``collect_set``
    within each partition. Without it, operations of any size are supported, but Spark expands each row once
    per distinct count and shuffles the expanded rows twice.
    """

    def count_distinct(*columns: str) -> Column:
        if deal is None:
            return F.count_distinct(*columns)
        return F.expr(
            f"bigint(size(collect_set(IF({all_not_null(columns)}, struct({', '.join(columns)}), NULL))))"
        )

    user_item_key = ("user_name", *ITEM_KEY)
    user_equipment = lookup(equipment, identities, AGENT_KEY, "inner")
    favourites = distinct_keys(user_equipment, user_item_key).selectExpr(
        "*", "true AS is_favourite"
    )
    user_rows = lookup(
        rows.filter(all_not_null(AGENT_KEY)), identities, AGENT_KEY, "inner"
    )
    user_rows = sparse_lookup(user_rows, [(favourites, user_item_key)])
    if deal:
        rows, user_rows = deal(rows), deal(user_rows)
    user_stats = user_rows.groupBy(*OPERATION_KEY, "user_name").agg(
        count_distinct(*ITEM_KEY).alias("n_items"),
        count_distinct(*ITEM_KEY, "is_favourite").alias("n_favourite_items"),
        count_distinct(*AGENT_KEY).alias("n_own_agents"),
    )
    operation_stats = rows.groupBy(*OPERATION_KEY).agg(
        F.expr("min(status) AS status"), count_distinct(*AGENT_KEY).alias("crew")
    )
    joined = (
        user_stats.join(operation_stats, list(OPERATION_KEY))
        if deal
        else lookup(user_stats, operation_stats, OPERATION_KEY, "inner")
    )
    return joined.selectExpr(
        "user_name",
        *OPERATION_KEY,
        "status",
        "n_items",
        "n_favourite_items",
        "crew - n_own_agents AS n_teammates",
    )
