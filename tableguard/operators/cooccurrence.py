"""Pairwise co-occurrence within groups: the sparse product of a membership matrix with its transpose."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableguard.operators.joins import distinct_keys, lookup
from tableguard.operators.skew import apply_with_skew_split, hot_key_test

# Approximate row count at which a group is split into tiles, and approximate members per tile side.
LARGE_GROUP_ROWS = 1000
TILE_MEMBERS = 128


def sum_cooccurrence_weights(
    rows: DataFrame,
    group_key: Sequence[str],
    weights: Mapping[str, str],
    large_group_rows: int = LARGE_GROUP_ROWS,
    tile_members: int = TILE_MEMBERS,
) -> DataFrame:
    """For each pair of members, sum the weights of the groups that contain both.

    Args:
        rows: Rows with a non-null group key and a ``member``, which may be duplicated or null.
        group_key: The columns that identify a group.
        weights: SQL aggregates over a group's rows, keyed by output column name.
        large_group_rows: The row count at which a group is split across tasks.
        tile_members: The approximate number of members along each side of a tile.

    Returns:
        One row per co-occurring pair (``first`` < ``second``), with the summed weights.

    A small group is a single tile of the matrix; a large one is split into tiles processed in
    parallel. Each tile's pairs feed directly into partial aggregation, so only memberships and
    partial sums are shuffled, never a row per group and pair.
    """
    weight_aggs = [F.expr(aggregate).alias(name) for name, aggregate in weights.items()]

    def tile_small_groups(subset: DataFrame) -> DataFrame:
        grouped = subset.groupBy(*group_key).agg(
            *weight_aggs, F.collect_set("member").alias("across")
        )
        return grouped.selectExpr(
            *weights, "true AS on_diagonal", "across", "across AS down"
        )

    def tile_large_groups(subset: DataFrame) -> DataFrame:
        n_buckets = F.expr(
            f"CAST(ceil(count(DISTINCT member) / {tile_members}) AS INT) AS strips"
        )
        return (
            lookup(
                distinct_keys(subset, (*group_key, "member")),
                subset.groupBy(*group_key).agg(*weight_aggs, n_buckets),
                group_key,
            )
            .selectExpr(
                "*",
                "pmod(hash(member), strips) AS strip",
                "explode(sequence(0, strips - 1)) AS facing",
            )
            .selectExpr(
                "*", "least(strip, facing) AS low", "greatest(strip, facing) AS high"
            )
            # Tiles are small but compute-heavy, so AQE must not coalesce their partitions.
            .repartition(
                subset.sparkSession.sparkContext.defaultParallelism,
                *group_key,
                "low",
                "high",
            )
            .groupBy(*group_key, *weights, "low", "high")
            .agg(
                F.expr("collect_list(member) FILTER (WHERE strip = low) AS across"),
                F.expr("collect_list(member) FILTER (WHERE strip = high) AS down"),
            )
            .selectExpr(*weights, "low = high AS on_diagonal", "across", "down")
        )

    return (
        apply_with_skew_split(
            rows,
            hot_key_test(rows, group_key, large_group_rows),
            tile_small_groups,
            tile_large_groups,
        )
        .selectExpr("*", "explode(across) AS one")
        .selectExpr("*", "explode(down) AS other")
        .filter("NOT on_diagonal OR one < other")
        .selectExpr(
            "least(one, other) AS first", "greatest(one, other) AS second", *weights
        )
        .groupBy("first", "second")
        .agg(*(F.sum(weight).alias(weight) for weight in weights))
    )
