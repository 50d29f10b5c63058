"""Recommend new favourite items for each agent.

An item's score estimates the probability that the agent would favour it, from two signals learned
across all agents: how much each successful use adds to the odds of being a favourite, and how
popular the item is among the agent's peers. The result is the exact top-k over the whole catalogue,
computed without cross joining agents and items.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableguard.functions.predicates import all_not_null
from tableguard.functions.text import normalize_text
from tableguard.model.tables import (
    AGENT_EQUIPMENT,
    AGENT_KEY,
    EQUIPMENT,
    FIELD_AGENT,
    ITEM_KEY,
    OPERATION_COMPLETED,
    OPERATION_KEY,
)
from tableguard.operators.joins import distinct_keys, lookup, with_match, without_match
from tableguard.operators.keys import first_per_key
from tableguard.operators.ordering import with_row_number
from tableguard.operators.unions import union_all
from tableguard.plans.operation_rows import HAS_OPERATION_KEY, SUCCEEDED
from tableguard.scratch import materialize
from tableguard.sources.files import read_table

_AGENT_ITEM_KEY = (*AGENT_KEY, *ITEM_KEY)
# Weight of global popularity relative to popularity among agents with the same specialty.
_GLOBAL_GROUP_WEIGHT = 0.25


def recommend_equipment(
    spark: SparkSession, data_dir: str, *, per_agent: int = 5
) -> DataFrame:
    """Recommend the top-scoring registered items to each registered agent, excluding existing favourites.

    Returns the recommendations with their ``rank``, ``score`` and main ``basis``: ``own_use``,
    ``specialty`` or ``everyone``. An agent gets fewer than ``per_agent`` only if the catalogue is exhausted.
    """
    tables = (FIELD_AGENT, EQUIPMENT, AGENT_EQUIPMENT, OPERATION_COMPLETED)
    return suggest_items(
        *(read_table(spark, data_dir, spec) for spec in tables), per_agent=per_agent
    )


def suggest_items(
    agents: DataFrame,
    equipment: DataFrame,
    favourites: DataFrame,
    completed: DataFrame,
    per_agent: int = 5,
) -> DataFrame:
    """Compute recommendations from the given DataFrames, for example with some favourites held out."""
    memberships = _peer_groups(agents)
    interactions = materialize(
        _build_interactions(agents, equipment, favourites, completed)
    )
    interest_scores = _add_interest_scores(interactions)
    rankings = materialize(
        _rank_items_by_peer_group(interest_scores, memberships, equipment, per_agent)
    )

    used_items = interest_scores.filter("NOT is_favourite").selectExpr(
        *_AGENT_ITEM_KEY, "interest AS own_use"
    )
    used_items = lookup(
        lookup(used_items, memberships, AGENT_KEY), rankings, ("peers", *ITEM_KEY)
    )
    favourite_items = interactions.filter("is_favourite")
    candidates = union_all(
        [
            used_items,
            _select_top_candidates(rankings, memberships, favourite_items, per_agent),
        ]
    )

    rank_window = Window.partitionBy(*AGENT_KEY).orderBy(F.desc("score"), *ITEM_KEY)
    return (
        candidates.groupBy(*_AGENT_ITEM_KEY)
        .agg(
            F.expr("coalesce(max(own_use), 0) AS own_use"),
            F.expr("coalesce(max(appeal), 0) AS appeal"),
            F.expr("max_by(peers = 'everyone', appeal) AS from_everyone"),
        )
        .withColumn("score", F.expr("own_use + (1 - own_use) * appeal"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(f"rank <= {per_agent:d}")
        .selectExpr(
            *AGENT_KEY,
            "rank",
            *ITEM_KEY,
            "score",
            "IF(own_use > appeal, 'own_use', IF(from_everyone, 'everyone', 'specialty')) AS basis",
        )
    )


def _peer_groups(agents: DataFrame) -> DataFrame:
    """Return each agent's ``peers`` groups: the global group and their specialty group, if any."""
    groups_sql = f"explode(array('everyone', 'specialty ' || {normalize_text('specialty')})) AS peers"
    return (
        first_per_key(agents, AGENT_KEY)
        .selectExpr(*AGENT_KEY, groups_sql)
        .filter("peers IS NOT NULL")
    )


def _build_interactions(
    agents: DataFrame, equipment: DataFrame, favourites: DataFrame, completed: DataFrame
) -> DataFrame:
    """Return one row per registered agent and item they favour or have used in a successful operation."""
    favourite_items = distinct_keys(favourites, _AGENT_ITEM_KEY).selectExpr(
        *_AGENT_ITEM_KEY, "false AS is_use"
    )
    uses = (
        completed.filter(HAS_OPERATION_KEY)
        .groupBy(*OPERATION_COMPLETED.key)
        .agg(F.expr("min(success) AS success"))
    )
    successful_operations = (
        uses.groupBy(*OPERATION_KEY)
        .agg(F.expr(f"{SUCCEEDED} AS is_use"))
        .filter("is_use")
    )
    used_items = (
        lookup(uses, successful_operations, OPERATION_KEY, "inner")
        .filter(all_not_null(_AGENT_ITEM_KEY))
        .select(*favourite_items.columns)
    )
    interactions = (
        union_all([favourite_items, used_items])
        .groupBy(*_AGENT_ITEM_KEY)
        .agg(
            F.expr("bool_or(NOT is_use) AS is_favourite"),
            F.expr("count_if(is_use) AS uses"),
        )
    )
    return with_match(with_match(interactions, agents, AGENT_KEY), equipment, ITEM_KEY)


def _add_interest_scores(interactions: DataFrame) -> DataFrame:
    """Add ``interest``: 1 for a favourite, otherwise a probability whose odds are proportional to the use count.

    The score is a decimal so that its sums, and therefore tie ordering, are deterministic across runs.
    """
    uses_for_even_odds = interactions.selectExpr(
        "(coalesce(sum(uses) FILTER (WHERE NOT is_favourite), 0) + 1) / (count_if(is_favourite AND uses > 0) + 1)"
    ).first()[0]
    probability_sql = (
        f"CAST(uses / (uses + double({uses_for_even_odds})) AS DECIMAL(16, 15))"
    )
    return interactions.selectExpr(
        "*", f"IF(is_favourite, 1, {probability_sql}) AS interest"
    )


def _rank_items_by_peer_group(
    interest_scores: DataFrame, memberships: DataFrame, equipment: DataFrame, top_k: int
) -> DataFrame:
    """Rank each peer group's items by descending ``appeal``, assigning consecutive ``position`` numbers.

    The global ranking is padded with the first cold-start items (those with no interactions). They are
    new to every agent, so ``top_k`` of them are enough.
    """
    cold_start_items = (
        without_match(distinct_keys(equipment, ITEM_KEY), interest_scores, ITEM_KEY)
        .orderBy(*ITEM_KEY)
        .limit(top_k)
    )
    fallback_items = cold_start_items.selectExpr(
        "*", "'everyone' AS peers", "0 AS interest"
    )
    totals = (
        union_all(
            [
                lookup(interest_scores, memberships, AGENT_KEY).select(
                    *fallback_items.columns
                ),
                fallback_items,
            ]
        )
        .groupBy("peers", *ITEM_KEY)
        .agg(F.expr("double(sum(interest)) AS total"))
    )
    group_sizes = memberships.groupBy("peers").agg(F.count("*").alias("n_peers"))
    appeal_sql = f"IF(peers = 'everyone', {_GLOBAL_GROUP_WEIGHT}, 1) * total / (n_peers + 1) AS appeal"
    item_scores = lookup(totals, group_sizes, ["peers"]).selectExpr(
        "peers", *ITEM_KEY, appeal_sql
    )
    return with_row_number(item_scores, "peers", "-appeal", *ITEM_KEY, name="position")


def _select_top_candidates(
    rankings: DataFrame, memberships: DataFrame, favourite_items: DataFrame, top_k: int
) -> DataFrame:
    """Return at least the ``top_k`` highest-ranked non-favourite items for each agent and peer group.

    Each such item is within ``top_k`` positions of the top of the ranking or of one of the agent's
    favourites, so only those positions are looked up, regardless of how many favourites the agent has.
    """
    group_offsets = lookup(
        memberships,
        rankings.groupBy("peers").agg(F.expr("min(position) - 1 AS top")),
        ["peers"],
        "inner",
    )
    favourite_counts = favourite_items.groupBy(*AGENT_KEY).agg(
        F.count("*").alias("n_favourites")
    )
    search_bounds = group_offsets.join(favourite_counts, list(AGENT_KEY))
    ranked_favourites = lookup(
        lookup(
            favourite_items.select(*_AGENT_ITEM_KEY), search_bounds, AGENT_KEY, "inner"
        ),
        rankings,
        ("peers", *ITEM_KEY),
        "inner",
    )
    start_positions = union_all(
        [
            group_offsets.selectExpr(*AGENT_KEY, "peers", "top AS position"),
            ranked_favourites.filter(
                f"position < top + n_favourites + {top_k:d}"
            ).select(*AGENT_KEY, "peers", "position"),
        ]
    )
    candidate_positions = start_positions.withColumn(
        "position", F.expr(f"explode(sequence(position + 1, position + {top_k:d}))")
    )
    return without_match(
        lookup(candidate_positions, rankings, ["peers", "position"], "inner"),
        favourite_items,
        _AGENT_ITEM_KEY,
    )
