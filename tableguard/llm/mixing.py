"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its
source's cumulative word count divided by the source's target. Sorting by that time interleaves the
sources in their target proportions throughout the mix, so it can simply be truncated at the budget.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableguard.llm.corpus import (
    DOC_ID,
    TEXT,
    WORD,
    select_kept_documents,
    get_shuffle_partitions,
)
from tableguard.llm.totals import uniform_hash, with_running_total
from tableguard.operators.joins import lookup
from tableguard.operators.ordering import with_row_number
from tableguard.scratch import materialize

# Maps a source's name and index (0-based, ordered by code point, nulls last) to its weight.
WeightFunction = Callable[[Column, Column], Column]

# Null-safe join key: never null, but keeps the null source distinct from all others.
_SOURCE_KEY = "coalesce(concat('=', source), '') AS source_key"


def weight_by_name(
    weights: Mapping[str, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. Unlisted sources, including the null source, get ``default``."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("weights must not be negative")

    def get_weight(source: Column, _: Column) -> Column:
        cases = (
            F.when(source == name, float(weight)) for name, weight in weights.items()
        )
        return F.coalesce(*cases, F.lit(float(default)))

    return get_weight


def weight_round_robin(weights: Sequence[float]) -> WeightFunction:
    """Assign weights to sources in round-robin order."""
    if min(weights) < 0:
        raise ValueError("weights must not be negative")
    return lambda _, index: F.get(
        F.lit([float(weight) for weight in weights]), (index % len(weights)).cast("int")
    )


@dataclass(frozen=True)
class Mix:
    """The candidate documents and the order in which they are sampled."""

    # doc_id, source, size, source_size and target: one row per document.
    offered: DataFrame
    # position (1-based, contiguous), doc_id, epoch (0-based), size and finish: one row each time a document is sampled.
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return every candidate document with ``taken``, its sampled word count including repeats."""
        sampled_words = self.schedule.groupBy("doc_id").agg(
            F.expr("sum(size) AS taken")
        )
        return self.offered.join(sampled_words, "doc_id", "left").fillna(0, ["taken"])

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the sampled documents with all their columns, in schedule order and including repeats.

        Positions are contiguous, so range partition bounds are known without a sampling pass over the texts.
        """
        deduplicated = select_kept_documents(
            docs, docs.selectExpr(DOC_ID, "true AS kept")
        )
        sampled = (
            deduplicated.selectExpr(DOC_ID, "struct(*) AS doc")
            .join(self.schedule, "doc_id")
            .select("position", "doc")
        )
        num_partitions = get_shuffle_partitions(docs)
        partition_id = F.expr(
            f"CAST((position - 1) * {num_partitions} div {max(self.schedule.count(), 1)} AS INT)"
        )
        return (
            sampled.repartitionById(num_partitions, partition_id)
            .sortWithinPartitions("position")
            .select("doc.*")
        )


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> Mix:
    """Schedule whole documents up to a budget of ``budget_share`` times the corpus word count.

    The budget is allocated by weight. Each source is capped at ``max_epochs`` times its own word count,
    and any excess is redistributed to the other sources. The result depends only on the rows and ``seed``.

    Null is treated as a regular source. Null or blank texts have no words and are never sampled, nor are
    sources with weight 0. Long texts are never truncated. Ties in finish time are broken by id. Rows are
    deduplicated by id, using the largest word count as the document's size. Rows with a null id are
    dropped, other columns are not read, and an empty table produces an empty mix.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be at least 1"
        )
    doc_sizes = materialize(
        docs.filter("doc_id IS NOT NULL")
        .selectExpr(
            DOC_ID,
            f"CAST(regexp_count({TEXT}, {WORD}) AS BIGINT) AS size",
            "CAST(source AS STRING) AS source",
        )
        .groupBy("doc_id")
        .agg(F.expr("max(struct(size, source)) AS doc"))
        .select("doc_id", "doc.*")
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.expr("sum(size) AS source_size"))
    ranked = with_row_number(source_sizes, "source IS NULL", "source", name="source_no")
    sources = materialize(
        ranked.withColumn("weight", weight_fn(F.col("source"), F.col("source_no") - 1))
    )
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = _allocate_budget(sources, budget, max_epochs).selectExpr(
        _SOURCE_KEY, "source_no", "source_size", "target"
    )
    candidates = lookup(
        doc_sizes.selectExpr("*", _SOURCE_KEY), targets, ["source_key"], "inner"
    )
    schedule = _truncate_to_budget(
        _compute_finish_times(candidates, max_epochs, seed), budget
    )
    return Mix(
        candidates.select("doc_id", "source", "size", "source_size", "target"), schedule
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate by water-filling: raise the words per unit of weight until uncapped sources use the remaining budget."""
    weight = F.col("weight")
    capacity = F.col("source_size") * max_epochs
    level = 0.0
    while True:
        is_capped = weight * level >= capacity
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, capacity)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_level = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn(
                "target", F.least(weight * level, capacity.cast("double"))
            )
        level = next_level


def _compute_finish_times(offered: DataFrame, max_epochs: int, seed: int) -> DataFrame:
    queued = offered.filter("size > 0 AND target > 0").selectExpr(
        "doc_id",
        "source_no",
        "size",
        "target",
        f"explode(sequence(0, {max_epochs - 1})) AS epoch",
    )
    sort_key = f"((epoch + {uniform_hash('doc_id', 'epoch', seed)}) / {max_epochs})"
    running_totals = with_running_total(
        queued, "served", "size", sort_key, ties=["epoch", "doc_id"], by=["source_no"]
    )
    return running_totals.selectExpr(
        "doc_id", "epoch", "size", "served / target AS finish"
    )


def _truncate_to_budget(finish_times: DataFrame, budget: float) -> DataFrame:
    """Range-sort by finish time and keep the longest prefix that fits the budget."""
    ordered = materialize(
        with_row_number(finish_times, "finish", "doc_id", "epoch", name="position")
    )
    running_totals = with_running_total(
        ordered, "so_far", "size", f"(position / {max(ordered.count(), 1)})"
    )
    last_position = (
        running_totals.filter(F.col("so_far") <= budget)
        .agg(F.max("position"))
        .first()[0]
    )
    return ordered.filter(F.col("position") <= (last_position or 0))
