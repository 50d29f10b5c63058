"""Apply a single salary raise call, or replay a history of calls interleaved with individual changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableguard.functions.numbers import add_percent, apply_raise_if_below
from tableguard.functions.predicates import in_range
from tableguard.operators.joins import lookup
from tableguard.operators.ordering import with_preceding_counts
from tableguard.operators.unions import union_all
from tableguard.scratch import materialize

# Maximum raise calls per page. Each page is a single row, joined to every employee it applies to.
CALLS_PER_PASS = 20_000

_RAISE_APPLIES = (
    "pay.salary < call.below"
    f" AND {in_range(add_percent('pay.salary', 'call.percent'), -(2**31), 2**31 - 1)}"
)
_COMPOUNDED_SALARY = f"""
    aggregate(
        slice(coalesce(calls, array()), int(next_call - page_start) + 1, int(played_to - next_call)),
        named_struct('salary', salary, 'n_raises', n_raises),
        (pay, call) -> IF(
            {_RAISE_APPLIES},
            named_struct('salary', {add_percent("pay.salary", "call.percent")}, 'n_raises', pay.n_raises + 1),
            pay))
"""


def raise_salaries(employees: DataFrame, percent: int, threshold: int) -> DataFrame:
    """Raise every salary strictly below ``threshold``, and add ``old_salary`` and ``raised``.

    Null salaries stay null, and the result is not validated against the pay scale.
    """
    return employees.withColumns(
        {
            "salary": F.expr(apply_raise_if_below("salary", percent, threshold)),
            "old_salary": F.expr("CAST(salary AS BIGINT)"),
            "raised": F.expr(f"(salary < {threshold:d}) IS TRUE"),
        }
    )


def replay_salaries(
    changes: DataFrame,
    calls: DataFrame,
    key: Sequence[str],
    calls_per_pass: int = CALLS_PER_PASS,
) -> DataFrame:
    """Replay salary changes and raise calls in ``row_id`` order.

    Args:
        changes: ``row_id``, the key and the ``salary`` that was set, including starting salaries.
        calls: ``row_id``, ``percent`` and ``below``. A call applies to every employee whose salary
            at that point is under its threshold, unless the result would overflow 32 bits.
        key: The columns that identify an employee.
        calls_per_pass: Maximum calls per pass. Longer histories take several passes and are never truncated.

    Returns:
        One row per key, with the final ``salary`` and ``n_raises``, the number of raises applied.

    Raises compound and each result is an integer, so they must be applied sequentially. However, a
    change overwrites the previous salary, which makes the segments between changes independent.
    Segments are computed in parallel, each joined to one page of calls per pass.
    """
    changes = changes.selectExpr(
        "row_id", *key, "CAST(salary AS BIGINT) AS salary", "false AS is_call"
    )
    calls = calls.selectExpr("row_id", "percent", "below", "true AS is_call")
    history = with_preceding_counts(
        union_all([changes, calls]), {"next_call": "is_call"}, "row_id"
    )
    n_calls = history.filter("is_call").count()
    page_start = F.expr(f"next_call - next_call % {calls_per_pass} AS page_start")
    page_calls = F.expr(
        "sort_array(collect_list(struct(next_call, percent, below))) AS calls"
    )
    pages = history.filter("is_call").groupBy(page_start).agg(page_calls)

    def apply_next_page(segments: DataFrame) -> DataFrame:
        return (
            lookup(segments.select("*", page_start), pages, ["page_start"])
            .selectExpr(
                "*", f"least(end_call, page_start + {calls_per_pass}) AS played_to"
            )
            .selectExpr(
                *key,
                "end_call",
                "is_last",
                "played_to",
                f"inline(array({_COMPOUNDED_SALARY}))",
            )
            .withColumnRenamed("played_to", "next_call")
        )

    # Only an employee's latest change between two calls affects the result.
    next_change = F.lead("next_call").over(
        Window.partitionBy(*key).orderBy("next_call")
    )
    segments = (
        history.filter("NOT is_call")
        .groupBy(*key, "next_call")
        .agg(F.expr("max_by(salary, row_id) AS salary"), F.expr("sum(0) AS n_raises"))
        .withColumns(
            {
                "end_call": F.coalesce(next_change, F.lit(n_calls)),
                "is_last": next_change.isNull(),
            }
        )
    )
    completed = []
    if n_calls > calls_per_pass:
        pages = materialize(pages)
        while not segments.isEmpty():
            replayed = materialize(apply_next_page(segments))
            completed.append(replayed.filter("next_call = end_call"))
            segments = replayed.filter("next_call < end_call")
    return (
        union_all([*completed, apply_next_page(segments)])
        .groupBy(*key)
        .agg(
            F.max_by("salary", "is_last").alias("salary"),
            F.sum("n_raises").alias("n_raises"),
        )
    )
