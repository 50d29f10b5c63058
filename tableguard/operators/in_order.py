"""Sequential validation for the few requests that cannot be validated in bulk.

Two kinds of update depend on the outcome of earlier requests: a partial update of a composite foreign
key, and an update of a unique column, which frees the old value. Requests that can affect one another
form a *chain*. Chains are folded in parallel with SQL's ``aggregate``, and long chains are processed one
bounded page at a time. A fold records each request's outcome as a one-character status code (``mark``).
"""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableguard.functions.predicates import all_of, all_not_null, any_of, literal
from tableguard.model.spec import Key, TableSpec
from tableguard.operators.joins import distinct_keys, lookup, with_match
from tableguard.operators.keys import first_per_key
from tableguard.operators.ordering import with_row_number, with_preceding_counts
from tableguard.operators.requests import IS_INSERT, IS_UPDATE, sets_column
from tableguard.operators.tangles import assign_connected_components
from tableguard.operators.unions import union_all
from tableguard.operators.updates import updatable_parents
from tableguard.operators.validation import MIN_SEQUENCE_SQL
from tableguard.operators.verdicts import NO_VIOLATIONS
from tableguard.scratch import materialize

# Maximum number of requests from one chain that are folded within a single row.
PAGE_ROWS = 10_000

_IS_ACCEPTED = "mark = '-'"


def depends_on_order(spec: TableSpec) -> str:
    """Return a SQL predicate matching partial foreign key or unique column updates with no violations so far."""
    unique_updates = [sets_column(column) for column in chain(*spec.unique)]
    partial_fk_updates = [
        _sets_only(*pair)
        for key in _get_composite_foreign_keys(spec).values()
        for pair in (key, key[::-1])
    ]
    return all_of(
        [IS_UPDATE, NO_VIOLATIONS, any_of(unique_updates + partial_fk_updates)]
    )


def validate_partial_fk_updates(
    requests: DataFrame,
    spec: TableSpec,
    stored: DataFrame,
    parents: Mapping[str, DataFrame],
    page_rows: int,
) -> DataFrame:
    """Return ``row_id`` and ``reasons`` for the partial foreign key updates that passed all other checks.

    A row's history is split into chains at each write that sets all its composite foreign keys. Other updates
    apply unconditionally, so those between two partial updates are merged first and add no steps to the chain.
    """
    foreign_keys = _get_composite_foreign_keys(spec)
    columns = list(chain(*foreign_keys.values()))
    steps = _build_partial_fk_steps(requests, spec, stored, columns)
    failure_conditions = {}
    for parent, key in foreign_keys.items():
        for updated_col, unchanged_col in (key, key[::-1]):
            # The width of the unchanged column bounds how many parent rows can share the updated column's value.
            parent_values = F.expr(
                f"collect_list(struct({unchanged_col}, since)) AS {updated_col}_with"
            )
            steps = lookup(
                steps,
                parents[parent].groupBy(updated_col).agg(parent_values),
                [updated_col],
            )
        failure_conditions[f"orphan:{parent}"] = any_of(
            f"e.{updated_col} IS NOT NULL AND NOT e.sets_{unchanged_col} AND {_value_before_partial_update(unchanged_col)} IS NOT NULL AND"
            f" exists(e.{updated_col}_with, p -> p.{unchanged_col} = {_value_before_partial_update(unchanged_col)} AND p.since <= e.row_id) IS NOT TRUE"
            for updated_col, unchanged_col in (key, key[::-1])
        )
    next_values = (
        f"IF({_IS_ACCEPTED} AND e.sets_{name}, e.{name}, {_value_before_partial_update(name)}) AS {name}"
        for name in columns
    )
    fold = _fold_events("held", failure_conditions, f"struct({', '.join(next_values)})")

    chain_state = steps.selectExpr(
        "chain", f"struct({', '.join(columns)}) AS held"
    ).limit(0)
    page_results = []
    for page in _paginate_steps(steps, page_rows):
        page_results.append(materialize(_folded(page, chain_state, fold)))
        chain_state = page_results[-1].select("chain", "held")
    return _decode_outcomes(union_all(page_results), list(failure_conditions))


def validate_unique_column_updates(
    requests: DataFrame, spec: TableSpec, stored: DataFrame, page_rows: int
) -> DataFrame:
    """Return ``row_id`` and ``reasons`` for updates of a table's unique column and for the inserts they affect.

    A chain is a connected component of requests that share keys or values, directly or through stored rows.
    """
    ((unique_col,),) = spec.unique
    tracked_cols = (*spec.key, unique_col)
    key_expr = f"struct({', '.join(spec.key)}) AS key"
    candidates = requests.filter(
        f"{NO_VIOLATIONS} AND {all_not_null(tracked_cols)}"
    ).selectExpr("row_id", *tracked_cols, f"{IS_UPDATE} AS is_update")
    nodes = union_all(
        [
            candidates,
            stored.selectExpr(
                *tracked_cols, f"xxhash64({', '.join(tracked_cols)}) AS row_id"
            ),
        ]
    )
    components = assign_connected_components(nodes, list(spec.keys.values())).filter(
        "is_update IS NOT NULL"
    )
    components = with_match(
        components, components.filter("is_update"), ["tangle"]
    ).withColumnRenamed("tangle", "chain")

    key_exists = "array_contains(state.held.key, e.key)"
    failure_conditions = {
        "unmatched:key": f"e.is_update AND NOT {key_exists}",
        "duplicate:key": f"NOT e.is_update AND {key_exists}",
        f"duplicate:{unique_col}": f"exists(state.held, r -> r.{unique_col} = e.{unique_col} AND r.key != e.key)",
    }
    upsert_expr = f"array_append(filter(state.held, r -> r.key != e.key), struct(e.key AS key, e.{unique_col} AS {unique_col}))"
    fold = _fold_events(
        "coalesce(held, array())",
        failure_conditions,
        f"IF({_IS_ACCEPTED}, {upsert_expr}, state.held)",
    )

    versions = [stored.selectExpr(*tracked_cols, "0 AS version")]
    page_results = []
    for page in _paginate_steps(
        with_row_number(
            components.selectExpr("*", key_expr), "chain", "row_id", name="turn"
        ),
        page_rows,
    ):
        latest_by_chain = _get_latest_rows_for_page(
            union_all(versions), page, spec
        ).groupBy("chain")
        chain_state = latest_by_chain.agg(
            F.expr(f"collect_list(struct({key_expr}, {unique_col})) AS held")
        )
        page_results.append(materialize(_folded(page, chain_state, fold)))
        versions.append(
            page_results[-1]
            .selectExpr("inline(held)")
            .selectExpr("key.*", unique_col, f"{len(page_results)} AS version")
        )
    return _decode_outcomes(union_all(page_results), list(failure_conditions))


def _get_composite_foreign_keys(spec: TableSpec) -> dict[str, Key]:
    return {
        parent.name: parent.key
        for parent in updatable_parents(spec)
        if len(parent.key) > 1
    }


def _sets_only(updated_col: str, unchanged_col: str) -> str:
    return f"{updated_col} IS NOT NULL AND NOT {sets_column(unchanged_col)}"


def _value_before_partial_update(column: str) -> str:
    return f"IF(e.preset_{column} IS NULL, state.held.{column}, e.preset_{column}.{column})"


def _build_partial_fk_steps(
    requests: DataFrame, spec: TableSpec, stored: DataFrame, columns: list[str]
) -> DataFrame:
    """Return one row per partial update. ``preset_<column>`` is the latest value written since the previous one."""
    partial_updates = requests.filter(depends_on_order(spec))
    write_flags = {
        f"sets_{name}": f"({IS_INSERT} OR {sets_column(name)})" for name in columns
    }
    writes = requests.filter(
        f"{NO_VIOLATIONS} AND {any_of(write_flags.values())}"
    ).selectExpr(
        "row_id",
        *spec.key,
        *columns,
        *(f"{condition} AS {name}" for name, condition in write_flags.items()),
        f"{depends_on_order(spec)} AS is_half",
    )
    initial_rows = stored.selectExpr(
        MIN_SEQUENCE_SQL, *spec.key, *columns, *["true"] * len(write_flags), "false"
    )
    history = with_match(
        writes.union(initial_rows), partial_updates, spec.key
    ).selectExpr("*", f"{all_of(write_flags)} AS is_cut")
    history_with_counts = with_preceding_counts(
        history, {"cuts": "is_cut", "turn": "is_half"}, *spec.key, "row_id"
    )
    return (
        history_with_counts.groupBy(F.expr("cuts + int(is_cut) AS chain"), "turn")
        .agg(
            *(
                F.expr(f"max({name}) FILTER (WHERE is_half) AS {name}")
                for name in ("row_id", *columns, *write_flags)
            ),
            *(
                F.expr(
                    f"max_by(struct({name}), row_id) FILTER (WHERE sets_{name} AND NOT is_half) AS preset_{name}"
                )
                for name in columns
            ),
        )
        .filter("row_id IS NOT NULL")
    )


def _get_latest_rows_for_page(
    versions: DataFrame, page: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the latest version of each row that has, or previously had, a key or value referenced by the page."""
    matches = (
        lookup(versions, distinct_keys(page, ("chain", *key)), key, "inner")
        for key in spec.keys.values()
    )
    matched_keys = distinct_keys(union_all(matches), ("chain", *spec.key))
    return first_per_key(
        lookup(versions, matched_keys, spec.key, "inner"),
        spec.key,
        order="version DESC",
    )


def _paginate_steps(steps: DataFrame, page_rows: int) -> list[DataFrame]:
    """Return one DataFrame per page number, covering all chains. ``turn`` must be consecutive within a chain.

    The steps are materialized once, sorted by page, so each pass can skip most of the other pages' data.
    """
    chain_offsets = steps.groupBy("chain").agg(F.expr("min(turn) AS first_turn"))
    paged = lookup(steps, chain_offsets, ["chain"]).selectExpr(
        *steps.columns, f"(turn - first_turn) DIV {page_rows} AS page"
    )
    paged = materialize(paged.sortWithinPartitions("page"))
    last_page = paged.agg(F.max("page")).first()[0] or 0
    return [
        paged.filter(f"page = {page_number}") for page_number in range(last_page + 1)
    ]


def _fold_events(
    start: str, failure_conditions: Mapping[str, str], next_state: str
) -> str:
    """Build SQL that folds ``events``. Conditions can use ``state.held`` and the event ``e``; ``next_state`` also gets ``mark``.

    ``mark`` is the index of the first true condition in ``failure_conditions``, or a dash if none is true.
    """
    cases = " ".join(
        f"WHEN {condition} THEN '{index}'"
        for index, condition in enumerate(failure_conditions.values())
    )
    next_acc = f"struct({next_state} AS held, state.marks || mark AS marks)"
    merge_expr = f"transform(array(CASE {cases} ELSE '-' END), mark -> {next_acc})[0]"
    return f"aggregate(events, struct({start} AS held, '' AS marks), (state, e) -> {merge_expr})"


def _folded(page: DataFrame, carried: DataFrame, fold: str) -> DataFrame:
    event = F.struct("turn", *page.drop("turn", "chain", "page").columns)
    chains = page.groupBy("chain").agg(
        F.sort_array(F.collect_list(event)).alias("events")
    )
    return chains.join(carried, "chain", "left").selectExpr(
        "chain", "events.row_id", f"inline(array({fold}))"
    )


def _decode_outcomes(fold_results: DataFrame, reasons: list[str]) -> DataFrame:
    cases = " ".join(
        f"WHEN '{index}' THEN {literal(reason)}" for index, reason in enumerate(reasons)
    )
    status_codes = fold_results.selectExpr(
        "inline(arrays_zip(row_id, split(marks, ''))) AS (row_id, mark)"
    )
    return status_codes.selectExpr(
        "row_id", f"CASE mark {cases} ELSE '' END AS reasons"
    )
