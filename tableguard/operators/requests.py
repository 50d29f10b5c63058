"""Parse write requests, whose values are named string cells, into typed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableguard.functions.parsing import parse_text
from tableguard.functions.predicates import literal, concat_matching_names, one_of
from tableguard.model.spec import TableSpec
from tableguard.model.tables import WRITE_REQUEST
from tableguard.operators.keys import drop_copies

REQUEST_SCHEMA = f"struct<{', '.join(f'{field.name}: {field.type}' for field in WRITE_REQUEST.fields)}>"

IS_INSERT = "request.verb = 'insert'"
IS_UPDATE = "request.verb = 'update'"


def filter_requests(requests: DataFrame, spec: TableSpec, *verbs: str) -> DataFrame:
    """Return the requests that target this table with one of the given verbs."""
    return requests.filter(
        f"target_table = {literal(spec.name)} AND {one_of('verb', verbs)}"
    )


def get_requested_rows(requests: DataFrame, spec: TableSpec, *verbs: str) -> DataFrame:
    """Filter requests by table and verb, deduplicate them, and parse them into typed rows."""
    return parse_requests(drop_copies(filter_requests(requests, spec, *verbs)), spec)


def parse_requests(requests: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert each request to a row of the table, matching cells to columns by name.

    Omitted columns are null. Invalid values are also null, and add the rejection reason
    ``malformed:<column>``. If the cells are missing, or one has a null, unknown or duplicate name,
    all columns are null and the reason is ``malformed:cells``. The row takes its ``row_id``, actor
    and timestamp from the request, and keeps the original as ``request_id`` and ``request``.
    """
    with_positions = requests.selectExpr(
        "*",
        *(
            f"int(array_position(cells.col_name, {literal(name)})) AS {name}_at"
            for name in spec.declared
        ),
    )
    # Every cell names a distinct, known column only if the matched column count equals the cell count.
    is_usable = (
        " + ".join(f"int({name}_at > 0)" for name in spec.declared)
        + " = array_size(cells)"
    )
    with_raw_values = with_positions.selectExpr(
        "*", f"({is_usable}) IS TRUE AS is_usable"
    ).selectExpr(
        "*",
        *(
            f"IF(is_usable, get(cells, {name}_at - 1).col_text, NULL) AS {name}_text"
            for name in spec.declared
        ),
    )
    parse_exprs = ", ".join(
        f"CAST({parse_text(f'{f.name}_text', f.narrow_type, f.width)} AS {f.type}) AS {f.name}"
        for f in spec.fields
    )
    # The generator blocks predicate pushdown, so downstream filters don't parse the strings again.
    parsed = with_raw_values.selectExpr("*", f"inline(array(struct({parse_exprs})))")

    violations = {"malformed:cells": "NOT is_usable"}
    violations |= {
        f"malformed:{name}": f"{name} IS NULL AND {name}_text IS NOT NULL"
        for name in spec.declared
    }
    return parsed.selectExpr(
        "row_id",
        *spec.declared,
        *(
            (
                f.name
                if f.name in WRITE_REQUEST.declared
                else f"CAST(NULL AS {f.type}) AS {f.name}"
            )
            for f in spec.extras
        ),
        f"{concat_matching_names(violations)} AS reasons",
        "row_id AS request_id",
        f"struct({', '.join(WRITE_REQUEST.declared)}) AS request",
    )


def sets_column(column: str) -> str:
    """Return a SQL predicate that is true if a request explicitly sets the column, even to null."""
    return f"array_contains(request.cells.col_name, {literal(column)})"


def offset_row_ids(requested: DataFrame, stored: DataFrame) -> DataFrame:
    """Offset each ``row_id`` past the maximum stored ``row_id``, preserving order.

    Requests are numbered independently of their target table. Without the offset, they could be
    mistaken for duplicates of stored rows, or for earlier rows. ``request_id`` keeps the original ID.
    """
    offset = stored.agg(F.expr("coalesce(max(row_id) + 1, 0)")).scalar()
    return requested.withColumn("row_id", F.col("row_id") + offset)
