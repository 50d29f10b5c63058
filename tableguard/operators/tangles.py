"""Group rows into connected components: rows that can affect each other through transitively shared keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableguard.model.spec import Key
from tableguard.operators.components import BLOCK_ROWS, connected_components
from tableguard.operators.joins import lookup
from tableguard.operators.keys import find_conflicting_keys
from tableguard.operators.ordering import with_row_number
from tableguard.scratch import materialize


def assign_connected_components(
    rows: DataFrame, keys: Sequence[Key], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add a component ID column, ``tangle``, that is equal for rows transitively connected by shared keys.

    Keys containing a null create no edges. Each key value is represented by the first row that has it,
    so a value shared by n rows produces n edges rather than n squared.
    """
    anchor_columns = [f"anchor_{index}" for index in range(len(keys))]
    with_anchors = rows
    for key, anchor_column in zip(keys, anchor_columns):
        first_row_ids = find_conflicting_keys(rows, key).withColumnRenamed(
            "first_row_id", anchor_column
        )
        with_anchors = lookup(with_anchors, first_row_ids, key)
    with_anchors = materialize(
        with_anchors.selectExpr(
            "*", f"coalesce({', '.join(anchor_columns)}, row_id) AS node"
        )
    )

    edges = with_anchors.selectExpr(
        "node AS a", f"explode(array({', '.join(anchor_columns)})) AS b"
    )
    labelled = lookup(with_anchors, connected_components(edges, block_rows), ["node"])
    return labelled.selectExpr(*rows.columns, "coalesce(component, node) AS tangle")


def assign_blocks(component_rows: DataFrame, block_rows: int) -> DataFrame:
    """Order rows by component and ``row_id``, and assign each to a ``block`` of at most ``block_rows`` rows.

    A block can contain many small components, and a large component can span many blocks. ``pass_no`` counts
    the earlier blocks of the row's component, which are the only other blocks that can affect the row.
    """
    numbered = with_row_number(component_rows, "tangle", "row_id", name="place_in_line")
    with_blocks = materialize(
        numbered.selectExpr(
            *component_rows.columns, f"(place_in_line - 1) DIV {block_rows} AS block"
        )
    )
    first_blocks = with_blocks.groupBy("tangle").agg(
        F.min("block").alias("first_block")
    )
    return lookup(with_blocks, first_blocks, ["tangle"]).selectExpr(
        *with_blocks.columns, "block - first_block AS pass_no"
    )
