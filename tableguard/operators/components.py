"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020. Each iteration
shrinks the graph by a constant factor regardless of its shape, so a path of n edges takes about
log n iterations where label propagation would take n.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableguard.operators.joins import lookup
from tableguard.scratch import materialize

# Maximum number of narrow rows (a few numbers or keys) that a single task holds in memory.
BLOCK_ROWS = 250_000


def connected_components(edges: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Compute the connected components of undirected ``edges`` (bigint columns ``a`` and ``b``).

    Returns ``node`` and ``component`` for each node connected to another node. The component ID is
    the ID of one of its nodes, not necessarily the lowest.
    """
    edges = materialize(_normalize_edges(edges))
    mappings: list[DataFrame] = []
    while edges.count() > block_rows:
        mappings.append(materialize(_choose_representatives(edges, seed=len(mappings))))
        edges = materialize(_contract_edges(edges, mappings[-1]))

    labels = materialize(_label_with_union_find(edges))
    for mapping in reversed(mappings):
        joined = lookup(
            mapping, labels.selectExpr("node AS leader", "component"), ["leader"]
        )
        labels = materialize(
            joined.selectExpr("node", "coalesce(component, leader) AS component")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node",
            f"IF(xxhash64(a, {seed}) <= xxhash64(b, {seed}), a, b) AS candidate",
        )
        .groupBy("node")
        .agg(F.expr(f"min_by(candidate, xxhash64(candidate, {seed})) AS leader"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup(
            edges,
            mapping.selectExpr(f"node AS {endpoint}", f"leader AS {endpoint}_leader"),
            [endpoint],
        )
    return _normalize_edges(edges.selectExpr("a_leader AS a", "b_leader AS b"))


def _label_with_union_find(edges: DataFrame) -> DataFrame:
    """Label components with union-find in a single task. The edges must fit in one block."""

    def label_partition(batches):
        parent: dict[int, int] = {}

        def find_root(node: int) -> int:
            while (parent_node := parent.setdefault(node, node)) != node:
                parent[node] = parent[parent_node]
                node = parent[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                parent[find_root(a)] = find_root(b)
        nodes = list(parent)
        columns = {"node": nodes, "component": [find_root(node) for node in nodes]}
        yield pa.record_batch(
            {name: pa.array(ids, pa.int64()) for name, ids in columns.items()}
        )

    return edges.coalesce(1).mapInArrow(
        label_partition, "node bigint, component bigint"
    )
