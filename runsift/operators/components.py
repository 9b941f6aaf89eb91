"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The edge count never increases, and in practice the number of iterations is logarithmic in the
length of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from runsift.operators.lookup import LookupTable
from runsift.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum node of its component.

    Roots and isolated nodes are omitted from the result.
    """
    current_edges = _checkpoint_edges(
        edges.toDF("a", "b"), "greatest(a, b)", "least(a, b)"
    )
    while True:
        neighbours = current_edges.selectExpr(
            "stack(2, node, root, root, node) AS (centre, neighbour)"
        )
        # The graph has converged to a star forest once every node with a smaller neighbour has degree 1.
        min_neighbours = LookupTable.of(
            neighbours.groupBy("centre").agg(
                expr("least(min(neighbour), centre) AS target"),
                expr("count(*) AS degree"),
            ),
            unsettled="count_if(target < centre AND degree > 1)",
        )
        if not min_neighbours.metrics["unsettled"]:
            return current_edges
        large_star_df = min_neighbours.join(
            neighbours.filter("neighbour > centre"), "centre"
        )
        current_edges = _small_star(
            large_star_df.selectExpr("neighbour AS node", "target AS root")
        )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = LookupTable.of(
        edges.groupBy("node").agg(expr("min(root) AS target"))
    )
    return _checkpoint_edges(
        min_neighbours.join(edges, "node"), "if(root = target, node, root)", "target"
    )


def _checkpoint_edges(pairs: DataFrame, node_sql: str, root_sql: str) -> DataFrame:
    edges = pairs.selectExpr(f"{node_sql} AS node", f"{root_sql} AS root").filter(
        "node != root"
    )
    return checkpoint(edges.distinct())
