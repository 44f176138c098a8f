"""Graph algorithms that traverse to any depth in a logarithmic number of iterations.

Each iteration is written to the checkpoint directory. This keeps query plans short and means that
losing an executor only reruns its active tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cropledger.storage.scratch import materialize


def ancestors(
    nodes: DataFrame, node_col: str, parent_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per node and ``ancestor``, including the node itself, within each ``by`` group.

    A parent missing from ``nodes`` is included but ends the path. Nodes in a cycle are listed once.
    Each iteration doubles the depth (pointer jumping): a node inherits the ancestors of its farthest
    known ancestor.
    """
    paths = materialize(
        nodes.selectExpr(
            *by,
            node_col,
            f"stack(2, {node_col}, 0L, {parent_col}, 1L) AS (ancestor, steps)",
        ).filter(f"steps = 0 OR ancestor != {node_col}")
    )
    depth = 1
    while not (frontier := paths.filter(col("steps") == depth)).isEmpty():
        next_hops = paths.filter("steps > 0").withColumnRenamed(node_col, "via")
        extended_paths = frontier.selectExpr(*by, node_col, "ancestor AS via").join(
            next_hops, [*by, "via"]
        )
        paths = materialize(
            paths.unionByName(
                extended_paths.selectExpr(
                    *by, node_col, "ancestor", f"steps + {depth} AS steps"
                )
            )
            .groupBy(*by, node_col, "ancestor")
            .agg(F.min("steps").alias("steps"))
        )
        depth *= 2
    return paths.drop("steps")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("high").alias("via")).agg(
        F.min("low").alias("least")
    )
    return edges.join(min_neighbours, expr("low = via"), "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    return (
        edges.join(min_neighbours, "high")
        .selectExpr("if(low = least, high, low) AS high", "least AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root with only incoming edges or a leaf with one edge to a root."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(points) AND count(*) > 1 AS is_inner")
    )
    return nodes.filter("is_inner").isEmpty()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to its ``root``, the minimum node in its component.

    Roots themselves are omitted. This alternates the large-star and small-star steps of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014). A node's neighbours are only ever
    aggregated to their minimum, so a very large component does not become a hot key.
    """
    oriented_edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS root")
