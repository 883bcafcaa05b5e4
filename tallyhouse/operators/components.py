"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows,
and a path graph converges in a number of iterations logarithmic in its length. Neighbors are aggregated
with ``min`` and never collected into a list, so nodes may have arbitrarily high degree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, least

from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.scratch import materialize


def find_connected_components(
    edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Map each ``node`` in ``edges`` to its ``root``, the minimum node of its component. Roots get no row."""
    forest = edges.select(
        greatest(src_column, dst_column).alias("node"),
        least(src_column, dst_column).alias("root"),
    )
    forest = materialize(forest.filter("node <> root").distinct(), "links")
    while True:
        forest = materialize(_small_star(_large_star(forest)), "links")
        if forest.filter("moved").isEmpty():
            return forest.drop("moved")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbor, if it has a smaller one."""
    min_neighbors = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined_edges = join_lookup(
        edges.select("node", "root"), min_neighbors, ["root"], "left"
    )
    return joined_edges.selectExpr(
        "node", "coalesce(least, root) AS root", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbors to its minimum neighbor."""
    min_neighbors = edges.groupBy("node").agg(F.min("root").alias("least"))
    rewired_edges = join_lookup(edges, min_neighbors, ["node"]).selectExpr(
        "if(root = least, node, root) AS node",
        "least AS root",
        "moved OR root <> least AS moved",
    )
    return rewired_edges.groupBy("node", "root").agg(bool_or("moved").alias("moved"))
