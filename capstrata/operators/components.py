"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the path length, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    posexplode,
    struct,
    when,
)

from capstrata.operators.groups import with_group_aggregates
from capstrata.scratch import materialize


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (node, root) for undirected ``input_edges`` (a, b), where root is the component's minimum node.

    Roots and isolated nodes have no row in the output.
    """
    edges = input_edges.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    bidirectional_edges = edges.select(
        inline(
            array(
                struct(col("node").alias("centre"), col("root").alias("neighbour")),
                struct(col("root").alias("centre"), col("node").alias("neighbour")),
            )
        )
    )
    stars = with_group_aggregates(
        bidirectional_edges, "centre", "neighbour", F.min("neighbour").alias("least")
    )
    return stars.filter(col("neighbour") > col("centre")).select(
        col("neighbour").alias("node"), least("least", "centre").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    stars = with_group_aggregates(edges, "node", "root", F.min("root").alias("least"))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return stars.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has one root and no root points to another node."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.sum("points").alias("roots"), count("*").alias("edges")
    )
    return degrees.filter((col("roots") > 0) & (col("edges") > 1)).isEmpty()
