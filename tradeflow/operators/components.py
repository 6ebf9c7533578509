"""Connected components: group nodes that are linked directly or transitively."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from tradeflow.operators.skew import join_skewed_groups
from tradeflow.sources.workspace import materialize


def connected_components(input_edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Map each connected `node` to its `component`, identified by the component's smallest node.

    `input_edges` has columns `a` and `b`. Each distinct value of `keys` is treated as a separate graph.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which converge in few iterations even for long chains.
    """
    low = least("a", "b").alias("low")
    high = greatest("a", "b").alias("high")
    edges = materialize(
        input_edges.filter(col("a") != col("b")).select(*keys, high, low).distinct()
    )
    while not _is_star_forest(edges, keys):
        edges = materialize(_small_star(materialize(_large_star(edges, keys)), keys))
    node = explode(array("high", "low")).alias("node")
    return edges.select(*keys, node, col("low").alias("component")).distinct()


def _large_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood.

    Uses a skew join because the root of a large component accumulates most of its edges and becomes a hot key.
    """
    endpoints = edges.select(
        *keys, col("low").alias("least"), explode(array("low", "high")).alias("low")
    )
    nodes = materialize(
        endpoints.groupBy(*keys, "low").agg(
            F.min("least").alias("least"), count("*").alias("edges")
        )
    )
    relinked = join_skewed_groups(edges, nodes, [*keys, "low"], "edges")
    return relinked.select(*keys, "high", col("least").alias("low")).distinct()


def _small_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy(*keys, "high").agg(F.min("low").alias("least"))
    neighbours = edges.join(min_neighbours, [*keys, "high"]).filter(
        col("low") != col("least")
    )
    relinked = neighbours.select(*keys, col("low").alias("high"), "least").unionByName(
        min_neighbours
    )
    return relinked.withColumnRenamed("least", "low").distinct()


def _is_star_forest(edges: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        *keys, posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy(*keys, "node").agg(
        count("*").alias("all"), F.sum("is_high").alias("down")
    )
    return degrees.filter((col("down") > 0) & (col("all") > 1)).isEmpty()
