"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node minimum and a join, so a node's neighbours are never collected in one task.
The edge count never grows, and the number of iterations is logarithmic in the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from salesloom.operators.joins import join_summary
from salesloom.sources.scratch import materialized


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``pairs`` is an edge list with two non-null node columns. Direction and duplicates are ignored.
    """
    endpoints = greatest(*pairs.columns).alias("high"), least(*pairs.columns).alias(
        "low"
    )
    edges = materialized(pairs.select(*endpoints).filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = materialized(_small_star(materialized(_large_star(edges))))
    return edges.toDF("node", "root")


def _find_min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return (
        edges.groupBy(col("high").alias("node"))
        .agg(F.min("low"))
        .toDF(node_column, "lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_summary(edges, _find_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = join_summary(edges, _find_min_neighbours(edges, "high"), "high")
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter("is_high = 1 and n > 1").count() == 0
