"""Connected components by alternating star contractions (Kiveris et al., SoCC 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter.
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

from tickloom.runtime import materialize


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with its minimum neighbour, if that is smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return edges.join(_min_neighbours(edges), "high").select(
        node.alias("high"), col("lowest").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("high", "low")).alias("side", "node"))
    node_stats = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), count("*").alias("links")
    )
    return node_stats.filter((col("side") == 0) & (col("links") > 1)).isEmpty()


def connected_components(
    edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component. Roots get no row."""
    oriented = edges.select(
        greatest(src_column, dst_column).alias("high"),
        least(src_column, dst_column).alias("low"),
    )
    oriented = materialize(oriented.filter(col("high") != col("low")))
    while not _is_star_forest(oriented):
        oriented = materialize(_small_star(_large_star(oriented)).distinct())
    return oriented.toDF("node", "root")
