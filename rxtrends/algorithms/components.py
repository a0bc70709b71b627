"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A path of length n takes
O(log n) steps, and the edge count never grows. A node's neighbours are only aggregated or joined,
so the edges of a high-degree node are not collected into one task.

Edges are ``(node, parent)`` rows that point from the larger id to the smaller.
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

from rxtrends.session import checkpointed


def _get_min_parents(edges: DataFrame) -> DataFrame:
    """Return each node's minimum parent, checkpointed so Spark can split skewed joins on it."""
    return checkpointed(edges.groupBy("node").agg(F.min("parent").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    new_parent = coalesce("lowest", "parent").alias("parent")
    return (
        edges.join(grandparents, "parent", "left").select("node", new_parent).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return (
        edges.join(_get_min_parents(edges), "node")
        .select(child.alias("node"), col("lowest").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return degrees.where("is_child = 1 AND n > 1").isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in the two-column ``edge_list``.

    ``root`` is the smallest node in the component and has no row of its own.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("parent")
    )
    edges = checkpointed(edges.where("node != parent").distinct())
    while not _is_star_forest(edges):
        edges = checkpointed(_small_star(checkpointed(_large_star(edges))))
    return edges.withColumnRenamed("parent", "root")
