"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

Each step is an aggregation and a join, so a node's adjacency list is never collected, and the
number of iterations grows only logarithmically with the length of the longest path.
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

from rinkcast.operators.joins import join_null_safe
from rinkcast.session import materialize


def _get_min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent")).toDF(join_key, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge to its parent's minimum parent, if there is one."""
    joined = join_null_safe(
        edges, _get_min_parents(edges, "parent"), ["parent"], "left"
    )
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's minimum parent and attach its other parents to that minimum."""
    joined = join_null_safe(edges, _get_min_parents(edges, "node"), ["node"])
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return joined.select(child.alias("node"), col("lowest").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    nodes = edges.select(posexplode(array("parent", "node")).alias("is_child", "end"))
    degrees = nodes.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return degrees.filter((col("is_child") == 1) & (col("n") > 1)).isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's minimum node as ``parent``.

    The minimum nodes themselves have no row in the result.
    """
    cols = pairs.columns
    directed = pairs.select(greatest(*cols).alias("node"), least(*cols).alias("parent"))
    edges = materialize(directed.filter(col("node") != col("parent")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges
