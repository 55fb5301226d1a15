"""Connected components for near-duplicate graphs, where most components are small and dense.

Each task contracts its edges into stars, and a single shuffle finds the stars that share a node.
This resolves most components, leaving only the edges between the roots of overlapping stars.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, broadcast, coalesce, collect_set, count

from rinkcast.llm.arrays import coalesce_batches
from rinkcast.llm.frames import (
    MAX_BROADCAST_ROWS,
    NARROW_ROWS_CONF,
    is_small_table,
    store,
    join_group_summary,
)
from rinkcast.operators.components import connected_components

# Approximate number of edges per chunk. Any table that passes ``is_small_table`` fits in one chunk.
LINKS_AT_ONCE = 10 * MAX_BROADCAST_ROWS


def merge_labels(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge components along the given edges and label each row with its component's lowest row."""
    while (labels[src] != labels[dst]).any():
        endpoint_labels = labels[src], labels[dst]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in coalesce_batches(batches, LINKS_AT_ONCE):
        nodes, endpoints = np.unique(np.concatenate(edges.columns), return_inverse=True)
        labels = merge_labels(np.arange(len(nodes)), *endpoints.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "root": nodes[labels]})


def _contract_to_stars(links: DataFrame) -> DataFrame:
    """Map each node to its smallest connected node (``root``) within each chunk of edges."""
    return links.mapInArrow(_contract_edges, "node long, root long")


def _with_parents(nodes: DataFrame, root_edges: DataFrame) -> DataFrame:
    """Add ``parent``: the smallest root reachable from ``root`` via ``root_edges``, if any."""
    if is_small_table(root_edges):
        parents = store(_contract_to_stars(root_edges.repartition(1))).toDF(
            "root", "parent"
        )
        return nodes.join(broadcast(parents), "root", "left")
    parents = connected_components(root_edges).toDF("root", "parent")
    sizes = nodes.groupBy("root").agg(count("*").alias("n_rows"))
    return join_group_summary(
        nodes, store(sizes.join(parents, "root")), ["root"], ["node"]
    )


def components(links: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node connected to it, as ``component``.

    ``links`` is an edge list with two long columns. Each node collects at most one root per chunk,
    regardless of its degree. The result gets a broadcast hint if its row count is small.
    """
    roots = array_sort(collect_set("root")).alias("roots")
    node_roots = store(
        _contract_to_stars(links).groupBy("node").agg(roots), NARROW_ROWS_CONF
    )
    nodes = node_roots.selectExpr("node", "roots[0] AS root")
    root_edges = node_roots.selectExpr(
        "roots[0] AS root", "explode(slice(roots, 2, size(roots))) AS to"
    )
    labels = _with_parents(nodes, root_edges).selectExpr(
        "node", "coalesce(parent, root) AS component"
    )
    return broadcast(labels) if is_small_table(node_roots) else labels


def with_component_leaders(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Materialize the nodes that have an edge or ``n_rows`` > 1, adding a ``leader`` column.

    The leader is the minimum value of ``first`` in the node's component.
    """
    members = nodes.join(components(links), "node", "left").filter(
        "n_rows > 1 OR isnotnull(component)"
    )
    members = store(members.withColumn("component", coalesce("component", "node")))
    aggregations = F.min("first").alias("leader"), count("*").alias("n_rows")
    leaders = store(members.groupBy("component").agg(*aggregations))
    joined = join_group_summary(
        members.withColumnRenamed("n_rows", "n"), leaders, ["component"], ["node"]
    )
    return store(
        joined.drop("component", "node", "n_rows").withColumnRenamed("n", "n_rows")
    )
