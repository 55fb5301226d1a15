"""Split candidate groups using prefix and positional filtering (Xiao et al., 2008).

Each shingle set is ordered by ascending frequency within its group. The overlap of two sets is
bounded by the number of shingles from their first shared one onward, so that shingle must appear
early in both. Pages that share only a template start with their unique shingles and are separated
without a pairwise comparison.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    count,
    desc,
    explode,
    expr,
    isnotnull,
    row_number,
    size,
    xxhash64,
)

from rinkcast.llm.arrays import list_column, chunked_text_udf
from rinkcast.llm.components import with_component_leaders
from rinkcast.llm.frames import store, join_group_summary
from rinkcast.llm.minhash import MinHash, hash_shingles
from rinkcast.session import scratch_tables


def _build_shingle_lists(width: int, texts: pa.Array) -> pa.Array:
    shingles, offsets = hash_shingles(texts, width)
    return list_column(shingles.view(np.int64), offsets)


def _build_prefix_index(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Materialize each ``key`` that could be the first one a node shares with a similar set.

    ``reach`` is the maximum size of the other set in that case.
    """
    entries = shingle_sets.select(
        "group", "node", "size", explode("shingles").alias("shingle")
    )
    entries = entries.select(xxhash64("group", "shingle").alias("key"), "node", "size")
    counts = store(
        entries.groupBy("key").agg(count("*").alias("n_rows")).filter("n_rows > 1")
    )
    shared = join_group_summary(entries, counts, ["key"], ["node"]).filter(
        isnotnull("n_rows")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("n_rows"), "key")
    max_size_expr = (
        f"overlap * {100 + threshold_pct} div {threshold_pct} - size AS reach"
    )
    return store(
        shared.withColumn("overlap", row_number().over(frequency_window).cast("long"))
        .filter(f"100 * overlap >= {threshold_pct} * size")
        .selectExpr("key", "node", "size", max_size_expr)
    )


def _link_to_hubs(prefixes: DataFrame) -> DataFrame:
    """Link each key's nodes to its hub: the smallest set that can be the smaller one in a match."""
    hub = expr("min(if(size <= reach, struct(size, node), null)) AS hub")
    hubs = prefixes.groupBy("key").agg(hub, count("*").alias("n_rows"))
    hubs = store(hubs.filter("n_rows > 1 AND isnotnull(hub)"))
    edges = join_group_summary(prefixes, hubs, ["key"], ["node"])
    edges = edges.filter("hub.size <= reach AND hub.node != node")
    return store(edges.selectExpr("node", "hub.node AS to").distinct())


def split_candidate_groups(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Split groups of (group, node, weight, text) rows without separating any similar pair.

    Returns (group, node, weight) rows, dropping members that cannot have a match. Each new group's
    id is the node with the smallest shingle set.
    """
    shingles_udf = chunked_text_udf(
        partial(_build_shingle_lists, minhash.width), "array<long>"
    )
    shingle_sets = members.select(
        "group", "node", "weight", shingles_udf("text").alias("shingles")
    )
    with scratch_tables() as keep:
        shingle_sets = store(
            shingle_sets.withColumn("size", size("shingles").cast("long"))
        )
        nodes = shingle_sets.selectExpr(
            "node", "weight", "struct(size, node) AS first", "1L AS n_rows"
        )
        components = keep(
            with_component_leaders(
                nodes, _link_to_hubs(_build_prefix_index(shingle_sets, minhash.percent))
            )
        )
    return components.selectExpr("leader.node AS group", "first.node AS node", "weight")
