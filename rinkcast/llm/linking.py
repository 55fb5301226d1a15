"""Link similar members of candidate groups without collecting a group or materializing all pairs.

Each group is split into blocks of bounded size. A task compares members within a block, skips pairs
that are already connected, and emits one link per member. A few pivots are replicated to every
block of their group, so a group of near-duplicates of any size is connected in a single pass.

Members left outside their group's main component are then compared with all other members, block
by block. Every link that could merge two components is checked, and the extra work is proportional
to the number of such members times the group size. A group with many such members is *scattered*,
and the caller can supply a cheaper exact method for it.

A *tile* is the unit of comparison: one block or a pair of blocks, keyed by (group, low, high).
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from rinkcast.llm.arrays import (
    lengths_to_bounds,
    owners,
    concat_ranges,
    run_bounds,
    slice_by_size,
)
from rinkcast.llm.components import merge_labels
from rinkcast.llm.frames import broadcast_if_few, store, join_group_summary

# Target payload size of a block, and the approximate limit on its member count.
BLOCK_BYTES = 4 << 20
BLOCK_MEMBERS = 1024

# A group is scattered if it has more than this many blocks outside its main component.
MAX_OUTER_BLOCKS = 4

# Block replication is quadratic in the group size, so the replicas are shuffled in rounds. Each
# round handles as many replicas as there are blocks, or this many if that is larger.
LEAST_BLOCKS_AT_ONCE = 1024

_N_PIVOTS = 16
_PAIR_BATCH_SIZE = 1 << 17

_TILE_KEY = ["group", "low", "high"]

# Takes pairs of row indices, sorted by the left index, and returns a mask of the linked pairs.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
PairPredicateFactory = Callable[[pa.RecordBatch], PairPredicate]


def drop_singleton_groups(members: DataFrame) -> DataFrame:
    """Drop single-member groups and materialize the remaining (group, node, weight in bytes) rows.

    Adds the group's row count as ``n_rows`` and its total weight as ``total``.
    """
    min_weight = lit(BLOCK_BYTES // BLOCK_MEMBERS)
    members = members.withColumn("weight", greatest("weight", min_weight))
    size_aggs = count("*").alias("n_rows"), F.sum("weight").alias("total")
    groups = store(members.groupBy("group").agg(*size_aggs).filter("n_rows > 1"))
    members = members.select("group", "node", "weight")
    with_sizes = join_group_summary(members, groups, ["group"], ["node"])
    return store(with_sizes.filter(isnotnull("n_rows")))


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows that are sorted by tile so that no tile spans two batches."""
    pending = []
    for batch in chain(batches, [None]):
        if batch is None and not pending:
            return
        rows = pending[0] if batch is None else pa.concat_batches([*pending, batch])
        bounds = run_bounds(*(rows[name].to_numpy() for name in _TILE_KEY))
        bounds = bounds if batch is None else bounds[:-1]
        for chunk in slice_by_size(
            np.diff(lengths_to_bounds(rows["weight"].to_numpy())[bounds]), BLOCK_BYTES
        ):
            yield rows[bounds[chunk.start] : bounds[chunk.stop]]
        pending = [rows[bounds[-1] :]]


def _find_tile_components(
    rows: pa.RecordBatch, are_linked: PairPredicate
) -> np.ndarray:
    """Label each row with the index of the first row it is connected to in its tile.

    Rows with the same ``root`` start out connected. A single-block tile checks all its pairs, while
    a two-block tile checks only pairs with one row from each side.
    """
    group, low, high, side, root = (
        rows[name].to_numpy() for name in (*_TILE_KEY, "side", "root")
    )
    tile_bounds = run_bounds(group, low, high)
    side_bounds = run_bounds(group, low, high, side)
    root_bounds = run_bounds(group, low, high, side, root)
    labels = root_bounds[owners(root_bounds)]
    tile_idx = owners(tile_bounds)
    row_idx = np.arange(len(rows))
    first_partner = np.where(
        low == high, row_idx + 1, side_bounds[owners(side_bounds) + 1]
    )
    n_partners = tile_bounds[tile_idx + 1] - first_partner
    # Process each tile in rounds of doubling size, so later rounds skip already connected pairs.
    _, rounds = np.frexp(row_idx - tile_bounds[tile_idx])
    for round_idx in range(rounds.max() + 1):
        active = np.flatnonzero((rounds == round_idx) & (n_partners > 0))
        for chunk in slice_by_size(n_partners[active], _PAIR_BATCH_SIZE):
            chunk_rows = active[chunk]
            left = np.repeat(chunk_rows, n_partners[chunk_rows])
            right = concat_ranges(first_partner[chunk_rows], n_partners[chunk_rows])
            disconnected = labels[left] != labels[right]
            left = left[disconnected]
            right = right[disconnected]
            linked = are_linked(left, right)
            labels = merge_labels(labels, left[linked], right[linked])
    return labels


def _link_tiles(
    comparer: PairPredicateFactory, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in _rebatch_by_tile(batches):
        roots = rows["root"].to_numpy()
        new_roots = roots[_find_tile_components(rows, comparer(rows))]
        links = rows.select(["group", "root", "weight", "tracked"]).append_column(
            "to", new_roots
        )
        yield links.filter(
            (new_roots != roots) | rows["tracked"].to_numpy(zero_copy_only=False)
        )


def _compare(tiles: DataFrame, comparer: PairPredicateFactory) -> DataFrame:
    """Compare within tiles. Return ``tracked`` or newly linked rows with the new root as ``to``."""
    return store(
        tiles.repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "side", "root")
        .mapInArrow(
            partial(_link_tiles, comparer),
            "group long, root long, weight int, tracked boolean, to long",
        )
    )


def _link_small_group_batches(
    comparer: PairPredicateFactory, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def add_tile_columns(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = dict(zip(batch.schema.names, batch.columns), root=batch["node"])
        columns |= dict.fromkeys(("low", "high", "side"), np.zeros(len(batch), np.int8))
        return pa.record_batch(
            columns | {"weight": np.full(len(batch), batch[:1].nbytes)}
        )

    for rows in _rebatch_by_tile(map(add_tile_columns, batches)):
        group_bounds = run_bounds(rows["group"].to_numpy())
        has_indexed = np.logical_or.reduceat(
            np.asarray(rows["indexed"]), group_bounds[:-1]
        )
        if len(rows := rows.filter(has_indexed[owners(group_bounds)])):
            nodes = rows["node"].to_numpy()
            roots = nodes[_find_tile_components(rows, comparer(rows))]
            yield pa.record_batch({"node": nodes, "to": roots}).filter(roots != nodes)


def link_small_groups(members: DataFrame, comparer: PairPredicateFactory) -> DataFrame:
    """Single-shuffle variant of ``link_groups`` for bounded-size groups with payloads attached.

    Groups with no ``indexed`` member are skipped.
    """
    # Spark uses radix sort for a single numeric key, and order within a group doesn't matter.
    partitioned = members.repartition("group").sortWithinPartitions("group")
    return partitioned.mapInArrow(
        partial(_link_small_group_batches, comparer), "node long, to long"
    )


def _build_blocks_with_pivots(members: DataFrame) -> DataFrame:
    n_blocks = least(ceil(col("total") / BLOCK_BYTES), ceil(col("n_rows") / 2))
    n_pivots = least(lit(_N_PIVOTS), col("n_rows") / n_blocks)
    # Sample by node hash so that groups with mostly the same members get the same pivots.
    is_sampled = (F.hash("node") / 2**32 + 0.5) * col("n_rows") < n_pivots
    is_pivot = is_sampled | (col("node") == col("group"))
    block_id = pmod(xxhash64("node"), n_blocks)
    blocks = when(is_pivot, sequence(lit(0), n_blocks - 1)).otherwise(array(block_id))
    # Each member of a multi-block group is tracked once, in its assigned block.
    tracked = (n_blocks > 1) & (col("low") == block_id)
    # Pivots sort first, so the rows they connect get the same root in every block.
    tile_cols = {
        "side": (~is_pivot).cast("int"),
        "root": col("node"),
        "tracked": tracked,
    }
    tiles = members.withColumn("low", explode(blocks)).withColumns(tile_cols)
    return tiles.withColumn("high", col("low")).drop("n_rows", "total")


def _find_disconnected_groups(tracked: DataFrame) -> DataFrame:
    """Return the groups that have more than one component.

    ``main`` is the largest by weight. ``n_outer`` and ``n_inner`` count blocks outside and in it.
    """
    size_aggs = F.sum("weight").alias("part"), count("*").alias("n")
    component_sizes = tracked.groupBy("group", "root").agg(*size_aggs)
    return (
        component_sizes.groupBy("group")
        .agg(
            F.sum("n").alias("n_rows"),
            max_by("root", "part").alias("main"),
            ceil((F.sum("part") - F.max("part")) / BLOCK_BYTES).alias("n_outer"),
            ceil(F.max("part") / BLOCK_BYTES).alias("n_inner"),
        )
        .filter("n_outer > 0")
    )


def _build_block_pairs(members: DataFrame) -> DataFrame:
    """Pair each block outside the main component with all its group's blocks, including itself."""
    is_inner = col("root") == col("main")
    node_hash = xxhash64("node")
    n_outer = col("n_outer")
    block_id = when(is_inner, n_outer + pmod(node_hash, "n_inner")).otherwise(
        pmod(node_hash, n_outer)
    )
    n_partners = when(is_inner, n_outer).otherwise(n_outer + col("n_inner"))
    tile_cols = {
        "low": least(block_id, "partner"),
        "high": greatest(block_id, "partner"),
        "side": (block_id > col("partner")).cast("int"),
        "tracked": lit(False),
    }
    tiles = members.withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
    return tiles.withColumns(tile_cols).drop(
        "partner", "n_rows", "main", "n_outer", "n_inner"
    )


def tie_groups(members: DataFrame) -> DataFrame:
    """Link every member to the smallest node in its group, without any comparisons."""
    aggs = F.min("node").alias("to"), count("*").alias("n_rows")
    min_nodes = store(members.groupBy("group").agg(*aggs))
    return join_group_summary(members, min_nodes, ["group"], ["node"]).selectExpr(
        "node AS root", "to"
    )


def link_groups(
    members: DataFrame,
    payloads: DataFrame,
    comparer: PairPredicateFactory,
    link_scattered: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return links that give the same connected components as comparing all pairs in each group.

    ``members`` is the output of ``drop_singleton_groups``. ``payloads`` is a materialized table
    with one row per node, whose columns are included in the batches passed to ``comparer``. A
    member whose node id equals its group id is always a pivot. If given, ``link_scattered``
    computes the links for the members of all scattered groups.
    """
    with_payloads = payloads.join(broadcast_if_few(members), "node")
    first_pass = _compare(_build_blocks_with_pivots(with_payloads), comparer)
    links = first_pass.filter("root != to").select("root", "to")
    tracked = first_pass.filter("tracked").selectExpr(
        "group", "root AS node", "weight", "to AS root"
    )
    groups = store(_find_disconnected_groups(tracked))
    is_scattered = col("n_outer") > MAX_OUTER_BLOCKS
    if link_scattered and not groups.filter(is_scattered).isEmpty():
        scattered = join_group_summary(tracked, groups, ["group"], ["node"]).filter(
            is_scattered
        )
        links = links.union(
            link_scattered(store(scattered.select("group", "node", "weight")))
        )
        groups = groups.filter(~is_scattered)
    if groups.isEmpty():
        return links
    with_payloads = payloads.join(broadcast_if_few(tracked), "node")
    unresolved = join_group_summary(with_payloads, groups, ["group"], ["node"])
    tiles = _build_block_pairs(unresolved.filter(isnotnull("main")))
    count_exprs = "sum(n_outer + n_inner)", "sum(n_outer * (n_outer + 2 * n_inner))"
    n_blocks, n_replicas = groups.selectExpr(*count_exprs).first()
    n_rounds = -(-n_replicas // max(n_blocks, LEAST_BLOCKS_AT_ONCE))
    for round_idx in range(n_rounds):
        round_tiles = tiles.filter(
            pmod(xxhash64(*_TILE_KEY), lit(n_rounds)) == round_idx
        )
        links = links.union(_compare(round_tiles, comparer).select("root", "to"))
    return links
