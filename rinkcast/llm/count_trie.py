"""A trie of count vectors for bounded-distance search and for partitioning similarity joins.

A vector packs up to 15 counts from 0 to 15 into one long, with the first count most significant.
Level i of the trie branches on count i. The top levels of a table's trie partition it into blocks
of bounded size, and the same search finds the other blocks that each row must probe.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    expr,
    inline,
    lit,
    sequence,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from rinkcast.llm.arrays import (
    lengths_to_bounds,
    coalesce_batches,
    list_column,
    owners,
    concat_ranges,
    run_bounds,
)

COUNT_BITS = 4
MAX_COUNT = (1 << COUNT_BITS) - 1
MAX_LEVELS = 15

# Branches with less than this fraction of all rows are never split, so the partitioning trie has
# at most MAX_LEVELS / _MIN_FRACTION inner nodes, regardless of table size.
_MIN_FRACTION = 2.0**-16

_ROWS_PER_BATCH = 1 << 16

# Takes a block's own rows (the build side) and batches of probe rows, and yields their matches.
BlockMatcher = Callable[
    [pa.RecordBatch, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]
]


def pack_counts(counts: np.ndarray) -> np.ndarray:
    """Pack each row of counts into a vector. Capping counts at 15 never increases a distance."""
    shifts = COUNT_BITS * np.arange(counts.shape[1])[::-1]
    return (np.minimum(counts, MAX_COUNT).astype(np.int64) << shifts).sum(axis=1)


class Budget(NamedTuple):
    """Limits on a vector's total positive, negative and absolute differences from the query."""

    surplus: int
    deficit: int
    total: int

    def changes(self) -> range:
        """Return the range of deltas that the budget allows for a single count."""
        return range(-min(self.deficit, self.total), min(self.surplus, self.total) + 1)

    def after(self, delta: int) -> "Budget":
        """Return the budget remaining after one count differs by ``delta``."""
        surplus = self.surplus - max(delta, 0)
        deficit = self.deficit + min(delta, 0)
        return Budget(surplus, deficit, self.total - abs(delta))


class CountTrie(NamedTuple):
    """Array-backed trie. ``children[node, count]`` is an inner node, ``~leaf``, or 0 if absent."""

    n_levels: int
    children: np.ndarray

    @classmethod
    def build(
        cls, vectors: np.ndarray, n_levels: int, depths: np.ndarray | None = None
    ):
        """Build a trie from vectors sorted in ascending order.

        Leaf i represents ``vectors[i]``, or its first ``depths[i]`` counts if ``depths`` is given.
        """
        depths = np.full(len(vectors), n_levels) if depths is None else depths
        leaves = np.arange(len(vectors))
        parents = np.zeros(len(vectors), np.int64)
        edges, n_nodes = [], 1
        for depth in range(1, n_levels + 1):
            prefixes = vectors[leaves] >> COUNT_BITS * (n_levels - depth)
            is_inner = depths[leaves] > depth
            targets = ~leaves
            offsets = run_bounds(prefixes[is_inner])
            targets[is_inner] = n_nodes + owners(offsets)
            edges.append((parents, prefixes & MAX_COUNT, targets))
            leaves = leaves[is_inner]
            parents = targets[is_inner]
            n_nodes = n_nodes + len(offsets) - 1
        children = np.zeros((n_nodes, MAX_COUNT + 1), np.int32)
        for parents, counts, targets in edges:
            children[parents, counts] = targets
        return cls(n_levels, children)

    def search(
        self, vectors: np.ndarray, budget: Budget
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Search depth first, yielding each (query index, leaf) pair within the budget once.

        Queries with the same deltas at each level are traversed together, so no step holds more
        entries than there are vectors.
        """
        stack = [(1, budget, np.arange(len(vectors)), np.zeros(len(vectors), np.int32))]
        while stack:
            depth, remaining, queries, nodes = stack.pop()
            query_counts = (
                vectors[queries] >> COUNT_BITS * (self.n_levels - depth) & MAX_COUNT
            )
            for delta in remaining.changes():
                counts = query_counts + delta
                children = self.children[nodes, counts & MAX_COUNT] * (
                    counts >> COUNT_BITS == 0
                )
                if (is_leaf := children < 0).any():
                    yield queries[is_leaf], ~children[is_leaf]
                if (is_inner := children > 0).any():
                    stack.append(
                        (
                            depth + 1,
                            remaining.after(delta),
                            queries[is_inner],
                            children[is_inner],
                        )
                    )


class _Blocks(NamedTuple):
    """A table's partitioning trie. Leaf i maps to the blocks in ``[bounds[i], bounds[i + 1])``."""

    trie: CountTrie
    bounds: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, n_levels: int, block_rows: int) -> "_Blocks":
        """Split branches until each fits a block. Only leaves of identical vectors need several."""
        max_rows = max(block_rows, int(df.count() * _MIN_FRACTION))
        suffix_bits = f"{COUNT_BITS} * ({n_levels} - depth)"
        leaves = (
            df.groupBy("vector")
            .count()
            .withColumn("depth", explode(sequence(lit(1), lit(n_levels))))
            .groupBy(
                "depth", expr(f"shiftright(vector, {suffix_bits})").alias("prefix")
            )
            .agg(F.sum("count").alias("n"))
            .groupBy("depth", shiftright("prefix", COUNT_BITS))
            .agg(
                F.sum("n").alias("total"), expr("collect_list((prefix, n)) AS branches")
            )
            .filter(f"depth = 1 OR total > {max_rows}")
            .select("depth", inline("branches"))
            .filter(f"depth = {n_levels} OR n <= {max_rows}")
            .selectExpr(f"shiftleft(prefix, {suffix_bits}) AS vector", "depth", "n")
        )
        vectors, depths, sizes = map(
            np.asarray, leaves.toArrow().sort_by("vector").columns
        )
        return cls(
            CountTrie.build(vectors, n_levels, depths),
            lengths_to_bounds(-(-sizes // max_rows)),
        )

    def itinerary(self, vectors: np.ndarray, salts: np.ndarray, budget: Budget):
        """Return row indices, target blocks and probe flags. Rows only probe later blocks."""
        rows, leaves = map(
            np.concatenate, zip(*self.trie.search(vectors, Budget(0, 0, 0)))
        )
        first_blocks = self.bounds[leaves]
        build_blocks = np.empty(len(vectors), np.int64)
        build_blocks[rows] = first_blocks + salts[rows] % (
            self.bounds[leaves + 1] - first_blocks
        )
        rows, leaves = map(np.concatenate, zip(*self.trie.search(vectors, budget)))
        first_blocks = np.maximum(self.bounds[leaves], build_blocks[rows])
        counts = np.maximum(self.bounds[leaves + 1] - first_blocks, 0)
        rows = rows.repeat(counts)
        blocks = concat_ranges(first_blocks, counts)
        return rows, blocks, blocks != build_blocks[rows]


def _route_to_blocks(
    blocks: Broadcast, budget: Budget, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trie, block_offsets = blocks.value
    layout = _Blocks(CountTrie(*trie), block_offsets)
    for batch in coalesce_batches(batches, _ROWS_PER_BATCH):
        vectors = batch["vector"].to_numpy()
        salts = batch["salt"].to_numpy()
        rows, targets, is_probe = layout.itinerary(vectors, salts, budget)
        order = np.argsort(2 * targets + is_probe)
        offsets = run_bounds(targets[order], is_probe[order])
        packed = list_column(
            batch.drop_columns("salt").take(rows[order]).to_struct_array(), offsets
        )
        targets = targets[order[offsets[:-1]]]
        is_probe = is_probe[order[offsets[:-1]]]
        yield pa.record_batch({"block": targets, "visiting": is_probe, "rows": packed})


def _match_blocks(
    meeting: BlockMatcher, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    runs = (
        (block, is_probe, pa.RecordBatch.from_struct_array(rows.values))
        for blocks, probe_flags, row_lists in (batch.columns for batch in batches)
        for block, is_probe, rows in zip(
            blocks.to_pylist(), probe_flags.to_pylist(), row_lists
        )
    )
    for _, block_runs in groupby(runs, itemgetter(0)):
        sides = (
            map(itemgetter(2), side) for _, side in groupby(block_runs, itemgetter(1))
        )
        build_rows = pa.concat_batches(list(next(sides)))
        yield from meeting(
            build_rows, coalesce_batches(next(sides, ()), _ROWS_PER_BATCH)
        )


def join_neighbours(
    df: DataFrame,
    n_levels: int,
    budget: Budget,
    block_rows: int,
    meeting: BlockMatcher,
    schema: str,
) -> DataFrame:
    """Co-locate each pair of rows whose ``vector`` values are within the budget, exactly once.

    Either both rows belong to the same block, or one probes the other's block. A task holds one
    block in memory, up to about ``block_rows`` rows, and streams the probe rows through the
    ``meeting`` callback. ``df`` must be materialized, and the budget must be symmetric (equal
    surplus and deficit).
    """
    spark = df.sparkSession
    layout = _Blocks.fit(df, n_levels, block_rows)
    broadcast_layout = spark.sparkContext.broadcast((tuple(layout.trie), layout.bounds))
    run_schema = StructType.fromDDL("block long, visiting boolean").add(
        "rows", ArrayType(df.schema)
    )
    # Matching dominates the cost, so AQE must not coalesce partitions based on their input size.
    n_partitions = min(
        len(layout.bounds), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        df.withColumn("salt", xxhash64(*df.columns))
        .mapInArrow(partial(_route_to_blocks, broadcast_layout, budget), run_schema)
        .repartition(n_partitions, "block")
        .sortWithinPartitions("block", "visiting")
        .mapInArrow(partial(_match_blocks, meeting), schema)
    )
