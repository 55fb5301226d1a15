"""Task-local training of branches: subtrees whose rows fit in one task, grown to full depth.

Branches are assigned to partitions of roughly equal weight. A row is shuffled once to each
partition that needs it, regardless of how many of that partition's trees sampled it. Each task
grows many branches together, level by level.

Large trees don't share partitions, so each needs its own copy of the rows. Partitions are therefore
processed in rounds, and only one round's shuffle data is on disk at a time.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rinkcast.functions.memory import release_unused_memory
from rinkcast.learning import cuts
from rinkcast.learning.crown import Crown
from rinkcast.learning.cuts import (
    CHUNK_CELLS,
    MAX_EXACT_SPLIT_ROWS,
    Splits,
    weights_and_sums,
)
from rinkcast.learning.groves import CROWN, PART_SCHEMA, build_part_row
from rinkcast.learning.shards import (
    KEYED_SCHEMA,
    N_QUANTILES,
    iter_rows,
    keyed_batch,
    serialize_arrays,
    positions_by_key,
    unpack,
)
from rinkcast.learning.trees import Trees
from rinkcast.learning.waves import Places, Wave

# Target size (rows x features) of a group of branches that a task processes together.
_GROUP_CELLS = 1 << 22

# Target size (nodes x features) of a chunk of histograms scanned together, bin by bin.
_SCAN_CELLS = 1 << 13


class _SampledRows(NamedTuple):
    """Sampled rows, sorted by branch and then by label."""

    rows: np.ndarray
    weights: np.ndarray
    labels: np.ndarray
    tallies: np.ndarray


class _Open(NamedTuple):
    """Frontier nodes with their tree seeds and concatenated sample indices (``entries``)."""

    nodes: np.ndarray
    seeds: np.ndarray
    sizes: np.ndarray
    entries: np.ndarray

    def only(self, mask: np.ndarray) -> "_Open":
        entries = self.entries[mask.repeat(self.sizes)]
        return _Open(self.nodes[mask], self.seeds[mask], self.sizes[mask], entries)


def _concat_fields(tuple_type: type, parts: Sequence[tuple]):
    return tuple_type(*map(np.concatenate, zip(*parts)))


class _BranchGrower:
    """Grows one forest's branches from the rows in a task.

    Each large node has a histogram slot. Its larger child reuses that slot after the smaller
    child's rows are subtracted. The smaller child gets the lowest free slot, so only as many slots
    as the widest level needs are ever written to and consume memory.
    """

    def __init__(
        self,
        matrix: np.ndarray,
        cells: np.ndarray,
        edges: np.ndarray,
        samples: _SampledRows,
    ):
        self.matrix = matrix
        self.cells = cells
        self.edges = edges
        self.drawn = samples
        self.width = matrix.shape[1]

    def grow(
        self, sizes: np.ndarray, seeds: np.ndarray, default_value: float
    ) -> tuple[Trees, np.ndarray]:
        """Grow branches of the given sizes; return the subtrees and error reduction per feature."""
        self.trees, self.n_nodes = Trees.leaves(len(sizes) + 2 * sizes.sum()), len(
            sizes
        )
        self.trees.values[: len(sizes)], self.weights = default_value, np.zeros(
            len(self.trees.left)
        )
        starts = sizes.cumsum() - sizes
        group_rows = _GROUP_CELLS // self.width + 1
        n_slots = (group_rows + sizes.max()) // (MAX_EXACT_SPLIT_ROWS + 1)
        self.histograms = np.empty((n_slots, N_QUANTILES, self.width))
        for _, roots in positions_by_key(starts // group_rows, sizes > 0):
            entries = starts[roots[0]] + np.arange(sizes[roots].sum())
            self._grow_small(
                self._grow_large(_Open(roots, seeds[roots], sizes[roots], entries))
            )

        splits = np.flatnonzero(self.trees.is_split)
        values = self.trees.values
        left = self.trees.left[splits]
        weight_factor = (
            self.weights[left] * self.weights[left + 1] / self.weights[splits]
        )
        gains = weight_factor * np.square(values[left] - values[left + 1])
        return self.trees, np.bincount(self.trees.features[splits], gains, self.width)

    def _measure(self, level: _Open) -> np.ndarray:
        """Record each node's weight and mean label, and return a mask of the impure nodes."""
        weights = self.drawn.weights[level.entries]
        labels = self.drawn.labels[level.entries]
        starts = level.sizes.cumsum() - level.sizes
        min_labels = labels[starts]
        max_labels = labels[starts + level.sizes - 1]
        self.weights[level.nodes] = totals = np.add.reduceat(weights, starts)
        means = np.add.reduceat(weights * labels, starts) / totals
        self.trees.values[level.nodes] = np.minimum(
            np.maximum(means, min_labels), max_labels
        )
        return min_labels < max_labels

    def _split(self, level: _Open, splits: Splits) -> _Open:
        """Apply the valid splits and return the children in (left, right) pairs."""
        if not (is_valid := splits.features >= 0).all():
            level, splits = level.only(is_valid), Splits(
                *(column[is_valid] for column in splits)
            )
        children = np.arange(self.n_nodes, self.n_nodes + 2 * len(level.nodes))
        self.trees.left[level.nodes], self.n_nodes = children[::2], self.n_nodes + len(
            children
        )
        self.trees.features[level.nodes], self.trees.thresholds[level.nodes] = splits
        parents = np.arange(len(level.nodes)).repeat(level.sizes)
        values = self.matrix[self.drawn.rows[level.entries], splits.features[parents]]
        child_idx = 2 * parents + (values > splits.thresholds[parents])
        order = np.argsort(
            child_idx.astype(np.min_scalar_type(len(children))), kind="stable"
        )
        return _Open(
            children,
            level.seeds.repeat(2),
            np.bincount(child_idx),
            level.entries[order],
        )

    def _tally(self, level: _Open, slots: np.ndarray, sign: int) -> None:
        rows = self.drawn.rows[level.entries]
        packed_stats = sign * self.drawn.tallies[level.entries]
        cuts.update_histograms(
            self.histograms, slots.repeat(level.sizes), self.cells, rows, packed_stats
        )

    def _grow_large(self, level: _Open) -> _Open:
        """Split large nodes using histograms and return the small nodes still to be split."""
        is_large = level.sizes > MAX_EXACT_SPLIT_ROWS
        small_nodes = []
        slots = is_large.cumsum() - 1
        self.histograms[slots[is_large]] = 0
        self._tally(level.only(is_large), slots[is_large], 1)
        while True:
            is_impure = self._measure(level)
            is_large = level.sizes > MAX_EXACT_SPLIT_ROWS
            small_nodes.append(level.only(is_impure & ~is_large))
            level = level.only(is_impure & is_large)
            slots = slots[is_impure & is_large]
            if not len(slots):
                return _concat_fields(_Open, small_nodes)
            splits = self._cuts_by_histogram(level, slots)
            level = self._split(level, splits)
            slots = self._inherit(level, slots[splits.features >= 0])

    def _cuts_at_edges(self, slots: np.ndarray, seeds: np.ndarray) -> Splits:
        by_bin = self.histograms.reshape(-1, self.width)
        starts = slots * N_QUANTILES
        cumulative = accumulate(
            by_bin.take(starts + i, axis=0) for i in range(N_QUANTILES - 1)
        )
        totals = self.histograms[slots, :, :1].sum(axis=1).repeat(self.width, axis=1)
        left_stats = map(weights_and_sums, cumulative)
        features = cuts.best_features_at_edges(
            left_stats, weights_and_sums(totals), seeds
        )
        cumulative = self.histograms[slots, :, features].T.cumsum(axis=0)
        return cuts.find_histogram_splits(
            features, weights_and_sums(cumulative), self.edges
        )[0]

    def _cuts_by_histogram(self, level: _Open, slots: np.ndarray) -> Splits:
        chunks = np.array_split(
            np.arange(len(slots)), len(slots) * self.width // _SCAN_CELLS + 1
        )
        chunk_splits = [
            self._cuts_at_edges(slots[chunk], level.seeds[chunk]) for chunk in chunks
        ]
        splits = _concat_fields(Splits, chunk_splits)
        ends = level.sizes.cumsum()
        for i in np.flatnonzero(splits.features < 0):
            entries = level.entries[ends[i] - level.sizes[i] : ends[i]]
            values = self.matrix[self.drawn.rows[entries]]
            fallback = cuts.find_midrange_splits(
                values.min(axis=0)[None], values.max(axis=0)[None]
            )
            splits.features[[i]], splits.thresholds[[i]] = fallback
        return splits

    def _inherit(self, children: _Open, slots: np.ndarray) -> np.ndarray:
        """Derive large children's histograms by subtraction and return every child's slot."""
        is_large = children.sizes.reshape(-1, 2) > MAX_EXACT_SPLIT_ROWS
        is_smaller = children.sizes.reshape(-1, 2).argmin(axis=1)[:, None] == [0, 1]
        any_large = is_large[~is_smaller]
        both_large = is_large[is_smaller]
        smaller_slots = slots.copy()
        is_free = np.ones(len(self.histograms), bool)
        is_free[slots[any_large]] = False
        smaller_slots[both_large] = np.flatnonzero(is_free)[: both_large.sum()]
        slot_pairs = np.column_stack([slots, smaller_slots])[both_large].tolist()
        for larger, smaller in slot_pairs:
            self.histograms[smaller] = self.histograms[larger]
        self._tally(
            children.only((is_smaller & any_large[:, None]).ravel()),
            slots[any_large],
            -1,
        )
        for larger, smaller in slot_pairs:
            self.histograms[smaller] -= self.histograms[larger]
        return np.where(is_smaller, smaller_slots[:, None], slots[:, None]).ravel()

    def _grow_small(self, pending: _Open) -> None:
        """Grow small nodes using exact splits, largest first.

        Children are smaller than their parents, so one pass in descending size order is enough.
        """
        while size := pending.sizes.max(initial=0):
            level = pending.only(pending.sizes == size)
            rest = pending.only(pending.sizes < size)
            chunk_splits = []
            step = 4 * CHUNK_CELLS // (size * self.width + (1 << size)) + 1
            for start in range(0, len(level.nodes), step):
                entries = level.entries.reshape(-1, size)[start : start + step]
                values = self.matrix.take(self.drawn.rows[entries.T], axis=0)
                weights_and_labels = (
                    self.drawn.weights[entries],
                    self.drawn.labels[entries],
                )
                chunk_splits.append(
                    cuts.find_exact_splits(
                        values, *weights_and_labels, level.seeds[start : start + step]
                    )
                )
            children = self._split(level, _concat_fields(Splits, chunk_splits))
            pending = _concat_fields(
                _Open, [rest, children.only(self._measure(children))]
            )


def partition_branches(
    crown: Crown, target_weight: int, min_partitions: int
) -> np.ndarray:
    """Return the partition id of each branch, and ``CROWN`` for all other nodes.

    Branches of the same tree are assigned contiguously.
    """
    parts = np.full(len(crown.owners), CROWN)
    branches = np.flatnonzero(crown.is_branch)
    branches = branches[np.argsort(crown.owners[branches], kind="stable")]
    weights = crown.weights[branches]
    buckets = (weights.cumsum() - weights) // min(
        target_weight, max(weights.sum() / min_partitions, 1)
    )
    parts[branches] = np.unique(buckets, return_inverse=True)[1]
    return parts


def _emit_partition_rows(
    wave: Wave, crown: Crown, parts: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, shard, assignments in wave.row_groups(
        crown.trees, crown.owners[parts != CROWN], batches
    ):
        # A tree's partition must be emitted even if the tree sampled no rows.
        entries_by_part = dict.fromkeys(parts[: len(wave.seeds)].tolist(), slice(0))
        target_parts = parts[assignments.nodes]
        entries_by_part |= positions_by_key(target_parts, target_parts != CROWN)
        entries_by_part.pop(CROWN, None)
        for part, entries in entries_by_part.items():
            selected = assignments.pick(entries)
            row_mask = np.zeros(len(shard.ids), bool)
            row_mask[selected.rows] = True
            selected = selected._replace(
                rows=row_mask.cumsum(dtype=np.int32)[selected.rows] - 1
            )
            yield keyed_batch(
                part,
                serialize_arrays(
                    [shard.features[row_mask], shard.labels[row_mask], *selected]
                ),
            )


def _assemble_partition(
    payloads: Iterable[bytes], edges: np.ndarray
) -> list[np.ndarray]:
    """Assemble a partition's features, histogram cells, labels and node assignments.

    Payloads from ``_emit_partition_rows`` are appended to buffers that grow in place, to avoid
    holding a second copy of the rows in memory.
    """
    buffers, n_rows = defaultdict(bytearray), 0
    for matrix, labels, rows, *rest in map(unpack, payloads):
        columns = (
            matrix,
            cuts.to_cells(cuts.to_bins(matrix, edges)),
            labels,
            rows + n_rows,
            *rest,
        )
        n_rows += len(labels)
        for i, column in enumerate(columns):
            buffers[i, column.dtype, column.shape[1:]] += column.tobytes()
    return [
        np.frombuffer(buffer, dtype).reshape(-1, *shape)
        for (_, dtype, shape), buffer in buffers.items()
    ]


def _grow_partition(
    wave: Wave,
    owners: np.ndarray,
    part: int,
    branches: np.ndarray,
    payloads: Iterable[bytes],
) -> Iterator[pa.RecordBatch]:
    matrix, cells, labels, *columns = _assemble_partition(payloads, wave.edges)
    release_unused_memory()
    assignments = Places(*columns)
    entries_by_member = dict(positions_by_key(wave.members[owners[assignments.nodes]]))
    for member, idx in positions_by_key(wave.members[owners[branches]]):
        selected = assignments.pick(entries_by_member.get(member, slice(0)))
        tree_ids = owners[branches[idx]]
        order = np.lexsort((selected.weights, labels[selected.rows], selected.nodes))
        rows, nodes, weights = selected.pick(order)
        packed_stats = wave.tallies(owners[nodes], labels[rows], weights)
        samples = _SampledRows(
            rows, weights.astype(np.float64), labels[rows], packed_stats
        )
        sizes = np.diff(np.searchsorted(nodes, branches[idx]), append=len(nodes))
        grower = _BranchGrower(matrix, cells, wave.edges, samples)
        subtrees, gains = grower.grow(
            sizes, wave.seeds[tree_ids], wave.labels.mean[tree_ids[0]]
        )
        yield build_part_row(
            member,
            part,
            subtrees.to_bytes(subtrees.by_level(np.arange(len(idx)))),
            gains,
        )


def _grow_partitions(
    wave: Wave, owners: np.ndarray, parts: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for part, records in groupby(iter_rows(batches), itemgetter(0)):
        branches = np.flatnonzero(parts == part)
        yield from _grow_partition(
            wave, owners, part, branches, map(itemgetter(1), records)
        )
        release_unused_memory()


def grow_branches(
    shards_df: DataFrame,
    wave: Wave,
    crown: Crown,
    parts: np.ndarray,
    parts_per_round: int,
) -> Iterator[DataFrame]:
    """Grow the branches, producing one ``PART_SCHEMA`` row per forest in each partition.

    Yields one DataFrame per round of up to ``parts_per_round`` partitions. Each round shuffles only
    the rows of ``shards_df`` that its partitions need.
    """
    n_parts = int(parts.max()) + 1
    for start in range(0, n_parts, parts_per_round):
        round_parts = np.where(
            (parts >= start) & (parts < start + parts_per_round), parts, CROWN
        )
        yield (
            shards_df.mapInArrow(
                partial(_emit_partition_rows, wave, crown, round_parts), KEYED_SCHEMA
            )
            .repartitionById(
                min(parts_per_round, n_parts - start), col("key").cast("int")
            )
            .mapInArrow(
                partial(_grow_partitions, wave, crown.owners, round_parts), PART_SCHEMA
            )
        )
