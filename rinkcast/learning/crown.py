"""Distributed training of the crown: the upper tree nodes with too many rows for one task.

As in PLANET (Panda et al., 2009), each iteration grows one level of all trees, and every row group
routes its rows to nodes using the existing splits. Only the lower-weight sibling's histogram is
built from rows; the other is derived by subtracting it from the parent's stored histogram. If a
node has few rows in a group, those rows are shuffled instead, as they are smaller than a histogram.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from rinkcast.learning.cuts import (
    WEIGHT_UNIT,
    Splits,
    find_histogram_splits,
    find_midrange_splits,
    best_features_at_edges,
    build_histogram,
    to_bins,
    to_cells,
)
from rinkcast.learning.shards import (
    N_QUANTILES,
    TrainingData,
    iter_rows,
    positions_by_key,
)
from rinkcast.learning.trees import Trees
from rinkcast.learning.waves import Wave
from rinkcast.session import large_shuffle_lock, materialize_as_parquet

# Number of binned rows that take as much space as one histogram.
DENSE_ROWS = 2 * N_QUANTILES * 8

# Per-task aggregation limits: sample weight from one node, and number of partial histograms.
PART_WEIGHT = 1 << 20
FAN_IN = 512

_PARTIAL_BYTES = 8 << 20

# Payload types for the ``kind`` column. For a parent histogram, ``kind`` is the sibling's node id.
_ROWS, _HISTOGRAM = -2, -1
_PARTIAL_SCHEMA = "node long, part long, kind long, payload binary"
_SPLIT_CANDIDATE_SCHEMA = (
    "node long, weight double, total double, feature long, threshold double, "
    "left_weight double, left_sum double, payload binary"
)


class Crown(NamedTuple):
    """The upper levels of a batch of trees, with each node's tree id, weight and split gain.

    ``is_branch`` marks nodes small enough to be grown from their rows in a single task.
    """

    trees: Trees
    owners: np.ndarray
    weights: np.ndarray
    gains: np.ndarray
    is_branch: np.ndarray

    @classmethod
    def roots(cls, wave: Wave) -> "Crown":
        """Initialize each root with the mean label. It stays a leaf if all labels are equal."""
        n_trees = len(wave.seeds)
        trees = Trees.leaves(n_trees)
        weights = wave.labels.n_train.copy()
        trees.values[:] = wave.labels.mean
        return cls(
            trees,
            np.arange(n_trees),
            weights,
            np.zeros(n_trees),
            wave.labels.spread > 0,
        )

    def split(self, nodes: np.ndarray, splits: Splits, weights: np.ndarray) -> "Crown":
        """Return a copy with two child branches added under each of ``nodes``.

        ``weights`` has one row of (left, right) child weights per node.
        """
        n_existing = len(self.owners)
        trees = Trees.leaves(len(self.owners) + weights.size)
        for column, existing in zip(trees, self.trees):
            column[:n_existing] = existing
        trees.left[nodes] = n_existing + 2 * np.arange(len(nodes))
        trees.features[nodes], trees.thresholds[nodes] = splits
        zeros = np.zeros(weights.size)
        child_fields = self.owners[nodes].repeat(2), weights.ravel(), zeros, zeros == 0
        return Crown(trees, *map(np.concatenate, zip(self[1:], child_fields)))


class _SplitCandidates(NamedTuple):
    """Each node's totals, best bin-edge split and left-child statistics."""

    nodes: np.ndarray
    weights: np.ndarray
    totals: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    left_weights: np.ndarray
    left_sums: np.ndarray

    def gains(self) -> np.ndarray:
        """Return each split's reduction in squared error, in quantized label units."""
        deviation = self.left_sums * self.weights - self.left_weights * self.totals
        denominator = (
            self.left_weights * (self.weights - self.left_weights) * self.weights
        )
        return deviation * deviation / np.maximum(denominator, 1)


def _partials_to_batch(
    nodes: np.ndarray, parts: np.ndarray, kind: int, payloads: list
) -> pa.RecordBatch:
    kinds = np.full(len(nodes), kind)
    payloads = pa.array(payloads, pa.binary())
    return pa.record_batch(
        {"node": nodes, "part": parts, "kind": kinds, "payload": payloads}
    )


def _compute_partial_histograms(
    wave: Wave, crown: Crown, n_parts: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each row group's histogram or binned rows for every node with ``n_parts > 0``."""
    for key, shard, assignments in wave.row_groups(
        crown.trees, crown.owners[n_parts > 0], batches
    ):
        rows, nodes, weights = assignments.pick(n_parts[assignments.nodes] > 0)
        packed_stats = wave.tallies(crown.owners[nodes], shard.labels[rows], weights)
        bins = to_bins(shard.features, wave.edges)
        cells = to_cells(bins)
        is_dense = np.bincount(nodes)[nodes] >= DENSE_ROWS
        for node, idx in positions_by_key(nodes, is_dense):
            histogram = build_histogram(cells, rows[idx], packed_stats[idx]).tobytes()
            yield _partials_to_batch(
                np.array([node]), key % n_parts[[node]], _HISTOGRAM, [histogram]
            )
        sparse_idx, record_size = (
            np.flatnonzero(~is_dense),
            bins.shape[1] + packed_stats.itemsize,
        )
        sparse_idx, step = (
            sparse_idx[np.argsort(nodes[sparse_idx])],
            _PARTIAL_BYTES // record_size + 1,
        )
        for idx in (
            sparse_idx[start : start + step]
            for start in range(0, len(sparse_idx), step)
        ):
            records = np.hstack(
                [bins[rows[idx]], packed_stats[idx, None].view(np.uint8)]
            ).tobytes()
            unique_nodes, starts = np.unique(
                nodes[idx].astype(np.int64), return_index=True
            )
            offsets = [*(starts * record_size).tolist(), len(records)]
            payloads = [
                records[start:stop] for start, stop in zip(offsets, offsets[1:])
            ]
            yield _partials_to_batch(
                unique_nodes, key % n_parts[unique_nodes], _ROWS, payloads
            )


def _sum_histograms(width: int, partials: Iterable[tuple]) -> dict[int, np.ndarray]:
    """Sum a node's partials into one histogram, keyed by ``_HISTOGRAM``.

    The parent's histogram, if present, is keyed by the sibling's node id.
    """
    histograms = {_HISTOGRAM: np.zeros((2, N_QUANTILES, width))}
    records = bytearray()

    def flush_records() -> None:
        table = np.frombuffer(
            bytes(records), [("bins", np.uint8, (width,)), ("tally", np.float64)]
        )
        cells = to_cells(table["bins"])
        histograms[_HISTOGRAM] += build_histogram(
            cells, np.arange(len(table)), table["tally"]
        )
        records.clear()

    for *_, kind, payload in partials:
        if kind != _ROWS:
            histograms[kind] = histograms.get(kind, 0) + np.frombuffer(payload).reshape(
                2, N_QUANTILES, width
            )
            continue
        records.extend(payload)
        if len(records) > _PARTIAL_BYTES:
            flush_records()
    flush_records()
    return histograms


def _merge_partial_histograms(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (node, part), partials in groupby(iter_rows(batches), itemgetter(0, 1)):
        merged = _sum_histograms(width, partials)[_HISTOGRAM].tobytes()
        yield _partials_to_batch(
            np.array([node]), np.array([part // FAN_IN]), _HISTOGRAM, [merged]
        )


def _find_best_splits(
    wave: Wave, owners: np.ndarray, limit: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the best split of each node and its sibling, with the histogram if a child needs it."""
    names = [field.split()[0] for field in _SPLIT_CANDIDATE_SCHEMA.split(", ")]
    for aggregated_node, partials in groupby(iter_rows(batches), itemgetter(0)):
        histograms = _sum_histograms(wave.edges.shape[1], partials)
        node_hist = histograms.pop(_HISTOGRAM)
        for node, hist in [
            (aggregated_node, node_hist),
            *(
                (sibling, parent_hist - node_hist)
                for sibling, parent_hist in histograms.items()
            ),
        ]:
            weights, sums = hist.cumsum(axis=1)
            *left_stats, totals = zip(weights[:, None], sums[:, None])
            best = best_features_at_edges(
                left_stats, totals, wave.seeds[owners[[node]]]
            )
            splits, (last_bin,) = find_histogram_splits(
                best, (weights[:, best], sums[:, best]), wave.edges
            )
            (feature,), (threshold,) = splits
            weight, left_weight = weights[[-1, last_bin], feature] / WEIGHT_UNIT
            payload = (
                hist.tobytes()
                if max(left_weight, weight - left_weight) > limit
                else b""
            )
            fields = node, weight, sums[-1, 0], feature, float(threshold), left_weight
            yield pa.record_batch(
                [[x] for x in (*fields, sums[last_bin, feature], payload)], names
            )


def _compute_node_ranges(
    wave: Wave, crown: Crown, wanted: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, shard, assignments in wave.row_groups(
        crown.trees, crown.owners[wanted], batches
    ):
        for node, idx in positions_by_key(
            assignments.nodes, np.isin(assignments.nodes, wanted)
        ):
            arrays = (
                shard.features[assignments.rows[idx]],
                shard.labels[assignments.rows[idx]],
            )
            mins, maxs = (
                np.append(*(f(arr, axis=0) for arr in arrays)) for f in (np.min, np.max)
            )
            key_columns = {"node": np.full(len(mins), node), "at": np.arange(len(mins))}
            yield pa.record_batch({**key_columns, "low": mins, "high": maxs})


def _resolve_zero_gain_nodes(
    groups: DataFrame, wave: Wave, crown: Crown, candidates: _SplitCandidates
) -> None:
    """Use feature and label ranges to resolve nodes where no bin-edge split reduces the error.

    Such a node becomes a leaf if its labels or all its features are constant. Otherwise it is
    still split.
    """
    if not len(zero_gain_idx := np.flatnonzero(candidates.gains() == 0)):
        return
    nodes = candidates.nodes[zero_gain_idx]
    schema = "node long, at long, low double, high double"
    ranges = (
        groups.mapInArrow(partial(_compute_node_ranges, wave, crown, nodes), schema)
        .groupBy("node", "at")
        .agg(F.min("low"), F.max("high"))
        .toArrow()
        .sort_by([("node", "ascending"), ("at", "ascending")])
    )
    mins, maxs = (
        column.to_numpy().reshape(len(nodes), -1) for column in ranges.columns[2:]
    )
    no_split = candidates.features[zero_gain_idx] < 0
    fallbacks = find_midrange_splits(
        *np.float32([mins[no_split, :-1], maxs[no_split, :-1]])
    )
    (
        candidates.features[zero_gain_idx[no_split]],
        candidates.thresholds[zero_gain_idx[no_split]],
    ) = fallbacks
    candidates.left_weights[zero_gain_idx[no_split]] = candidates.left_sums[
        zero_gain_idx[no_split]
    ] = 0
    candidates.features[zero_gain_idx[mins[:, -1] == maxs[:, -1]]] = -1
    tree_ids = crown.owners[nodes]
    quantized_means = (
        candidates.totals[zero_gain_idx] / candidates.weights[zero_gain_idx]
    )
    means = wave.labels.lowest[tree_ids] + quantized_means * wave.label_steps[tree_ids]
    crown.trees.values[nodes] = means.clip(mins[:, -1], maxs[:, -1])


def _repartition_and_sort(df: DataFrame, *keys: str) -> DataFrame:
    return df.repartition(*keys).sortWithinPartitions(*keys)


def count_level(
    groups: DataFrame, wave: Wave, crown: Crown, counted: np.ndarray
) -> DataFrame:
    """Compute partial histograms for the ``counted`` nodes.

    Partials of high-weight nodes are merged in stages until they fit in a single task.
    """
    n_parts = np.zeros(len(crown.owners), np.int64)
    n_parts[counted] = np.ceil(crown.weights[counted] / PART_WEIGHT)
    partials_df = groups.mapInArrow(
        partial(_compute_partial_histograms, wave, crown, n_parts), _PARTIAL_SCHEMA
    )
    merge = partial(_merge_partial_histograms, wave.edges.shape[1])
    max_parts = n_parts.max()
    while max_parts > 1:
        partials_df = _repartition_and_sort(partials_df, "node", "part").mapInArrow(
            merge, _PARTIAL_SCHEMA
        )
        max_parts = math.ceil(max_parts / FAN_IN)
    return partials_df


def _apply_splits(wave: Wave, crown: Crown, candidates: _SplitCandidates, limit: int):
    """Apply the valid split candidates.

    Returns the updated crown, the nodes to aggregate next, and a parent-to-children lookup table
    for histogram subtraction.
    """
    candidates = _SplitCandidates(
        *(column[candidates.features >= 0] for column in candidates)
    )
    crown.gains[candidates.nodes] = (
        candidates.gains() * wave.label_steps[crown.owners[candidates.nodes]] ** 2
    )
    weights = np.column_stack(
        [candidates.left_weights, candidates.weights - candidates.left_weights]
    )
    # Child weights are unknown for midrange splits: either child may have almost all the weight.
    is_midrange = candidates.left_weights == 0
    weights[is_midrange] = candidates.weights[is_midrange, None]
    crown = crown.split(
        candidates.nodes, Splits(candidates.features, candidates.thresholds), weights
    )
    left = crown.trees.left[candidates.nodes]
    smaller_side = weights.argmin(axis=1)
    child_lookup = pa.table(
        {
            "parent": candidates.nodes,
            "node": left + smaller_side,
            "kind": left + 1 - smaller_side,
        }
    )
    has_large_child = weights.max(axis=1) > limit
    next_nodes = np.concatenate(
        [(left + smaller_side)[has_large_child], left[is_midrange] + 1]
    )
    return crown, next_nodes, child_lookup.filter(has_large_child & ~is_midrange)


def grow_crown(data: TrainingData, wave: Wave, limit: int) -> tuple[Crown, DataFrame]:
    """Split all nodes whose weight exceeds ``limit``. Return the crown and the row groups."""
    crown = Crown.roots(wave)
    groups = data.keyed_shards()
    parent_hist_dfs = []
    active_nodes = np.flatnonzero(crown.is_branch & (crown.weights > limit))
    while len(active_nodes):
        partials_df = reduce(
            DataFrame.union,
            parent_hist_dfs,
            count_level(groups, wave, crown, active_nodes),
        )
        find_splits = partial(_find_best_splits, wave, crown.owners, limit)
        with large_shuffle_lock(groups.sparkSession):
            candidates_df = materialize_as_parquet(
                _repartition_and_sort(partials_df, "node").mapInArrow(
                    find_splits, _SPLIT_CANDIDATE_SCHEMA
                )
            )
        candidates = _SplitCandidates(
            *map(
                np.array,
                candidates_df.drop("payload").toArrow().sort_by("node").columns,
            )
        )
        crown.weights[candidates.nodes] = candidates.weights
        crown.is_branch[crown.weights > limit] = False
        candidates = _SplitCandidates(
            *(column[candidates.weights > limit] for column in candidates)
        )
        _resolve_zero_gain_nodes(groups, wave, crown, candidates)
        crown, active_nodes, child_lookup = _apply_splits(
            wave, crown, candidates, limit
        )

        # Safe to broadcast: it has fewer rows than the crown, which is bounded by the wave size.
        child_lookup = broadcast(groups.sparkSession.createDataFrame(child_lookup))
        parents_df = candidates_df.withColumnRenamed("node", "parent").join(
            child_lookup, "parent"
        )
        parent_hist_dfs = [
            parents_df.selectExpr("node", "0L AS part", "kind", "payload")
        ]
    return crown, groups
