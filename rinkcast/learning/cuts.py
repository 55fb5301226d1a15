"""Vectorized split finding for regression tree nodes.

Every feature is a split candidate. Small nodes evaluate every threshold, while larger nodes only
evaluate bin edges. If all of a node's rows fall in the same bin for every feature, it is split at
the midpoint of the feature with the widest range.

All sums are integer-valued and therefore exact in any order, so a node's split does not depend on
where it is aggregated or how its rows are partitioned.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from rinkcast.learning.shards import N_QUANTILES

MAX_EXACT_SPLIT_ROWS = 12

# A *tally* packs a row's statistics into one double: the integer part is its weighted, quantized
# label and the fraction is its weight. Sums are exact for MAX_TALLIES rows of weight up to 15.
LABEL_STEPS = 1 << 16
WEIGHT_UNIT = 2.0**-18
MAX_TALLIES = 1 << 14

# Cells processed per chunk, sized to fit in the CPU cache.
CHUNK_CELLS = 1 << 15

# Membership matrix: column s flags the rows in the subset with bitmask s.
_SUBSETS = (
    np.arange(1 << MAX_EXACT_SPLIT_ROWS) >> np.arange(MAX_EXACT_SPLIT_ROWS)[:, None] & 1
).astype(np.float32)

# Sums of weights and of weighted labels.
Sums = tuple[np.ndarray, np.ndarray]


class Splits(NamedTuple):
    """One split per node. Rows above the threshold go right; feature -1 means no valid split."""

    features: np.ndarray
    thresholds: np.ndarray


def to_bins(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return each value's bin index, i.e. the number of its feature's edges below it."""
    bins = np.zeros(values.shape, np.uint8)
    chunk_size = CHUNK_CELLS // values.shape[1] + 1
    for start in range(0, len(values), chunk_size):
        above_edge = values[start : start + chunk_size, None] > edges
        above_edge.view(np.uint8).sum(axis=1, out=bins[start : start + chunk_size])
    return bins


def to_cells(bins: np.ndarray) -> np.ndarray:
    """Convert bin indices to flat indices into a (bin, feature) histogram."""
    n_features = bins.shape[1]
    dtype = np.min_scalar_type(N_QUANTILES * n_features)
    return bins * dtype.type(n_features) + np.arange(n_features, dtype=dtype)


def update_histograms(
    histograms: np.ndarray,
    slots: np.ndarray,
    cells: np.ndarray,
    rows: np.ndarray,
    tallies: np.ndarray,
) -> None:
    """Add each row's tally to the histogram at its slot, in place."""
    chunk_size = CHUNK_CELLS // cells.shape[1] + 1
    offsets = slots[:, None] * N_QUANTILES * cells.shape[1]
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(rows), chunk_size)
    ):
        indices = cells.take(rows[chunk], axis=0).astype(np.intp)
        indices += offsets[chunk]
        np.add.at(
            histograms.reshape(-1),
            indices.ravel(),
            tallies[chunk].repeat(cells.shape[1]),
        )


def weights_and_sums(tallies: np.ndarray) -> Sums:
    """Unpack tallies into weights and label sums. Weights remain scaled by ``WEIGHT_UNIT``."""
    sums = np.floor(tallies)
    return tallies - sums, sums


def build_histogram(
    cells: np.ndarray, rows: np.ndarray, tallies: np.ndarray
) -> np.ndarray:
    """Aggregate weights and label sums by bin and feature, for any number of rows."""
    totals = np.zeros((2, N_QUANTILES, cells.shape[1]))
    for start in range(0, len(rows), MAX_TALLIES):
        chunk = slice(start, start + MAX_TALLIES)
        packed = np.zeros_like(totals[:1])
        update_histograms(
            packed,
            np.zeros(len(rows[chunk]), np.int64),
            cells,
            rows[chunk],
            tallies[chunk],
        )
        totals += weights_and_sums(packed[0])
    return totals


def _best_features(
    gains: np.ndarray, seeds: np.ndarray, label_sums: np.ndarray
) -> np.ndarray:
    """Return each node's best feature. Ties, common in small nodes, are broken by a seeded hash."""
    hashes = (
        label_sums.astype(np.uint64) + seeds.astype(np.uint64)
    ) * 0x9E3779B97F4A7C15 >> 32
    hashes = (hashes.astype(np.uint32) | 1)[:, None] * np.arange(
        1, 2 * gains.shape[1], 2, np.uint32
    )
    hashes *= gains == np.fmax.reduce(gains, axis=1, keepdims=True)
    return hashes.argmax(axis=1)


def _split_gains(left: Sums, parent: Sums) -> np.ndarray:
    """Return each split's squared error reduction times the node weight; NaN if a side is empty."""
    gains = left[1] * parent[0]
    scratch = left[0] * parent[1]
    gains -= scratch
    gains *= gains
    np.subtract(parent[0], left[0], out=scratch)
    scratch *= left[0]
    gains /= scratch
    return gains


def best_features_at_edges(
    cum_sums: Iterable[Sums], parent: Sums, seeds: np.ndarray
) -> np.ndarray:
    """Return each node's best feature, given (node, feature) sums up to each edge and in total."""
    best_gains = np.full(parent[0].shape, np.nan)
    with np.errstate(invalid="ignore"):
        for left in cum_sums:
            np.fmax(best_gains, _split_gains(left, parent), out=best_gains)
    return _best_features(best_gains, seeds, parent[1][:, 0])


def find_histogram_splits(
    features: np.ndarray, cum_sums: Sums, edges: np.ndarray
) -> tuple[Splits, np.ndarray]:
    """Return the best splits and last left bins from the features' cumulative (bin, node) sums."""
    with np.errstate(invalid="ignore"):
        gains = np.fmax(_split_gains(cum_sums, (cum_sums[0][-1], cum_sums[1][-1])), -1)
    best_bins = gains.argmax(axis=0)
    nodes = np.arange(len(features))
    # Place the threshold in the middle of any empty bins between the two children.
    last_bins = (
        best_bins + (cum_sums[0] <= cum_sums[0][best_bins, nodes]).sum(axis=0) - 1
    ) // 2
    split_features = np.where(gains[best_bins, nodes] < 0, -1, features)
    return Splits(split_features, edges[last_bins, features]), last_bins


def _midpoint_splits(features: np.ndarray, low: np.ndarray, high: np.ndarray) -> Splits:
    midpoint = low / 2 + high / 2
    return Splits(
        features, np.where((low <= midpoint) & (midpoint < high), midpoint, low)
    )


def find_exact_splits(
    values: np.ndarray, weights: np.ndarray, labels: np.ndarray, seeds: np.ndarray
) -> Splits:
    """Find the best splits by exhaustive search, for small nodes with the same row count.

    Each node's ``labels`` must be sorted ascending and not all equal. ``values`` is indexed by
    (row, node, feature). There are fewer row subsets than candidate splits, so the gain is computed
    once per subset and each split looks up the subset it sends left.
    """
    n_rows, n_nodes, n_features = values.shape
    quantized = np.rint(
        (labels - labels[:, :1]) / (labels[:, -1:] - labels[:, :1]) * LABEL_STEPS
    )
    label_sums = (weights * quantized).sum(axis=1)
    quantized -= np.rint(label_sums / weights.sum(axis=1))[:, None]
    left_weights, left_sums = (
        np.float32([weights, weights * quantized]) @ _SUBSETS[:n_rows, : 1 << n_rows]
    )
    weight_products = left_weights * (left_weights[:, -1:] - left_weights)
    weight_products[:, 0] = weight_products[:, -1] = np.nan
    subset_gains = left_sums * left_sums / weight_products

    flat_values = values.reshape(n_rows, -1)
    subsets = np.zeros(flat_values.shape, np.uint8 if n_rows <= 8 else np.uint16)
    for row in flat_values[::-1]:
        subsets += subsets
        subsets += (row <= flat_values).view(np.uint8)
    nodes = np.arange(n_nodes)
    subsets = subsets.astype(np.intp)
    subsets += (nodes << n_rows).repeat(n_features)
    gains = subset_gains.take(subsets).reshape(values.shape)
    feature_gains = np.fmax.reduce(gains)
    features = _best_features(feature_gains, seeds, label_sums)
    feature_values = values[:, nodes, features]
    best_gains = feature_gains[nodes, features]
    low = np.where(gains[:, nodes, features] == best_gains, feature_values, np.inf).min(
        axis=0
    )
    high = np.where(feature_values > low, feature_values, np.inf).min(axis=0)
    return _midpoint_splits(np.where(np.isnan(best_gains), -1, features), low, high)


def find_midrange_splits(min_values: np.ndarray, max_values: np.ndarray) -> Splits:
    """Split each node at the midpoint of its widest feature range, given (node, feature) bounds."""
    features = (max_values - min_values).argmax(axis=1)
    nodes = np.arange(len(min_values))
    low = min_values[nodes, features]
    high = max_values[nodes, features]
    return _midpoint_splits(np.where(low < high, features, -1), low, high)
