"""The Martello and Toth (1990) reduction for bin packing, applied to counts of item sizes.

A feasible set dominates another if the other can be partitioned into subsets that are each no
larger than one of its items. If a set dominates every set that can share a bin with an item, some
optimal packing contains that bin, so the bin is fixed and its items are removed from the instance.
Sets of up to three items are considered. Removing items only eliminates competing sets, so a
dominant set is fixed as many times as the remaining counts allow.
"""

from collections import Counter
from collections.abc import Mapping

import numpy as np


def _find_dominant_set(candidates: np.ndarray, free_space: int) -> list[int] | None:
    """Return a dominant subset of the ascending ``candidates`` for ``free_space``, or None."""
    candidates = candidates[: np.searchsorted(candidates, free_space, "right")]
    if not len(candidates):
        return []
    largest = int(candidates[-1])
    smaller = candidates[:-1]
    if largest == free_space:
        return [largest]
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None
    # At most two items fit. Pair each item with the largest earlier one that fits with it.
    n_fitting = np.searchsorted(candidates, free_space - candidates, "right")
    pair_idx = np.minimum(n_fitting, np.arange(len(candidates))) - 1
    competing = candidates[
        pair_idx[(pair_idx >= 0) & (candidates + candidates[pair_idx] > largest)]
    ]
    if not len(competing):
        return [largest]
    if pair_idx[-1] >= 0 and competing.max() <= smaller[pair_idx[-1]]:
        return [largest, int(smaller[pair_idx[-1]])]
    return None


def reduce_instance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[tuple[tuple[int, ...], int]], dict[int, int]]:
    """Return the fixed bins as (sizes, number of bins) pairs, and the remaining counts by size."""
    sizes = np.array(sorted(counts), np.int64)
    remaining = np.array([counts[size] for size in sizes], np.int64)
    fixed, n_fixed = [], -1
    while len(fixed) > n_fixed:
        n_fixed = len(fixed)
        for size_idx in reversed(range(len(sizes))):
            while remaining[size_idx]:
                # Cap each size at three candidates; more can't change which sets of three fit.
                candidates = np.repeat(
                    sizes, np.minimum(remaining - (sizes == sizes[size_idx]), 3)
                )
                dominant_set = _find_dominant_set(
                    candidates, capacity - sizes[size_idx]
                )
                if dominant_set is None:
                    break
                pattern = (int(sizes[size_idx]), *dominant_set)
                needed = Counter(np.searchsorted(sizes, pattern).tolist())
                n_bins = min(
                    int(remaining[idx]) // per_bin for idx, per_bin in needed.items()
                )
                remaining[list(needed)] -= n_bins * np.array(list(needed.values()))
                fixed.append((pattern, n_bins))
    return fixed, {
        int(size): int(count) for size, count in zip(sizes, remaining) if count
    }
