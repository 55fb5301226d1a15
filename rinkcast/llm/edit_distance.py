"""Banded edit distance using diagonal transitions, vectorised over many string pairs.

With at most k edits, only the central 2k + 1 diagonals of the distance matrix matter. For each edit
count it is enough to track the furthest row reached on each diagonal and extend it while the
strings match (Ukkonen, 1985). Near-duplicates mostly match, so they need few iterations.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

MAX_EDITS = 30

_PAIRS_PER_BATCH = 1 << 12
_CELLS_PER_BATCH = 1 << 18

_UNREACHED = -(1 << 30)


def _common_prefix_length(
    codes: np.ndarray, left: np.ndarray, right: np.ndarray, max_len: np.ndarray
):
    """Return common prefix lengths up to ``max_len``, assuming the first characters match."""
    matched, width = np.ones_like(max_len), 16
    active = np.flatnonzero(max_len > 1)
    active = active[codes.take(left[active] + 1) == codes.take(right[active] + 1)]
    while len(active):
        offsets = np.stack([left[active], right[active]]) + matched[active]
        width = min(
            width, _CELLS_PER_BATCH // len(active) + 1, len(codes) - int(offsets.max())
        )
        left_window, right_window = sliding_window_view(codes, width)[offsets]
        mismatches = left_window != right_window
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = mismatches[:, 0] | (first_mismatch > 0)
        matched[active] += np.where(has_mismatch, first_mismatch, width)
        active = active[~has_mismatch & (matched[active] < max_len[active])]
        width = 4 * width
    return np.minimum(matched, max_len)


def _batch_within_distance(
    codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Compute ``within_distance`` for a batch. ``starts`` and ``lengths`` have one row per side."""
    lengths = lengths.astype(np.int32)
    limits = limits.astype(np.int32)
    length_diff = lengths[1] - lengths[0]
    is_within = np.zeros(len(limits), bool)
    pairs = np.flatnonzero(abs(length_diff) <= limits)
    rows = np.zeros((1, len(pairs)), np.int32)
    edits = 0
    while len(pairs):
        diagonals = np.arange(-edits, edits + 1, dtype=np.int32)[:, None]
        ends = np.minimum(lengths[0][pairs], lengths[1][pairs] - diagonals)
        rows = np.minimum(rows, ends)
        diagonal_gap = abs(diagonals - length_diff[pairs])
        cells = np.flatnonzero((rows < ends) & (diagonal_gap <= limits[pairs] - edits))
        left = rows + starts[0][pairs]
        right = rows + diagonals + starts[1][pairs]
        cells = cells[codes.take(left.take(cells)) == codes.take(right.take(cells))]
        reached = rows.take(cells)
        matched = _common_prefix_length(
            codes, left.take(cells), right.take(cells), ends.take(cells) - reached
        )
        rows.put(cells, reached + matched)
        is_within[pairs] = ((rows == ends) & (diagonal_gap == 0)).any(axis=0)

        active = np.flatnonzero(~is_within[pairs] & (edits < limits[pairs]))
        pairs, edits = pairs[active], edits + 1
        prev_rows = np.full((2 * edits + 3, len(pairs)), _UNREACHED, np.int32)
        prev_rows[2:-2] = rows.take(active, axis=1)
        # Apply one more insertion, substitution or deletion.
        rows = np.maximum(
            prev_rows[:-2], np.maximum(prev_rows[1:-1], prev_rows[2:]) + 1
        )
    return is_within


def within_distance(
    codes: np.ndarray,
    bounds: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    max_edits: np.ndarray | int,
) -> np.ndarray:
    """Check if strings ``left[i]`` and ``right[i]`` are within ``max_edits`` (scalar or array)."""
    pairs = np.stack([left, right])
    limits = np.broadcast_to(max_edits, len(left))
    starts = bounds[pairs]
    lengths = np.diff(bounds)[pairs]
    is_within = np.zeros(len(left), bool)
    for offset in range(0, len(left), _PAIRS_PER_BATCH):
        batch = slice(offset, offset + _PAIRS_PER_BATCH)
        is_within[batch] = _batch_within_distance(
            codes, starts[:, batch], lengths[:, batch], limits[batch]
        )
    return is_within
