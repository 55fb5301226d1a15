"""Shingle sets and their b-bit MinHash sketches (Li and König, 2010)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rinkcast.llm.arrays import (
    binary_column,
    lengths_to_bounds,
    flat_bytes,
    list_column,
    mix64,
    owners,
    concat_ranges,
    run_bounds,
    spans,
    struct_column,
)
from rinkcast.llm.linking import PairPredicate
from rinkcast.llm.words import NOT_WHITE_SPACE, Words, hash_ngrams

SKETCH_SCHEMA = (
    "struct<n_shingles long, digest binary, bands array<long>, signature binary>"
)


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of each text's distinct ``width``-word shingles, and per-text bounds.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A text with at least one word
    but fewer than ``width`` produces a single shingle.
    """
    words = Words.split(texts, NOT_WHITE_SPACE, lower_ascii=True)
    n_words = np.diff(words.bounds)
    padded_bounds = lengths_to_bounds(np.maximum(n_words, width))
    padded = np.zeros(padded_bounds[-1], np.uint64)
    padded[concat_ranges(padded_bounds[:-1], n_words)] = words.hashes()
    counts = np.maximum(n_words - width + 1, n_words > 0)
    shingles = mix64(
        hash_ngrams(padded, width)[concat_ranges(padded_bounds[:-1], counts)]
    )
    bounds = lengths_to_bounds(counts)
    for text_span in spans(bounds):
        shingles[text_span].sort()
    distinct_idx = run_bounds(shingles, owners(bounds))[:-1]
    return shingles[distinct_idx], np.searchsorted(distinct_idx, bounds)


@dataclass(frozen=True)
class MinHash:
    """Links sets of ``width``-word shingles whose Jaccard similarity is at least ``percent``.

    Banding and the b-bit estimate each have a false negative rate of at most ``miss`` for pairs at
    the threshold, and a much lower one for more similar pairs. Neither can add a false link.
    """

    width: int = 5
    percent: int = 80
    n_hashes: int = 256
    bits: int = 2
    miss: float = 1e-6

    def __post_init__(self):
        valid = self.width > 0 and 0 < self.percent <= 100 and 0 < self.bits <= 32
        if not valid or self.n_hashes % 64 or not self._bandings():
            raise ValueError(
                f"{self} can't work; n_hashes must be a large enough multiple of 64"
            )

    def _bandings(self) -> list[tuple[int, int]]:
        return [
            (rows, bands)
            for rows in range(self.n_hashes, 0, -1)
            for bands in range(1, self.n_hashes // rows + 1)
            if (1 - (self.percent / 100) ** rows) ** bands <= self.miss
        ]

    def banding(self) -> tuple[int, int]:
        """Return the LSH parameters (rows per band, number of bands).

        Picks the most rows, then the fewest bands, with a false negative rate of at most ``miss``.
        """
        return self._bandings()[0]

    def corrected(self, n_equal: np.ndarray | int) -> np.ndarray | float:
        """Estimate similarity from the count of equal b-bit minima, correcting for collisions."""
        collision_prob = 2.0**-self.bits
        return (n_equal / self.n_hashes - collision_prob) / (1 - collision_prob)

    def least_estimate(self) -> float:
        """Return the estimate that a linked pair falls below with probability at most ``miss``."""
        n = self.n_hashes
        p = 1 - (1 - self.percent / 100) * (1 - 2.0**-self.bits)
        binomial_pmf = np.ones(1)
        for _ in range(n):
            binomial_pmf = np.convolve(binomial_pmf, [1 - p, p])
        return self.corrected(int((binomial_pmf.cumsum() <= self.miss).sum()))

    def _minima(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return each set's minimum under every permutation, rehashed so that all bits vary."""
        elements = (shingles >> 32).astype(np.uint32)
        permuted = np.empty_like(elements)
        minima = np.empty((self.n_hashes, len(starts)), np.uint32)
        multipliers = (
            mix64(np.arange(1, self.n_hashes + 1, dtype=np.uint64)) | 1
        ).astype(np.uint32)
        for multiplier, minima_row in zip(multipliers, minima):
            np.minimum.reduceat(
                np.multiply(elements, multiplier, out=permuted), starts, out=minima_row
            )
        return mix64(minima.T.astype(np.uint64, order="C"))

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute each text's shingle count, set digest, LSH band keys and packed signature."""
        shingles, bounds = hash_shingles(texts, self.width)
        non_empty = np.diff(bounds) > 0
        starts = bounds[:-1][non_empty]
        sketch_bounds = lengths_to_bounds(non_empty)
        minima, (n_rows, n_bands) = self._minima(shingles, starts), self.banding()
        bands = np.arange(n_bands, dtype=np.uint64)
        for row in range(n_rows):
            bands = mix64(bands + minima[:, row * n_bands : (row + 1) * n_bands])
        low_bits = [np.packbits(minima >> bit & 1, axis=1) for bit in range(self.bits)]
        sums = [
            np.add.reduceat(values, starts) for values in (shingles, mix64(shingles))
        ]
        signature_bytes = self.bits * self.n_hashes // 8
        return struct_column(
            n_shingles=np.diff(bounds),
            digest=binary_column(np.column_stack(sums).ravel(), 2 * sketch_bounds),
            bands=list_column(bands.view(np.int64).ravel(), n_bands * sketch_bounds),
            signature=binary_column(
                np.hstack(low_bits).ravel(), signature_bytes * sketch_bounds
            ),
        )

    def estimates(
        self, signatures: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Estimate the Jaccard similarity of signature pairs using popcounts."""
        planes = (
            flat_bytes(signatures)[0]
            .view(np.uint64)
            .reshape(len(signatures), self.bits, -1)
        )
        n_equal = np.full(len(left), self.n_hashes)
        for word in planes.T:
            mismatches = np.bitwise_or.reduce(word.take(left, 1) ^ word.take(right, 1))
            n_equal -= np.bitwise_count(mismatches)
        return self.corrected(n_equal)

    def by_signature(self, batch: pa.RecordBatch) -> PairPredicate:
        """Build a predicate accepting pairs whose estimate is at least ``least_estimate``."""
        min_estimate = self.least_estimate()
        return (
            lambda left, right: self.estimates(batch["signature"], left, right)
            >= min_estimate
        )

    def by_full_sets(self, batch: pa.RecordBatch) -> PairPredicate:
        """Build a predicate that verifies ``by_signature`` matches by exact Jaccard similarity."""
        shingles, bounds = hash_shingles(batch["text"], self.width)
        codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
        sizes = np.diff(bounds)
        are_candidates = self.by_signature(batch)
        in_left_set = np.zeros(len(codes), bool)
        # Only shingles that occur at least twice in the batch can be part of an intersection.
        n_common = np.diff(lengths_to_bounds((np.bincount(codes) > 1)[codes])[bounds])

        def are_linked(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            max_overlap = np.minimum(n_common[left], n_common[right])
            linked = 100 * max_overlap >= self.percent * (
                sizes[left] + sizes[right] - max_overlap
            )
            linked[linked] = are_candidates(left[linked], right[linked])
            candidates = np.flatnonzero(linked)
            for run in spans(run_bounds(left[candidates])):
                left_row = left[candidates[run.start]]
                right_rows = right[candidates[run]]
                left_codes = codes[bounds[left_row] : bounds[left_row + 1]]
                in_left_set[left_codes] = True
                matches = in_left_set[
                    codes[concat_ranges(bounds[right_rows], sizes[right_rows])]
                ]
                in_left_set[left_codes] = False
                overlap = np.add.reduceat(
                    matches, lengths_to_bounds(sizes[right_rows])[:-1], dtype=np.int64
                )
                union = sizes[left_row] + sizes[right_rows] - overlap
                linked[candidates[run]] = 100 * overlap >= self.percent * union
            return linked

        return are_linked
