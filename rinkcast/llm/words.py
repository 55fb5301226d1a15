"""Split a chunk of texts into words, and hash the words and their n-grams."""

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rinkcast.llm.arrays import (
    binary_column,
    lengths_to_bounds,
    flat_bytes,
    mix64,
    concat_ranges,
)

# Odd multiplier for the polynomial n-gram hash: 2**64 divided by the golden ratio.
NGRAM_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def build_byte_table(byte_class: bytes) -> bytes:
    """Build a 256-entry lookup table that flags the bytes matching a regex character class."""
    return bytes(bool(re.fullmatch(byte_class, bytes([value]))) for value in range(256))


NOT_WHITE_SPACE = build_byte_table(rb"[^\x20\x09-\x0D]")


def make_byte_reader(
    data: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that reads ``sizes`` bytes (at most 8) at each offset as one integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    # NumPy indexes raw bytes much faster than unaligned integers.
    raw = np.ndarray(len(data) + 1, "V8", padded, strides=(1,))
    return lambda idx, sizes: raw[idx].view("<u8") & _LOW_BYTE_MASKS.take(
        sizes, mode="clip"
    )


@dataclass(frozen=True)
class Words:
    """Word spans: word i is ``data[starts[i]:ends[i]]``; ``bounds`` delimits each text's words."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, byte_table: bytes, lower_ascii: bool) -> "Words":
        """Split texts into maximal runs of bytes flagged in ``byte_table``. Nulls have no words."""
        data, text_bounds = flat_bytes(texts)
        raw = data.tobytes().lower() if lower_ascii else data.tobytes()
        is_word_byte = np.frombuffer(raw.translate(byte_table), bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_bounds] = False
        starts = np.flatnonzero(is_word_byte > continues_word[:-1])
        ends = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
        bounds = np.searchsorted(starts, text_bounds)
        return cls(np.frombuffer(raw, np.uint8), text_bounds[:-1], starts, ends, bounds)

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the selected words as a binary array."""
        lengths = self.ends[indices] - self.starts[indices]
        return binary_column(
            self.data[concat_ranges(self.starts[indices], lengths)],
            lengths_to_bounds(lengths),
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading eight bytes at a time."""
        read_block = make_byte_reader(self.data)

        def hash_block(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            return mix64(read_block(positions, bytes_left))

        lengths = self.ends - self.starts
        sums = hash_block(self.starts, lengths) + lengths.view(np.uint64)
        long_word_idx = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_word_idx] - 1) >> 3
        idx = np.repeat(long_word_idx, n_tail_blocks)
        offset = concat_ranges(1, n_tail_blocks) << 3
        tail_hashes = mix64(
            hash_block(self.starts[idx] + offset, lengths[idx] - offset)
            + offset.view(np.uint64)
        )
        np.add.at(sums, idx, tail_hashes)
        return mix64(sums)


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every complete sliding window of ``ngram_size`` consecutive words."""
    n_ngrams = max(0, len(word_hashes) - ngram_size + 1)
    hashes = word_hashes[:n_ngrams].copy()
    for offset in range(1, ngram_size):
        hashes *= NGRAM_HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + n_ngrams]
    return hashes
