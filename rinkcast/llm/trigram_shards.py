"""Count trigrams in shards partitioned so that nearly all smoothing statistics are shard-local.

A trigram (a, b, c) is sharded by its middle word, which co-locates it with all trigrams that share
the context (a, b) or the suffix (b, c). A frequent middle word is a hot key and is salted by the
last word across several shards (see ``ShardLayout.divided``). Only the context sums of salted
words and the unigram counts span shards.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rinkcast.llm.arrays import mix64, run_bounds
from rinkcast.llm.count_runs import (
    positions_by_shard,
    concat_columns,
    hash_argsort,
    hash_sort,
    pack_run,
    unpack,
)
from rinkcast.llm.words import NGRAM_HASH_MULTIPLIER

# The kind tag for trigram runs.
TRIGRAMS = 0

# An n-gram's key shares its two low bits with its last word's key. These bits are its *lane*.
LANES = 4


def extended(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the keys of the n-grams formed by appending one word to each n-gram."""
    hashes = mix64(
        (keys.view(np.uint64) + 1) * NGRAM_HASH_MULTIPLIER + words.view(np.uint64)
    ).view(np.int64)
    hashes &= -LANES
    hashes |= words & LANES - 1
    return hashes


def get_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard id of each key, assuming uniformly distributed keys."""
    return ((keys.view(np.uint64) >> 32) * n_shards >> 32).view(np.int64)


def get_cost_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard holding each key's cost, aligned to lanes as far as ``n_shards`` allows."""
    step = math.gcd(n_shards, LANES)
    return get_shard_ids(keys, n_shards // step) * step + (keys & step - 1)


def get_lane_mask(shard_mask: np.ndarray) -> np.ndarray:
    """Return a mask of the lanes that have costs in any shard selected by ``shard_mask``."""
    step = math.gcd(len(shard_mask), LANES)
    return np.resize(shard_mask.reshape(-1, step).any(axis=0), LANES)


def lookup(keys: np.ndarray, values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Look up ``queries`` in the sorted ``keys`` and return their values, or 0 if missing."""
    if not len(keys):
        return np.zeros_like(queries)
    idx = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[idx] == queries, values[idx], 0)


def build_indexed_lookup(
    keys: np.ndarray, values: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build an indexed version of ``lookup`` for repeated calls.

    With uniformly distributed keys, most are found by their high bits without a binary search.
    """
    if not len(keys):
        return np.zeros_like
    min_key = int(keys[0])
    max_key = int(keys[-1])
    last_idx = len(keys) - 1
    shift = max(((max_key - min_key) // len(keys)).bit_length() - 2, 1)
    buckets = ((keys >> shift) - (min_key >> shift)).astype(np.int32)
    starts = run_bounds(buckets)[:-1].astype(np.int32)
    offsets = np.full(buckets[-1] + 1, last_idx, np.int32)
    offsets[buckets[starts]] = starts

    def indexed_lookup(queries: np.ndarray) -> np.ndarray:
        idx = offsets.take((queries >> shift) - (min_key >> shift), mode="clip").astype(
            np.int64
        )
        idx += keys.take(idx) < queries
        candidate_keys = keys.take(idx, mode="clip")
        result = values.take(idx, mode="clip") * (candidate_keys == queries)
        unresolved = np.flatnonzero(candidate_keys < queries)
        result[unresolved] = lookup(keys, values, queries[unresolved])
        return result

    return indexed_lookup


def _group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, one input index for each, and each input's group id."""
    (keys, order), group_ids = hash_sort(keys), np.zeros(len(keys), np.int32)
    starts = run_bounds(keys)[:-1]
    group_ids[starts[1:]] = 1
    group_ids[order] = group_ids.cumsum(dtype=np.int32)
    return keys.take(starts), order.take(starts), group_ids


def _aggregate_contexts(contexts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return a column per context: total count, then number of n-grams with count 1, 2 and 3+."""
    sizes = np.bincount(contexts)
    repeated = np.flatnonzero(counts > 1)
    contexts = contexts[repeated]
    counts = counts[repeated]
    sums = np.zeros((4, len(sizes)), np.int64)
    sums[:2] = sizes
    np.add.at(sums[0], contexts, counts - 1)
    np.add.at(sums[2], contexts[counts == 2], 1)
    np.add.at(sums[3], contexts[counts > 2], 1)
    sums[1] -= sums[2] + sums[3]
    return sums


class ShardLayout(NamedTuple):
    """Shard count, sorted salted words (``divided``) and shards per salted word (``widths``)."""

    n_shards: int
    divided: np.ndarray
    widths: np.ndarray

    def shards(self, b: np.ndarray, c: np.ndarray) -> np.ndarray:
        """Return the shard id of each trigram with middle word ``b`` and last word ``c``."""
        shard_ids = get_shard_ids(b, self.n_shards)
        widths = lookup(self.divided, self.widths, b)
        salted = np.flatnonzero(widths)
        shard_ids[salted] = (
            shard_ids[salted] + c[salted] % widths[salted]
        ) % self.n_shards
        return shard_ids

    def runs(
        self, a: np.ndarray, b: np.ndarray, c: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield one run of pre-aggregated trigram counts per shard, sorted by middle word."""
        for shard_id, indices in positions_by_shard(self.shards(b, c)):
            middle, first, last = words = [column.take(indices) for column in (b, a, c)]
            order = hash_argsort(
                middle >> 42 << 42 | extended(first ^ middle, last) & (1 << 42) - 1
            )
            words = [column.take(order) for column in words]
            bounds = run_bounds(*words)
            distinct = [column.take(bounds[:-1]) for column in words]
            yield pack_run(shard_id, TRIGRAMS, [*distinct, np.diff(bounds)])

    def is_divided(self, words: np.ndarray) -> np.ndarray:
        """Return whether each word is salted, meaning contexts that end in it may span shards."""
        return lookup(self.divided, self.widths, words) > 0


def _count_trigrams(runs: Iterable[dict]) -> tuple[np.ndarray, ...]:
    """Return a shard's sorted trigram keys with their counts, contexts, middle and last words."""
    parts = ((extended(a, b), b, c, n) for b, a, c, n in map(unpack, runs))
    ab, b, c, counts = concat_columns(parts, 4)
    keys, indices = hash_sort(extended(ab, c))
    last_indices = run_bounds(keys)[1:] - 1
    # Release each column before copying the next to limit peak memory.
    counts = np.diff(counts.take(indices).cumsum().take(last_indices), prepend=0)
    keys = keys.take(last_indices)
    indices = indices.take(last_indices)
    b = b.take(indices)
    c = c.take(indices)
    return keys, counts, ab.take(indices), b, c


def compute_partial_counts(
    layout: ShardLayout, runs: Iterable[dict]
) -> Iterator[tuple]:
    """Yield a shard's partial aggregates to sum across shards, as (kind, sorted keys, sums...).

    The kind is an n-gram order: 1 holds the number of bigrams ending in each word, and 2 and 3
    hold the ``context_sums`` of salted contexts. A negated order holds that order's
    count-of-counts for counts 1 to 4.
    """

    def aggregate_order(
        order: int, contexts: np.ndarray, middle_words: np.ndarray, counts: np.ndarray
    ):
        salted = np.flatnonzero(layout.is_divided(middle_words))
        keys, _, group_ids = _group_keys(contexts[salted])
        yield order, keys, *_aggregate_contexts(group_ids, counts[salted])
        yield -order, np.arange(1, 5), np.bincount(np.minimum(counts, 5), minlength=5)[
            1:5
        ]

    counts, ab, b, c = _count_trigrams(runs)[1:]
    yield from aggregate_order(3, ab, b, counts)
    del counts, ab
    bigram_keys, indices = hash_sort(extended(b, c))
    bounds = run_bounds(bigram_keys)
    indices = indices.take(bounds[:-1])
    b, c = b.take(indices), c.take(indices)
    yield from aggregate_order(2, b, b, np.diff(bounds))
    yield 1, *np.unique(c, return_counts=True)


class NGrams(NamedTuple):
    """A shard's distinct n-grams of one order.

    For each n-gram, ``counts`` holds its count, ``lower`` the index of its suffix in the next
    lower order, and ``contexts`` the index of its prefix in the sorted ``context_keys``.
    """

    keys: np.ndarray
    counts: np.ndarray
    lower: np.ndarray
    contexts: np.ndarray
    context_keys: np.ndarray
    is_divided: np.ndarray

    def context_sums(self) -> np.ndarray:
        """Return a column per context: total count, number of n-grams with count 1, 2 and 3+."""
        return _aggregate_contexts(self.contexts, self.counts)


class ShardCounts(NamedTuple):
    """A shard's sorted last ``words``, the number of bigrams ending in each, and n-grams by order.

    Bigram counts are continuation counts: the number of distinct words that precede the bigram.
    """

    words: np.ndarray
    n_pairs: np.ndarray
    orders: dict[int, NGrams]

    @classmethod
    def of(cls, layout: ShardLayout, runs: Iterable[dict]) -> "ShardCounts":
        """Aggregate the runs that ``ShardLayout.runs`` produced for one shard."""

        def group_contexts(
            keys: np.ndarray, middle_words: np.ndarray
        ) -> tuple[np.ndarray, ...]:
            distinct_keys, key_indices, group_ids = _group_keys(keys)
            return (
                group_ids,
                distinct_keys,
                layout.is_divided(middle_words[key_indices]),
            )

        keys, counts, ab, b, c = _count_trigrams(runs)
        trigram_contexts = group_contexts(ab, b)
        del ab
        bigram_keys, indices, bigram_ids = _group_keys(extended(b, c))
        b, c = b[indices], c[indices]
        words, _, word_ids = _group_keys(c)
        bigrams = NGrams(
            bigram_keys, np.bincount(bigram_ids), word_ids, *group_contexts(b, b)
        )
        trigrams = NGrams(keys, counts, bigram_ids, *trigram_contexts)
        return cls(words, np.bincount(word_ids), {2: bigrams, 3: trigrams})
