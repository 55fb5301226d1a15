"""Generate candidates for an edit-distance join of lines by segment partitioning (Li et al., 2011).

If two lines are within edit distance k and the shorter is split into k + 1 segments, then some
segment i occurs unchanged in the other, shifted by at most i from the start and k - i from the end.
Lines are indexed by their segments and probe the index with only those substrings. Both k and the
segment layout are fixed per length class, so one probe covers all candidate lengths in a class.

A line has about k * k / 2 keys, few of which are shared, so keys are shuffled as packed runs.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rinkcast.llm.arrays import (
    flat_bytes,
    coalesce_column_batches,
    mix64,
    concat_ranges,
    run_bounds,
    text_chunks,
)
from rinkcast.llm.count_runs import RUN_SCHEMA, Exchange, hash_sort
from rinkcast.llm.words import NGRAM_HASH_MULTIPLIER

# Lines with fewer characters per segment must match exactly, as a few edits change their meaning.
MIN_SEGMENT_CHARS = 8

# Edit distance allowed in the shortest length class. Each subsequent class allows one more edit.
MIN_EDITS = 2
_LENGTHS_PER_CLASS = 16

# The low bits of a key store the edit distance allowed by its length class.
EDITS_MASK = 31

# Above the low byte, a key has four hash bytes plus enough bits to identify its shard. Shard size
# is bounded, so the collision rate is independent of corpus size. Collisions only add candidates.
_BITS_WITHIN_SHARD = 40
_MAX_KEY_BITS = 63

# Maximum evenly spaced 8-character reads hashed per segment. Sampling also only adds candidates.
_MAX_READS = 8

# Each pass processes a subset of the keys and frees its disk space before the next. In a larger
# corpus more keys match by chance or are relayed as hot keys, so each pass takes a smaller fraction.
_LEAST_PASSES, _MOST_PASSES = 3, 24
KEYS_PER_PASS = 1 << 28
SHARD_KEYS = 1 << 22
_KEY_BATCH_SIZE = 1 << 19

# Sized so that the arrays built from one chunk of lines fit in the CPU cache.
LINE_CHUNK_BYTES = 1 << 18

# Keys occurring this many times in a batch are hot: they are relayed, not gathered in one shard.
_HOT_KEY_THRESHOLD = 32
_CELL_BITS = 16

# A probe is looked up only if it passes a Bloom filter small enough to fit in the CPU cache.
# A key's high bits select a filter word, and its low hash bits select a three-bit mask.
_KEYS_PER_WORD = 2
_PATTERN_BITS = 12

_SEGMENTS, _PROBES, _COMMON = range(3)
_MEMBER_SCHEMA = "group long, node long, indexed boolean"


class LengthClass(NamedTuple):
    """Line lengths in [``least``, ``end``), which may match a longer line within ``edits`` edits."""

    least: int
    end: int
    edits: int

    def substrings(self) -> np.ndarray:
        """Return an array with one (segment index, shift) column for each key of a line."""
        segment_ids = np.arange(self.edits + 1)
        max_shifts = np.minimum(segment_ids, self.edits - segment_ids)
        return np.stack(
            [
                segment_ids.repeat(2 * max_shifts + 1),
                concat_ranges(-max_shifts, 2 * max_shifts + 1),
            ]
        )


class JoinPass(NamedTuple):
    """A pass over about ``n_keys`` keys of ``classes``: hash bucket ``share`` of ``n_shares``."""

    classes: Sequence[LengthClass]
    share: int
    n_shares: int
    n_keys: int

    def exchange(self, min_shards: int) -> Exchange:
        """Build the exchange that shuffles this pass's keys to their shards."""
        n_shards = max(self.n_keys // SHARD_KEYS, min_shards)
        shard_bits = (n_shards * self.n_shares).bit_length() - 1
        return Exchange(n_shards, min(_BITS_WITHIN_SHARD + shard_bits, _MAX_KEY_BITS))


def build_length_classes(max_edits: int) -> list[LengthClass]:
    """Build classes for all lengths that allow edits, widening them once ``max_edits`` is reached."""
    edits, classes = min(MIN_EDITS, max_edits), []
    min_length = (edits + 1) * MIN_SEGMENT_CHARS
    while min_length < 1 << 31:
        width = _LENGTHS_PER_CLASS if edits < max_edits else min_length // 4
        classes.append(LengthClass(min_length, min_length + width, edits))
        min_length = min_length + width
        edits = min(edits + 1, max_edits)
    return classes


def allowed_edits(lengths: np.ndarray, max_edits: int) -> np.ndarray:
    """Return each length's maximum allowed edit distance to a line that is at least as long."""
    starts, _, edits = np.array(build_length_classes(max_edits)).T
    return np.insert(edits, 0, 0)[np.searchsorted(starts, lengths, "right")]


def fold_chars_to_bytes(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's last UTF-8 byte plus eight padding bytes, and the line offsets."""
    data, offsets = flat_bytes(lines)
    data = np.append(data, np.zeros(9, np.uint8))
    is_last = data[1:] & 0xC0 != 0x80
    return data[:-1][is_last], offsets - np.searchsorted(
        np.flatnonzero(~is_last), offsets
    )


def compute_segment_keys(
    lines: pa.Array,
    classes: Sequence[LengthClass],
    key_bits: int = _MAX_KEY_BITS,
    nodes: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lines' join keys for the given length classes, and a tag for each key.

    A tag is twice the line's node id (or its row index if ``nodes`` is None), plus 1 for a probe.
    A key is a probe if it is shifted or its line is longer than the length class.
    """
    folded, offsets = fold_chars_to_bytes(lines)
    lengths = np.diff(offsets)
    nodes = np.arange(len(lines)) if nodes is None else nodes
    shortest = int(lengths.min(initial=1 << 31))
    longest = int(lengths.max(initial=0))
    char_windows = np.ndarray(offsets[-1], "<u8", folded, strides=(1,)).copy()
    keys = [np.empty(0, np.int64)]
    tags = [np.empty(0, np.int64)]
    for length_class in classes:
        min_length, end, edits = length_class
        if longest < min_length or shortest >= end + edits:
            continue
        rows = np.flatnonzero((lengths >= min_length) & (lengths < end + edits))[
            :, None
        ]
        segment_length, (segment_ids, shifts) = (
            min_length // (edits + 1),
            length_class.substrings(),
        )
        # Anchor the first half of the segments to the start of the line and the rest to the end.
        from_end = 2 * segment_ids > edits
        positions = offsets[rows] + (
            (segment_ids - from_end * (edits + 1)) * segment_length + shifts
        )
        positions[:, len(segment_ids) - from_end.sum() :] += lengths[rows]
        hashes = char_windows.take(positions, mode="clip")
        hashes ^= mix64((min_length << 32 | segment_ids).view(np.uint64))
        hashes *= NGRAM_HASH_MULTIPLIER
        n_reads = min(-(-segment_length // 8), _MAX_READS)
        for read in range(1, n_reads):
            hashes ^= hashes >> 32
            hashes ^= char_windows[(segment_length - 8) * read // (n_reads - 1) :].take(
                positions, mode="clip"
            )
            hashes *= NGRAM_HASH_MULTIPLIER
        hashes >>= 72 - key_bits
        hashes <<= 8
        hashes |= edits
        keys.append(hashes.view(np.int64).ravel())
        line_tags = 2 * nodes[rows] + (lengths[rows] >= end)
        tags.append((line_tags | np.minimum(abs(shifts), 1)).ravel())
    return np.concatenate(keys), np.concatenate(tags)


def _swap_lowest_bytes(keys: np.ndarray, tags: np.ndarray) -> None:
    """Swap the low bytes of keys and tags in place, so many lines share a tag in the shuffle."""
    diff_bits = keys ^ tags
    diff_bits &= 0xFF
    keys ^= diff_bits
    tags ^= diff_bits


def _extract_bits(keys: np.ndarray, start: int, count: int) -> np.ndarray:
    bits = keys >> start
    bits &= (1 << count) - 1
    return bits


def _build_bloom_filter(keys: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a Bloom filter membership test for the sorted ``keys`` that ignores the low byte."""
    hashes = mix64(np.arange(1, 1 + (1 << _PATTERN_BITS), dtype=np.uint64)).astype(
        np.uint32
    )
    patterns = 1 << (hashes & 31) | 1 << (hashes >> 5 & 31) | 1 << (hashes >> 10 & 31)
    shift = max(
        (_KEYS_PER_WORD * int(keys[-1] - keys[0]) // len(keys)).bit_length() - 1, 8
    )

    def locate_bits(query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        masks = patterns.take(_extract_bits(query_keys, 8, _PATTERN_BITS))
        return (query_keys >> shift) - (keys[0] >> shift), masks

    word_indices, bits = locate_bits(keys)
    starts = run_bounds(word_indices)[:-1]
    words = np.zeros(word_indices[-1] + 1, np.uint32)
    words[word_indices[starts]] = np.bitwise_or.reduceat(bits, starts)

    def might_contain(query_keys: np.ndarray) -> np.ndarray:
        indices, masks = locate_bits(query_keys)
        return words.take(indices, mode="clip") & masks == masks

    return might_contain


def find_hot_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and key ids of keys occurring at least ``_HOT_KEY_THRESHOLD`` times.

    A key can be hot only if its bucket in a small hash table reaches the threshold, so only the
    keys in those buckets are sorted.
    """
    buckets = _extract_bits(keys, 8, _CELL_BITS)
    candidates = np.flatnonzero(
        (np.bincount(buckets) >= _HOT_KEY_THRESHOLD).take(buckets)
    )
    _, key_ids, counts = np.unique(
        keys[candidates], return_inverse=True, return_counts=True
    )
    is_hot = counts[key_ids] >= _HOT_KEY_THRESHOLD
    return candidates[is_hot], key_ids[is_hot]


def _emit_keys(
    turn: JoinPass, exchange: Exchange, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield packed runs of keys and tags. A hot key sends only one line per batch to its shard."""

    def compute_tagged_keys(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        nodes = chunk["node"].to_numpy()
        keys, tags = compute_segment_keys(
            chunk["line"], turn.classes, exchange.key_bits, nodes
        )
        if turn.n_shares > 1:
            selected = np.flatnonzero((keys >> 32) % turn.n_shares == turn.share)
            keys, tags = keys[selected], tags[selected]
        return keys, tags

    chunks = (
        batch[rows]
        for batch in batches
        for rows in text_chunks(batch["line"], LINE_CHUNK_BYTES)
    )
    for keys, tags in coalesce_column_batches(
        map(compute_tagged_keys, chunks), _KEY_BATCH_SIZE
    ):
        hot_indices, key_ids = find_hot_keys(keys)
        if len(hot_indices):
            entries = keys[hot_indices], tags[hot_indices]
            salted_keys = mix64(sum(entries).view(np.uint64)) >> 64 - exchange.key_bits
            yield from exchange.runs(_COMMON, [salted_keys.view(np.int64), *entries])
            order = np.argsort(2 * key_ids + (tags[hot_indices] & 1))
            duplicates = np.delete(hot_indices, order[run_bounds(key_ids[order])[:-1]])
            keys, tags = np.delete(keys, duplicates), np.delete(tags, duplicates)
        kinds = tags.astype(np.uint8) & 1
        _swap_lowest_bytes(keys, tags)
        yield from exchange.runs(kinds, [keys, tags])


def _build_member_batch(keys: np.ndarray, tags: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"group": keys, "node": tags >> 1, "indexed": tags & 1 == 0})


def _sort_by_key(keys: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unused_bits = _MAX_KEY_BITS - int(keys.max()).bit_length()
    keys, order = hash_sort(keys << unused_bits)
    return keys >> unused_bits, tags.take(order)


def _probe(
    keys: np.ndarray, tags: np.ndarray, chunks: Iterable[list]
) -> Iterator[pa.RecordBatch]:
    """Yield the probes that match the sorted segment ``keys``, then the matched segments."""
    might_contain = _build_bloom_filter(keys)
    segment_matched = np.zeros(len(keys), bool)

    def apply_bloom_filter(columns: list[np.ndarray]) -> list[np.ndarray]:
        candidates = np.flatnonzero(might_contain(columns[0]))
        return [column.take(candidates) for column in columns]

    for probe_keys, probe_tags in coalesce_column_batches(
        map(apply_bloom_filter, chunks), _KEY_BATCH_SIZE
    ):
        _swap_lowest_bytes(probe_keys, probe_tags)
        probe_keys, probe_tags = _sort_by_key(probe_keys, probe_tags)
        positions = np.minimum(np.searchsorted(keys, probe_keys), len(keys) - 1)
        is_match = keys[positions] == probe_keys
        segment_matched[positions[is_match]] = True
        yield _build_member_batch(probe_keys[is_match], probe_tags[is_match])
    yield _build_member_batch(keys[segment_matched], tags[segment_matched])


def _join_shard(chunks: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    """Index one line per distinct segment in memory and stream all other rows against the index."""
    keys = tags = np.empty(0, np.int64)
    for kind, kind_chunks in groupby(chunks, itemgetter(1)):
        kind_chunks = map(itemgetter(2), kind_chunks)
        if kind == _SEGMENTS:
            for columns in coalesce_column_batches(kind_chunks, 2 * _KEY_BATCH_SIZE):
                _swap_lowest_bytes(*columns)
                keys, tags = _sort_by_key(
                    *map(np.concatenate, zip((keys, tags), columns))
                )
                is_new = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
                is_shared = ~(is_new[:-1] & is_new[1:])
                yield _build_member_batch(keys[is_shared], tags[is_shared])
                keys, tags = keys[is_new[:-1]], tags[is_new[:-1]]
        elif kind == _COMMON:
            yield from (_build_member_batch(*columns[1:]) for columns in kind_chunks)
        elif len(keys):
            yield from _probe(keys, tags, kind_chunks)


def _find_shared_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, chunks in groupby(Exchange.arrivals(batches), itemgetter(0)):
        yield from _join_shard(chunks)


def _estimate_keys_per_class(
    lines: DataFrame, classes: Sequence[LengthClass]
) -> np.ndarray:
    """Estimate the key count of each length class, including keys from slightly longer lines."""
    cases = (
        f"WHEN n_chars < {length_class.end} THEN {i}"
        for i, length_class in enumerate(classes)
    )
    eligible = lines.filter(col("n_chars") >= classes[0].least)
    counts = dict(
        eligible.groupBy(expr(f"CASE {' '.join(cases)} END")).count().collect()
    )
    n_keys = [
        counts.get(i, 0) * length_class.substrings().shape[1]
        for i, length_class in enumerate(classes)
    ]
    starts, ends, edits = np.array(classes).T
    return (n_keys * (1 + edits / (ends - starts))).astype(np.int64)


def plan_passes(
    classes: Sequence[LengthClass], n_keys: np.ndarray
) -> Iterator[JoinPass]:
    """Yield passes of roughly equal size, splitting oversized length classes across passes."""
    total = int(n_keys.sum()) + 1
    n_passes = min(max(total // KEYS_PER_PASS, _LEAST_PASSES), _MOST_PASSES)
    keys_per_pass = max(total // n_passes + 1, SHARD_KEYS)
    pass_ids = (n_keys.cumsum() - n_keys // 2) // keys_per_pass
    # Merge empty classes into an adjacent pass, as they do not justify a separate one.
    pass_ids = np.maximum.accumulate(
        np.where(n_keys > 0, pass_ids, pass_ids[np.argmax(n_keys > 0)])
    )
    for pass_id in np.unique(pass_ids):
        pass_classes = [
            length_class
            for length_class, assigned_id in zip(classes, pass_ids)
            if assigned_id == pass_id
        ]
        size = int(n_keys[pass_ids == pass_id].sum())
        n_buckets = max(round(size / keys_per_pass), 1)
        yield from (
            JoinPass(pass_classes, bucket, n_buckets, size // n_buckets)
            for bucket in range(n_buckets)
        )


def iter_segment_groups(
    lines: DataFrame, max_edits: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield each pass's subset of ``lines`` and its candidate group rows (group, node, indexed).

    ``lines`` is a materialized DataFrame of (node, line, n_chars). Any two lines within the allowed
    edit distance share a group in which one of them is ``indexed``. Rows may be duplicated. Groups
    never span passes, so the caller can finish one pass before computing the next.
    """
    classes = build_length_classes(max_edits)
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    for join_pass in plan_passes(classes, _estimate_keys_per_class(lines, classes)):
        exchange = join_pass.exchange(parallelism)
        min_length = join_pass.classes[0].least
        max_length = join_pass.classes[-1].end + max_edits
        pass_lines = lines.filter(col("n_chars").between(min_length, max_length))
        # A pass uses only part of each file, so coalesce to about one shard's worth of keys per task.
        texts = pass_lines.select("node", "line").coalesce(exchange.n_shards)
        runs = texts.mapInArrow(partial(_emit_keys, join_pass, exchange), RUN_SCHEMA)
        yield pass_lines, exchange.deliver(runs).mapInArrow(
            _find_shared_keys, _MEMBER_SCHEMA
        )
