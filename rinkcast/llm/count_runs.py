"""Shuffle sharded count tables as compressed, sorted runs.

A corpus has about as many n-grams as words, so shuffling one row per n-gram would take several
times the size of the text. Instead, each task sorts its entries for a shard and emits them as one
row, with delta-encoded keys and every column compressed by byte plane. ``Exchange`` shuffles
unsorted hashes, which are incompressible, so it uses frame-of-reference encoding instead.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rinkcast.llm.arrays import (
    binary_column,
    lengths_to_bounds,
    flat_bytes,
    coalesce_column_batches,
    list_column,
    run_bounds,
    spans,
)
from rinkcast.llm.planes import compress_planes, decompress_planes

RUN_SCHEMA = (
    "shard int, replica int, kind int, lengths array<int>, columns array<array<binary>>"
)

# Maximum number of shard ranges that a task splits each outgoing batch into.
FAN_OUT = 256

# Batch sizes: small enough to fit in the CPU cache, and large enough to keep relayed runs long.
_ENTRIES_AT_ONCE = 1 << 14
_RELAYED_AT_ONCE = 1 << 19

_RUN_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "replica": pa.int32(),
        "kind": pa.int32(),
        "lengths": pa.list_(pa.int32()),
        "columns": pa.list_(pa.list_(pa.binary())),
    }
)


def _to_run(
    shard: int, replica: int, kind: int, columns: Sequence[np.ndarray]
) -> pa.RecordBatch:
    frames = [compress_planes(column.view(np.uint64), level=1) for column in columns]
    fields = shard, replica, kind, [len(column) for column in columns], frames
    return pa.record_batch([[field] for field in fields], schema=_RUN_ARROW_SCHEMA)


def _from_run(run: dict) -> list[np.ndarray]:
    columns = zip(run["columns"], run["lengths"])
    return [
        decompress_planes(frames, length, np.dtype("<i8")) for frames, length in columns
    ]


def _encode_column(column: np.ndarray, offsets: np.ndarray) -> list[list[np.ndarray]]:
    """Encode each run as frames: its minimum, then the residuals' downcast 32-bit halves."""
    run_mins = np.minimum.reduceat(column, offsets[:-1])
    residuals = (column - run_mins.repeat(np.diff(offsets))).view(np.uint64)
    max_residual = int(residuals.max())
    halves = [residuals.astype(np.min_scalar_type(min(max_residual, (1 << 32) - 1)))]
    if max_residual >> 32:
        halves.append((residuals >> 32).astype(np.min_scalar_type(max_residual >> 32)))
    return [
        [frame.view(np.uint8) for frame in (run_min, *(half[span] for half in halves))]
        for run_min, span in zip(run_mins[:, None], spans(offsets))
    ]


def _decode_column(frames: Sequence[np.ndarray], length: int) -> np.ndarray:
    """Decode the values of one run encoded by ``_encode_column``."""
    run_min, *halves = frames
    *low, high = (half.view(f"u{len(half) // length}") for half in halves)
    values = high.astype(np.int64)
    for half in low:
        values <<= 32
        values |= half
    values += run_min.view(np.int64)[0]
    return values


def _frames_to_nested_array(runs: Sequence[Sequence[Sequence[np.ndarray]]]) -> pa.Array:
    """Build an Arrow array of frames nested by run and column, copying the data only once."""
    columns = [column for run in runs for column in run]
    frames = [frame for column in columns for frame in column]
    nested = binary_column(
        np.concatenate(frames), lengths_to_bounds(list(map(len, frames)))
    )
    for lists in (columns, runs):
        nested = list_column(nested, lengths_to_bounds(list(map(len, lists))))
    return nested


def pack_run(
    shard: int, kind: int, columns: Sequence[np.ndarray], replica: int = 0
) -> pa.RecordBatch:
    """Pack 64-bit columns into one row. The first is delta-encoded and should be ascending."""
    return _to_run(shard, replica, kind, [np.diff(columns[0], prepend=0), *columns[1:]])


def unpack(run: dict) -> list[np.ndarray]:
    """Decode the columns of a run created by ``pack_run``."""
    key_deltas, *value_columns = _from_run(run)
    return [key_deltas.cumsum(), *value_columns]


def iter_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each run in a partition as a dict. Its frames are zero-copy views of the batch."""
    for batch in batches:
        columns = batch["columns"].flatten()
        data, offsets = flat_bytes(columns.flatten())
        frames = (data[span] for span in spans(offsets))
        planes = (
            list(islice(frames, count)) for count in columns.value_lengths().to_numpy()
        )
        for run in batch.drop_columns("columns").to_pylist():
            yield run | {"columns": list(islice(planes, len(run["lengths"])))}


def concat_columns(
    batches: Iterable[Sequence[np.ndarray]], n_columns: int
) -> list[np.ndarray]:
    """Concatenate batches of 64-bit columns, growing buffers in place to avoid a second copy."""
    buffers = [bytearray() for _ in range(n_columns)]
    for batch in batches:
        for buffer, column in zip(buffers, batch):
            buffer.extend(column.tobytes())
    return [np.frombuffer(buffer, np.int64) for buffer in buffers]


def merge_runs(runs: Iterable[dict], n_columns: int) -> list[np.ndarray]:
    """Merge runs into one set of columns, sorted by the first column."""
    columns = concat_columns(map(unpack, runs), n_columns)
    keys, order = hash_sort(columns.pop(0))
    return [keys, *(columns.pop(0).take(order) for _ in range(1, n_columns))]


def sum_sorted_by_key(keys: np.ndarray, *counts: np.ndarray) -> list[np.ndarray]:
    """Return the distinct keys and each count column summed by key. Keys must be sorted."""
    starts = run_bounds(keys)[:-1]
    return [
        keys[starts],
        *(np.add.reduceat(count, starts, dtype=np.int64) for count in counts),
    ]


def hash_sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted 64-bit keys and their original indices.

    Faster than ``argsort`` for uniformly distributed keys. Each key's lowest bits are replaced with
    its index before sorting. Only the few keys that share all remaining bits can end up out of
    order, and a merge sort fixes those in one pass.
    """
    mask = (1 << len(keys).bit_length()) - 1
    order = keys & ~mask
    order |= np.arange(len(keys))
    order.sort()
    order &= mask
    sorted_keys = keys.take(order)
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        fixup_order = np.argsort(sorted_keys, kind="stable")
        sorted_keys = sorted_keys.take(fixup_order)
        order = order.take(fixup_order)
    return sorted_keys, order


def hash_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort 64-bit keys, using ``hash_sort``."""
    return hash_sort(keys)[1]


def positions_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard ID with the indices of its entries."""
    counts = np.bincount(shards)
    order = np.argsort(shards.astype(np.min_scalar_type(len(counts))), kind="stable")
    shard_ids = np.flatnonzero(counts)
    return zip(
        shard_ids.tolist(),
        (order[span] for span in spans(lengths_to_bounds(counts[shard_ids]))),
    )


@dataclass(frozen=True)
class Exchange:
    """A multi-stage shuffle that routes entries to shards by their uniformly distributed keys.

    With one run per shard, runs would shrink to single entries as the corpus grows. To keep runs
    long, each task writes to at most ``FAN_OUT`` shard ranges. A range's entries are spread over
    one task per shard in the range, and those tasks forward them to ranges that are ``FAN_OUT``
    times narrower.
    """

    n_shards: int
    key_bits: int

    @property
    def _widest(self) -> int:
        width = 1
        while width * FAN_OUT < self.n_shards:
            width *= FAN_OUT
        return width

    def runs(
        self,
        kinds: np.ndarray | int,
        columns: Sequence[np.ndarray],
        width: int | None = None,
    ) -> Iterator[pa.RecordBatch]:
        """Encode entries as ``RUN_SCHEMA`` rows.

        The first column holds the keys. The last is run-length encoded, so it should change slowly.
        """
        if not len(columns[0]):
            return
        width = width or self._widest
        n_kinds = int(np.max(kinds)) + 1
        shards = columns[0] >> self.key_bits - 31
        shards *= self.n_shards
        shards >>= 31
        buckets = shards // width if width > 1 else shards
        buckets = (
            buckets.astype(np.min_scalar_type(self.n_shards * n_kinds)) * n_kinds
            + kinds
        )
        order = np.argsort(buckets, kind="stable")
        buckets, *plain_columns, rle_column = (
            column.take(order) for column in (buckets, *columns)
        )
        offsets = run_bounds(buckets)
        rle_offsets = run_bounds(buckets, rle_column)
        parts = [(column, offsets) for column in plain_columns]
        for column in (rle_column[rle_offsets[:-1]], np.diff(rle_offsets)):
            parts.append((column, np.searchsorted(rle_offsets, offsets)))

        range_ids, kinds = np.divmod(buckets[offsets[:-1]].astype(np.int64), n_kinds)
        targets = range_ids * width + (plain_columns[0][offsets[:-1]] >> 8) % width
        lengths = np.transpose([np.diff(part_offsets) for _, part_offsets in parts])
        metadata = (
            field.tolist() for field in (targets, np.zeros_like(kinds), kinds, lengths)
        )
        frames = _frames_to_nested_array(
            list(zip(*(_encode_column(*part) for part in parts)))
        )
        yield pa.record_batch([*metadata, frames], schema=_RUN_ARROW_SCHEMA)

    def deliver(self, runs: DataFrame) -> DataFrame:
        """Shuffle runs into one partition per shard, sorted by kind."""
        width = self._widest
        while True:
            runs = runs.repartitionById(self.n_shards, col("shard"))
            runs = runs.sortWithinPartitions("shard", "kind")
            if not (width := width // FAN_OUT):
                return runs
            runs = runs.mapInArrow(partial(self._relay, width), RUN_SCHEMA)

    @staticmethod
    def arrivals(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, list[np.ndarray]]]:
        """Decode shuffled runs and yield ``(shard, kind, columns)`` in batches of bounded size."""

        def decode_run(run: dict) -> list[np.ndarray]:
            *plain_columns, rle_values, repeats = map(
                _decode_column, run["columns"], run["lengths"]
            )
            return [*plain_columns, rle_values.repeat(repeats)]

        for (shard, kind), runs in groupby(
            iter_runs(batches), itemgetter("shard", "kind")
        ):
            for columns in coalesce_column_batches(
                map(decode_run, runs), _ENTRIES_AT_ONCE
            ):
                yield shard, kind, columns

    def _relay(
        self, width: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for (_, kind), chunks in groupby(self.arrivals(batches), itemgetter(0, 1)):
            for columns in coalesce_column_batches(
                map(itemgetter(2), chunks), _RELAYED_AT_ONCE
            ):
                yield from self.runs(kind, columns, width)
