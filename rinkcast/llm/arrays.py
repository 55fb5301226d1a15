"""Convert between Arrow columns and flat NumPy arrays for vectorized text processing.

Variable-length lists are represented as flattened values plus an ``offsets`` array: list i is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from rinkcast.functions.memory import release_unused_memory

# Target chunk size for text processing. Bounds the size of a task's temporary arrays.
CHUNK_BYTES = 1 << 20

# Per-row overhead added to the text size, which limits the row count in chunks of tiny texts.
_ROW_BYTES = 32


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_bounds(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def spans(offsets: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each list delimited by ``offsets``."""
    return (slice(start, stop) for start, stop in pairwise(offsets.tolist()))


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices totalling at most ``max_size``, or one oversized row."""
    offsets, start = lengths_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary())
    column = pc.fill_null(column, b"") if column.null_count else column
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and offsets. Nulls are treated as empty; invalid UTF-8 becomes U+FFFD."""
    data, offsets = flat_bytes(texts)
    if data.max(initial=0) < 0x80:
        return data.astype("<u4"), offsets
    raw = texts.cast(pa.large_binary())
    try:
        lengths = pc.utf8_length(raw.cast(pa.large_string())).fill_null(0).to_numpy()
        joined = str(data, "utf-8")
    except pa.ArrowInvalid:
        decoded = [(text or b"").decode(errors="replace") for text in raw.to_pylist()]
        lengths, joined = list(map(len, decoded)), "".join(decoded)
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_bounds(lengths)


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each list in ``values``."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, offset_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flattened values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def struct_column(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from columns of equal length."""
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Combine batches to at least ``min_rows`` rows. The last may be smaller, but never empty."""
    buffered, n_buffered = [], 0
    for batch in batches:
        buffered.append(batch)
        n_buffered += len(batch)
        if n_buffered >= min_rows:
            yield pa.concat_batches(buffered)
            buffered, n_buffered = [], 0
    if n_buffered:
        yield pa.concat_batches(buffered)


def coalesce_column_batches(
    batches: Iterable[Sequence[np.ndarray]], min_rows: int
) -> Iterator[list]:
    """Combine batches of NumPy columns in the same way as ``coalesce_batches``."""
    buffered, n_buffered = [], 0
    for batch in batches:
        buffered.append(batch)
        n_buffered += len(batch[0])
        if n_buffered >= min_rows:
            columns = list(map(np.concatenate, zip(*buffered)))
            buffered = []
            n_buffered = 0
            yield columns
    if n_buffered:
        yield list(map(np.concatenate, zip(*buffered)))


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes`` each, without splitting any text."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, chunk_bytes
    )


def chunked_text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies ``func`` to chunks of a text column and any extra columns."""
    is_new_task = True

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        nonlocal is_new_task
        if is_new_task:
            is_new_task = False
            release_unused_memory()
        chunks = text_chunks(columns[0], chunk_bytes)
        return pa.concat_arrays(
            [func(*(column[rows] for column in columns)) for rows in chunks]
        )

    # Mark as nondeterministic so the optimiser doesn't re-evaluate it for each filter on its result.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()
