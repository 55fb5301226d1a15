"""Training examples cached as NumPy shards, and aggregations over them.

Tasks reduce their shards to fixed-size arrays, such as gradients or counts, and Spark sums those.
Only model-sized results are collected to the driver.
"""

import io
import math
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    spark_partition_id,
    stddev_pop,
    when,
)

from rinkcast.functions.splits import RandomSplit, held_out_flags
from rinkcast.session import (
    drop_cache,
    eager_shuffle_cleanup,
    new_run_id,
    session_default,
)

# Keep shards small: each is copied several times between the cache and NumPy, and an executor and
# its Python workers retain the memory used by their largest batch until they exit.
SHARD_BYTES = 16 << 20
_SMALL_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch", "8m"

N_QUANTILES = 32

_ID_AND_LABEL_BYTES = 16

# The shard count only affects parallelism, not the fitted models.
_MIN_SHARDS = 4

# Quantiles are estimated from a histogram of the standardised values. A bin's width is about 1/50
# of its distance from the mean, with a minimum of about 1/3000 of the standard deviation.
_GRID_CELLS = 1536
_GRID_DENSITY = 48
_GRID_CENTRE = 1 / 64

# How many inputs a task aggregates: shards in the first stage, then partial sums per key.
_SHARDS_PER_TASK = 16
_FAN_IN = 32

# Partial sums within these count and total size limits are collected without another shuffle.
_FETCHED_PARTS = 8
_FETCHED_BYTES = 48 << 20

KEYED_SCHEMA = "key bigint, payload binary"

KeyedArrays = Iterable[tuple[int, np.ndarray]]


def serialize_arrays(arrays: Iterable[np.ndarray]) -> bytes:
    """Serialize arrays as consecutive ``.npy`` records."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def unpack(payload: bytes) -> list[np.ndarray]:
    """Deserialize the arrays written by ``serialize_arrays``."""
    buffer, arrays = io.BytesIO(payload), []
    while buffer.tell() < len(payload):
        arrays.append(np.load(buffer))
    return arrays


def to_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix."""
    return arrays.flatten().to_numpy().reshape(len(arrays), -1)


def keyed_batch(key: int, payload: bytes) -> pa.RecordBatch:
    """Build a single-row batch with ``KEYED_SCHEMA``."""
    return pa.record_batch(
        {"key": pa.array([key], pa.int64()), "payload": pa.array([payload])}
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Iterate over rows as tuples, converting each lazily because it may be large."""
    return (
        tuple(cell.as_py() for cell in row)
        for batch in batches
        for row in zip(*batch.columns)
    )


def positions_by_key(
    keys: np.ndarray, wanted: np.ndarray | None = None
) -> Iterator[tuple[int, np.ndarray]]:
    """Group indices by key in ascending key order, optionally filtered by the ``wanted`` mask."""
    order = np.arange(len(keys)) if wanted is None else np.flatnonzero(wanted)
    order = order[np.argsort(keys[order], kind="stable")]
    groups = np.split(order, np.flatnonzero(np.diff(keys[order])) + 1)
    return ((int(keys[group[0]]), group) for group in groups if len(group))


class Shard(NamedTuple):
    """A subset of the training examples, one per row of each array."""

    ids: np.ndarray
    features: np.ndarray
    labels: np.ndarray

    @classmethod
    def each(cls, batches: Iterable[pa.RecordBatch]) -> Iterator["Shard"]:
        """Deserialize the shards in a task's input batches."""
        return (
            cls(*unpack(cell.as_py())) for batch in batches for cell in batch["payload"]
        )

    @classmethod
    def joined(cls, shards: Iterable["Shard"]) -> "Shard | None":
        """Concatenate shards into one, or return None if there are none."""
        columns = [np.concatenate(arrays) for arrays in zip(*shards)]
        return cls(*columns) if columns else None

    def chunks(self, n_values: int) -> Iterator["Shard"]:
        """Yield views of consecutive examples, each with about ``n_values`` feature values."""
        step = n_values // self.features.shape[1] + 1
        for start in range(0, len(self.ids), step):
            yield Shard(*(column[start : start + step] for column in self))


class FeatureSummary(NamedTuple):
    """Each feature's mean and standard deviation (0 for constant features)."""

    mean: np.ndarray
    spread: np.ndarray

    @property
    def scale(self) -> np.ndarray:
        """The scale factors that give unit variance, or 0 for constant features."""
        return 1 / np.where(self.spread > 0, self.spread, np.inf)

    def standardize(self, features: np.ndarray) -> np.ndarray:
        """Scale features to zero mean and unit variance."""
        return (features - self.mean) * self.scale


class LabelSummary(NamedTuple):
    """Summary statistics of one model's training labels; all 0 if there are no labels."""

    n_train: int
    mean: float
    spread: float
    lowest: float
    highest: float

    def standardize(self, labels: np.ndarray) -> np.ndarray:
        """Scale labels to zero mean and unit variance."""
        return (labels - self.mean) / (self.spread or math.inf)


def _pack_partition(
    owner: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize a partition as one shard. Plans with a different ``owner`` never share a cache."""
    chunks = (
        Shard(ids.to_numpy(), to_matrix(features), labels.to_numpy())
        for ids, features, labels in (batch.columns for batch in batches)
    )
    if shard := Shard.joined(chunks):
        yield keyed_batch(0, serialize_arrays(shard))


Producer = Callable[[Iterable[pa.RecordBatch]], KeyedArrays]


def _to_keyed_batches(
    produce: Producer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        keyed_batch(key, serialize_arrays([array])) for key, array in produce(batches)
    )


def _sum_consecutive_by_key(batches: Iterable[pa.RecordBatch]) -> KeyedArrays:
    """Sum the arrays of consecutive rows that share a key."""
    for key, group in groupby(iter_rows(batches), itemgetter(0)):
        yield key, sum(unpack(row[1])[0] for row in group)


def _collect_totals(partial_sums: KeyedArrays) -> dict[int, np.ndarray]:
    totals = {}
    for key, array in partial_sums:
        totals[key] = totals[key] + array if key in totals else array
    return totals


def sum_by_key(
    shards: DataFrame,
    n_shards: int,
    task: Callable[[Shard, Any], KeyedArrays],
    shared: Any = None,
    finish: Callable[[np.ndarray], np.ndarray] | None = None,
    n_bytes: int = 0,
) -> dict[int, np.ndarray]:
    """Sum by key the arrays that ``task`` yields for each shard. The sums take ``n_bytes`` in total.

    With more shards than cores, a task pre-aggregates several shards. The partial sums are combined
    by tree aggregation, with enough shuffle stages that each task sums, and the driver collects,
    only a few. ``shared`` is broadcast to the tasks, and ``finish`` reduces each total before it is
    collected. Shuffle files are cleaned up on return, as network training calls this on every pass.
    """
    sc = shards.sparkSession.sparkContext
    broadcast = sc.broadcast(shared)

    def compute_partial_sums(batches: Iterable[pa.RecordBatch]) -> KeyedArrays:
        results = (task(shard, broadcast.value) for shard in Shard.each(batches))
        return _collect_totals(chain.from_iterable(results)).items()

    n_partials = min(
        n_shards, max(sc.defaultParallelism, math.ceil(n_shards / _SHARDS_PER_TASK))
    )
    df, produce = (
        shards.coalesce(n_partials) if n_partials < n_shards else shards
    ), compute_partial_sums
    max_collected = (
        1 if finish else min(_FETCHED_BYTES // (n_bytes + 1), _FETCHED_PARTS)
    )
    while n_partials > max(max_collected, 1):
        merge_group = floor(spark_partition_id() % n_partials / _FAN_IN)
        n_buckets = min(2 * n_partials, _FAN_IN)
        n_partials = math.ceil(n_partials / _FAN_IN)
        target = pmod(F.hash("key"), lit(n_buckets)) * n_partials + merge_group
        df = df.mapInArrow(partial(_to_keyed_batches, produce), KEYED_SCHEMA)
        df = df.withColumn("target", target.cast("int"))
        df = df.repartitionById(n_buckets * n_partials, "target").sortWithinPartitions(
            "key"
        )
        produce = _sum_consecutive_by_key

    def finalize_totals(batches: Iterable[pa.RecordBatch]) -> KeyedArrays:
        return (
            (key, finish(total) if finish else total) for key, total in produce(batches)
        )

    with eager_shuffle_cleanup(shards.sparkSession):
        collected = df.mapInArrow(
            partial(_to_keyed_batches, finalize_totals), KEYED_SCHEMA
        ).toArrow()
    broadcast.destroy()
    return _collect_totals(
        (key, unpack(payload)[0]) for key, payload in iter_rows(collected.to_batches())
    )


def _moments(shard: Shard, _: None) -> KeyedArrays:
    sum_squares = np.einsum(
        "ij,ij->j", shard.features, shard.features, dtype=np.float64
    )
    yield 0, np.stack([shard.features.sum(axis=0, dtype=np.float64), sum_squares])


def _grid_counts(summary: FeatureSummary, shard: Shard, _: None) -> KeyedArrays:
    counts = []
    for values, mean, scale in zip(shard.features.T, summary.mean, summary.scale):
        bins = np.ceil(
            np.arcsinh((values - mean) * scale / _GRID_CENTRE) * _GRID_DENSITY
        )
        bins = (bins + _GRID_CELLS // 2).clip(0, _GRID_CELLS - 1).astype(int)
        counts.append(np.bincount(bins, minlength=_GRID_CELLS))
    yield 0, np.stack(counts)


def _grid_quantiles(counts: np.ndarray) -> np.ndarray:
    """Return the standardised upper edges of the histogram bins that contain the quantiles."""
    ranks = np.arange(1, N_QUANTILES) * counts[0].sum() // N_QUANTILES
    bins = np.array(
        [np.searchsorted(row, ranks, "right") for row in counts.cumsum(axis=1)]
    ).T
    return np.sinh((bins - _GRID_CELLS // 2) / _GRID_DENSITY) * _GRID_CENTRE


class TrainingData:
    """A table of ``example_id``, ``features`` and ``label``, shared by all models fitted on it.

    Use it as a context manager to release the cached shards and their shuffle files on exit. Until
    then the shards keep their lineage, so Spark can recompute them if an executor is lost.
    """

    def __init__(
        self, examples: DataFrame, width: int, n_shards: int | None = None
    ) -> None:
        self.examples = examples
        self.width = width
        self._labels = examples.select("example_id", "label").persist()
        self.n_rows = self._labels.count()
        self.row_bytes = width * np.float32().itemsize + _ID_AND_LABEL_BYTES
        total_bytes = self.n_rows * self.row_bytes
        self.n_shards = n_shards or max(
            math.ceil(total_bytes / SHARD_BYTES), _MIN_SHARDS
        )
        # Partition and sort by id so that a fit is independent of the input partitioning and order.
        shards = (
            examples.select("example_id", col("features").cast("array<float>"), "label")
            .repartition(self.n_shards, "example_id")
            .sortWithinPartitions("example_id", "label")
            .mapInArrow(partial(_pack_partition, new_run_id()), KEYED_SCHEMA)
        )
        # A cached plan captures the session config in effect when it is persisted.
        with session_default(examples.sparkSession, *_SMALL_BATCH_CONF):
            self.shards = shards.persist()
        self._summary = self._cuts = None
        self._lock = threading.RLock()
        self._options = ExitStack()

    def __enter__(self) -> "TrainingData":
        self._options.enter_context(
            session_default(self.shards.sparkSession, *_SMALL_BATCH_CONF)
        )
        return self

    def __exit__(self, *_: object) -> None:
        self._options.close()
        self._labels.unpersist()
        if self._summary is None:
            self.shards.unpersist()
        else:
            drop_cache(self.shards)

    def keyed_shards(self) -> DataFrame:
        """Return the shards, one per partition, with the partition id as ``key``."""
        return self.shards.withColumn("key", spark_partition_id())

    def feature_summary(self) -> FeatureSummary:
        """Compute feature means and standard deviations in one pass, without using labels."""
        with self._lock:
            if self._summary is None:
                sums = sum_by_key(self.shards, self.n_shards, _moments)
                mean, mean_square = (
                    sums[0] / self.n_rows if sums else np.zeros((2, self.width))
                )
                variance = mean_square - mean**2
                stddev = np.sqrt(
                    np.where(variance > 1e-12 * mean_square, variance, 0.0)
                )
                # Round to single precision to drop the digits that depend on summation order.
                self._summary = FeatureSummary(
                    *np.float32([mean, stddev]).astype(np.float64)
                )
            return self._summary

    def feature_cuts(self) -> np.ndarray:
        """Return approximate quantile bin edges over all examples, one column per feature."""
        with self._lock:
            if self._cuts is None:
                summary = self.feature_summary()
                histogram_fn = partial(_grid_counts, summary)
                quantiles = sum_by_key(
                    self.shards, self.n_shards, histogram_fn, finish=_grid_quantiles
                )
                edges = quantiles.get(0, np.zeros((N_QUANTILES - 1, self.width)))
                self._cuts = (summary.mean + edges * summary.spread).astype(np.float32)
            return self._cuts

    def label_summaries(self, draws: Sequence[RandomSplit]) -> list[LabelSummary]:
        """Compute training label statistics for every split in one pass."""
        held_out = held_out_flags(draws)
        label = col("label")
        min_label = F.min("label")
        max_label = F.max("label")
        stats_df = (
            self._labels.select(label, posexplode(held_out).alias("draw", "held_out"))
            .filter(~col("held_out"))
            .groupBy("draw")
            .agg(
                count("*"),
                least(greatest(avg(label), min_label), max_label),
                when(min_label < max_label, stddev_pop(label)).otherwise(0.0),
                min_label,
                max_label,
            )
        )
        summaries = {i: LabelSummary(*stats) for i, *stats in stats_df.collect()}
        return [
            summaries.get(i, LabelSummary(0, 0.0, 0.0, 0.0, 0.0))
            for i in range(len(draws))
        ]
