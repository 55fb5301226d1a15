"""Exact inner-product search in an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of the dimensions has a codebook, and a vector is assigned to the cell given by its two
codewords. The codeword radii give upper and lower bounds on a query's score for all vectors in a
cell. Cells are probed by descending upper bound until no remaining cell can change the result.

A table is hash-partitioned into shards of bounded size, each with its own index.
"""

import heapq
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence

from rinkcast.learning.shards import serialize_arrays, unpack
from rinkcast.llm.arrays import lengths_to_bounds, owners, concat_ranges
from rinkcast.llm.frames import store

# Target number of vector elements per shard, and of queries that one task runs against a shard.
SHARD_VALUES = 1 << 22
BLOCK_QUERIES = 1 << 12

_VECTORS_PER_CELL = 32
_KMEANS_ITERATIONS = 5

# Number of vectors scored before the first early-termination check. Doubles after each check.
_FIRST_VISIT = 256

# Relative margin added to the bounds, well above double-precision rounding error.
_TOLERANCE = 1e-9

FULL_SCORE_RANGE = (-(1 << 63), (1 << 63) - 1)

# Inclusive (min, max) range of scores to search for.
ScoreRange = tuple[int, int]


def _fit_codebook(
    points: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run k-means and return each point's code, the centroids and each cluster's radius."""
    centres = points[np.linspace(0, len(points) - 1, size).astype(int)]
    for _ in range(_KMEANS_ITERATIONS):
        codes = (points @ centres.T - np.square(centres).sum(axis=1) / 2).argmax(axis=1)
        used_codes, codes = np.unique(codes, return_inverse=True)
        membership = codes == np.arange(len(used_codes))[:, None]
        centres = membership @ points / membership.sum(axis=1, keepdims=True)
    distances = np.linalg.norm(points - centres[codes], axis=1)
    return codes, centres, (membership * distances).max(axis=1)


def _compute_half_score_bounds(
    query: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> list[tuple]:
    """Return each codeword's half-score bounds as (upper, lower, code), in descending order."""
    scores = centres @ query
    query_norm = np.linalg.norm(query)
    margin = query_norm * (
        radii + _TOLERANCE * (radii + np.linalg.norm(centres, axis=1))
    )
    bounds = zip(
        (scores + margin).tolist(), (scores - margin).tolist(), range(len(radii))
    )
    return sorted(bounds, reverse=True)


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a list column to a zero-padded matrix with one row per list."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[owners(lengths_to_bounds(lengths)), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


class MultiIndex(NamedTuple):
    """Integer vectors with their ids and labels, partitioned into cells by ``bounds``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    bounds: np.ndarray
    front_centres: np.ndarray
    front_radii: np.ndarray
    back_centres: np.ndarray
    back_radii: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray
    ) -> "MultiIndex":
        """Build the index, fitting both codebooks on all vectors. Requires at least one vector."""
        size = math.ceil(math.sqrt(len(ids) / _VECTORS_PER_CELL))
        halves = np.array_split(vectors.astype(np.float64), 2, axis=1)
        (front_codes, *front), (back_codes, *back) = (
            _fit_codebook(half, size) for half in halves
        )
        cells = front_codes * len(back[0]) + back_codes
        n_cells = len(front[0]) * len(back[0])
        order = np.argsort(cells)
        bounds = lengths_to_bounds(np.bincount(cells, minlength=n_cells))
        min_dtype = np.min_scalar_type(
            min(vectors.min(initial=0), ~vectors.max(initial=0))
        )
        return cls(
            ids[order],
            labels[order],
            vectors[order].astype(min_dtype),
            bounds,
            *front,
            *back,
        )

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, float, int]]:
        """Yield each cell's score bounds as (upper, lower, cell id), by descending upper bound.

        Uses the multi-sequence algorithm: a heap holds the frontier of pairs from two sorted lists.
        """
        halves = np.array_split(query.astype(np.float64), 2)
        front = _compute_half_score_bounds(
            halves[0], self.front_centres, self.front_radii
        )
        back = _compute_half_score_bounds(halves[1], self.back_centres, self.back_radii)
        frontier = [(-front[0][0] - back[0][0], 0, 0)]
        while frontier:
            neg_upper_bound, i, j = heapq.heappop(frontier)
            yield -neg_upper_bound, front[i][1] + back[j][1], front[i][2] * len(
                back
            ) + back[j][2]
            if j + 1 < len(back):
                heapq.heappush(frontier, (-front[i][0] - back[j + 1][0], i, j + 1))
            if j == 0 and i + 1 < len(front):
                heapq.heappush(frontier, (-front[i + 1][0] - back[0][0], i + 1, 0))

    def search(
        self,
        query: np.ndarray,
        score_ranges: Sequence[ScoreRange],
        count: int,
        is_eligible: Callable[[np.ndarray], np.ndarray],
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the ids and scores of the top ``count`` vectors per range, breaking ties by id.

        ``is_eligible`` selects the row positions that may be returned. Once a range has ``count``
        results, its minimum is raised to the lowest of their scores. Its results are final when the
        next cell's upper bound falls below that minimum.
        """
        n_dims = self.vectors.shape[1]
        query = np.pad(query, (0, n_dims))[:n_dims]
        min_scores, max_scores = map(list, zip(*score_ranges))
        results = [(self.ids[:0], self.ids[:0]) for _ in score_ranges]
        cells = self.cells(query)
        batch_size = _FIRST_VISIT
        while probes := self._next_cells(cells, min_scores, max_scores, batch_size):
            ids, scores = self._score(query, probes, is_eligible)
            for i, (top_ids, top_scores) in enumerate(results):
                in_range = (scores >= min_scores[i]) & (scores <= max_scores[i])
                candidate_ids = np.concatenate([top_ids, ids[in_range]])
                candidate_scores = np.concatenate([top_scores, scores[in_range]])
                top_idx = np.lexsort((candidate_ids, -candidate_scores))[:count]
                results[i] = candidate_ids[top_idx], candidate_scores[top_idx]
                if len(top_idx) == count:
                    min_scores[i] = int(candidate_scores[top_idx[-1]])
            batch_size *= 2
        return results

    def _next_cells(
        self, cells: Iterator, min_scores: list, max_scores: list, batch_size: int
    ) -> list[tuple]:
        """Take cells that may overlap a score range until they hold ``batch_size`` vectors."""
        probes = []
        min_score = min(min_scores)
        max_score = max(max_scores)
        for upper_bound, lower_bound, cell in cells:
            if upper_bound < min_score:
                break
            if lower_bound <= max_score:
                probes.append((max(upper_bound, -lower_bound), cell))
                if (
                    batch_size := batch_size
                    - (self.bounds[cell + 1] - self.bounds[cell])
                ) <= 0:
                    break
        return probes

    def _score(self, query: np.ndarray, probes: list[tuple], is_eligible: Callable):
        abs_score_bounds, cells = map(np.array, zip(*probes))
        rows = concat_ranges(
            self.bounds[cells], self.bounds[cells + 1] - self.bounds[cells]
        )
        rows = rows[is_eligible(rows)]
        overflow_limit = FULL_SCORE_RANGE[1] * (1 - _TOLERANCE)
        if abs_score_bounds.max() >= overflow_limit:
            rows = rows[
                abs(self.vectors[rows] @ query.astype(np.float64)) < overflow_limit
            ]
        return self.ids[rows], self.vectors.take(rows, axis=0) @ query


def _index_shard(key: tuple, rows: pa.Table) -> pa.Table:
    ids, labels, vectors = (
        rows[name].combine_chunks() for name in ("id", "label", "vector")
    )
    index = MultiIndex.build(ids.to_numpy(), labels.to_numpy(), as_matrix(vectors))
    return pa.table({"shard": list(key), "payload": [serialize_arrays(index)]})


@dataclass(frozen=True)
class ShardedIndex:
    """A materialized table with one serialized ``MultiIndex`` per shard."""

    shards: DataFrame
    n_shards: int

    @classmethod
    def build(cls, rows: DataFrame) -> "ShardedIndex":
        """Index a materialized table of id, label, vector (all longs) and a unique ``row`` id.

        Sharding by the hash of ``row`` spreads out duplicate vectors and rows with the same label.
        """
        (n_values,) = rows.agg(F.sum(F.size("vector") + 2)).first()
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        n_shards = max(math.ceil((n_values or 0) / SHARD_VALUES), parallelism)
        sharded = rows.withColumn("shard", pmod(F.hash("row"), lit(n_shards)))
        shards = sharded.groupBy("shard").applyInArrow(
            _index_shard, "shard int, payload binary"
        )
        return cls(store(shards), n_shards)

    def search(
        self,
        queries: DataFrame,
        search_fn: Callable[[MultiIndex, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``search_fn`` to each shard with each block of the materialized ``queries``."""
        n_blocks = queries.count() // BLOCK_QUERIES + 1

        def replicate(rows: DataFrame, col_name: str, count: int) -> DataFrame:
            return rows.withColumn(col_name, explode(sequence(lit(0), lit(count - 1))))

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            if not len(shard) or not len(block):
                return pa.table({})
            return search_fn(MultiIndex(*unpack(shard["payload"][0].as_py())), block)

        blocks = queries.withColumn(
            "block", pmod(F.hash(*queries.columns), lit(n_blocks))
        )
        shards = replicate(self.shards, "block", n_blocks).groupBy("shard", "block")
        blocks = replicate(blocks, "shard", self.n_shards)
        # Search time dominates, so repartition explicitly to stop AQE coalescing by data size.
        blocks = blocks.repartition(self.n_shards, "shard", "block").groupBy(
            "shard", "block"
        )
        return shards.cogroup(blocks).applyInArrow(search_shard, schema)
