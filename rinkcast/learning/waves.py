"""Batches of trees that are trained together, and their bootstrap samples."""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import col, when

from rinkcast.functions.splits import (
    RandomSplit,
    derive_seed,
    uniform,
    uniform_by_seed_index,
)
from rinkcast.learning.cuts import LABEL_STEPS, WEIGHT_UNIT
from rinkcast.learning.shards import LabelSummary, Shard, iter_rows, unpack
from rinkcast.learning.trees import Trees

# CDF of Poisson(1), the distribution of an example's count in a bootstrap sample.
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(count) for count in range(12)])


def bootstrap_count(split: RandomSplit, n_trees: int) -> Column:
    """Return how often a row's ``example_id`` occurs in the bootstrap sample of its ``tree``."""
    variate = uniform_by_seed_index(
        [derive_seed(split.seed, tree) for tree in range(n_trees)], col("tree")
    )
    count = sum(
        (variate > threshold).cast("int") for threshold in _POISSON_CDF.tolist()
    )
    return when(split.holds_out(col("example_id")), 0).otherwise(count)


class Places(NamedTuple):
    """Node assignments per tree and sampled row: the row index, its node and bootstrap weight."""

    rows: np.ndarray
    nodes: np.ndarray
    weights: np.ndarray

    def pick(self, selector: np.ndarray) -> "Places":
        """Select entries by boolean mask or index array."""
        return Places(*(column[selector] for column in self))


class Wave(NamedTuple):
    """A batch of trees, each with its forest's index in ``draws``, index in the forest and seed."""

    members: np.ndarray
    numbers: np.ndarray
    seeds: np.ndarray
    draws: Sequence[RandomSplit]
    labels: LabelSummary
    edges: np.ndarray

    @classmethod
    def of(
        cls,
        trees: range,
        n_trees: int,
        draws: Sequence[RandomSplit],
        labels: Sequence[LabelSummary],
        edges: np.ndarray,
    ) -> "Wave":
        """Build a batch of ``trees``, indexed across all forests, expanding ``labels`` per tree."""
        members, tree_ids = np.divmod(trees, n_trees)
        seeds = [
            derive_seed(draws[member].seed, tree)
            for member, tree in zip(members, tree_ids)
        ]
        label_stats = LabelSummary(*np.array(labels)[members].T)
        return cls(members, tree_ids, np.array(seeds), draws, label_stats, edges)

    @property
    def label_steps(self) -> np.ndarray:
        """The label quantization step size for each tree."""
        return (self.labels.highest - self.labels.lowest) / LABEL_STEPS

    def tallies(
        self, trees: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return each sampled row's contribution to its tree's histograms."""
        quantized = np.rint(
            (labels - self.labels.lowest[trees]) / self.label_steps[trees]
        )
        return weights * (quantized + WEIGHT_UNIT)

    def _at_roots(self, ids: np.ndarray, trees: np.ndarray) -> Places:
        weights = np.zeros((len(trees), len(ids)), np.uint8)
        members = self.members[trees]
        for member in np.unique(members[self.labels.spread[trees] > 0]):
            train_rows = np.flatnonzero(~self.draws[member].holds_out(ids))
            for tree_idx in np.flatnonzero(members == member):
                variates = uniform(ids[train_rows], int(self.seeds[trees[tree_idx]]))
                weights[tree_idx, train_rows] = np.searchsorted(_POISSON_CDF, variates)
        tree_indices, rows = np.nonzero(weights)
        return Places(
            rows.astype(np.int32),
            trees.astype(np.int32)[tree_indices],
            weights[tree_indices, rows],
        )

    def row_groups(
        self, crown: Trees, trees: np.ndarray, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, Shard, Places]]:
        """Yield (key, shard, node assignments in the ``crown`` of ``trees``) for a task's shards.

        Traversing a few splits again is cheaper than storing the assignments and joining them back.
        """
        trees = np.unique(trees)
        for key, payload in iter_rows(batches):
            shard = Shard(*unpack(payload))
            assignments = self._at_roots(shard.ids, trees)
            if crown.is_split.any():
                nodes, _ = crown.walk(
                    shard.features, assignments.rows, assignments.nodes
                )
                assignments = assignments._replace(nodes=nodes)
            yield key, shard, assignments
