"""Array-based regression trees and their compact serialization format."""

from typing import NamedTuple

import numpy as np

from rinkcast.learning.shards import serialize_arrays, unpack


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


class Trees(NamedTuple):
    """Node arrays for a set of trees, roots first. Memory use depends on node count, not depth.

    A node routes a row to ``left``, or to ``left + 1`` if its feature exceeds its threshold. A leaf
    points to itself. Features are compared in single precision.
    """

    left: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    @classmethod
    def leaves(cls, count: int) -> "Trees":
        """Allocate ``count`` unconnected leaves for the caller to fill in."""
        left = np.arange(count, dtype=np.int32)
        thresholds = np.full(count, np.inf, np.float32)
        return cls(left, np.zeros(count, np.int32), thresholds, np.zeros(count))

    @property
    def is_split(self) -> np.ndarray:
        """Whether each node has children."""
        return self.left != np.arange(len(self.left))

    def by_level(self, roots: np.ndarray) -> np.ndarray:
        """Return ``roots`` and their descendants in level order."""
        levels, is_split = [roots], self.is_split
        while len(parents := levels[-1][is_split[levels[-1]]]):
            levels.append((self.left[parents, None] + [0, 1]).ravel())
        return np.concatenate(levels)

    def step(
        self, matrix: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Advance the given rows of a feature matrix by one level and return their next nodes."""
        return self.left[nodes] + (
            matrix[rows, self.features[nodes]] > self.thresholds[nodes]
        )

    def walk(self, matrix: np.ndarray, rows: np.ndarray, nodes: np.ndarray):
        """Traverse from ``nodes`` and return each row's leaf and the number of splits passed."""
        nodes, depths, active = (
            nodes.copy(),
            np.zeros(len(nodes), np.int32),
            np.arange(len(nodes)),
        )
        while len(active):
            current_nodes = nodes[active]
            nodes[active] = next_nodes = self.step(matrix, rows[active], current_nodes)
            active = active[next_nodes != current_nodes]
            depths[active] += 1
        return nodes, depths

    def to_bytes(self, nodes: np.ndarray) -> bytes:
        """Serialize nodes from ``by_level`` in about four bytes each; their order implies links."""
        is_split = self.is_split[nodes]
        values, codes = np.unique(self.values[nodes[~is_split]], return_inverse=True)
        splits = (
            _downcast(self.features[nodes[is_split]]),
            self.thresholds[nodes[is_split]],
        )
        return serialize_arrays(
            [np.packbits(is_split), *splits, values, _downcast(codes)]
        )

    @classmethod
    def from_bytes(cls, payload: bytes) -> "Trees":
        """Deserialize trees, numbering the nodes in their stored order."""
        split_bits, features, thresholds, values, codes = unpack(payload)
        trees = cls.leaves(len(features) + len(codes))
        is_split = np.unpackbits(split_bits, count=len(trees.left)).view(bool)
        trees.left[is_split] = np.arange(len(codes) - len(features), len(is_split), 2)
        trees.features[is_split], trees.thresholds[is_split] = features, thresholds
        trees.values[~is_split] = values[codes]
        return trees
