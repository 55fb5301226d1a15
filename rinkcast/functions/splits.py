"""Deterministic random splits based on an example's key and a seed, independent of partitioning.

Spark columns and NumPy arrays use the same arithmetic, so queries and training tasks always agree
on which examples are held out.
"""

import hashlib
from collections.abc import Sequence
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, get, lit, pmod, transform, xxhash64

from rinkcast.functions.sql_text import collection_literal

HELD_OUT_SHARE = 0.25

_PRIME = 2**31 - 1

Ids = TypeVar("Ids", Column, np.ndarray)


def derive_seed(*parts: object) -> int:
    """Hash ``parts`` into a positive seed that is stable across processes."""
    digest = hashlib.sha256("/".join(map(str, parts)).encode()).digest()
    return int.from_bytes(digest, "big") % (_PRIME - 1) + 1


def example_id(*keys: str) -> Column:
    """Hash the key columns into the id used for all sampling. Collisions are acceptable."""
    return pmod(xxhash64(*keys), lit(_PRIME)).alias("example_id")


def _hash_coefficients(seed: int) -> dict[str, int]:
    return {name: derive_seed(seed, name) for name in ("slope", "offset")}


def _hash_to_uniform(ids: Ids, slope: int | Column, offset: int | Column) -> Ids:
    return (ids * slope + offset) % _PRIME / _PRIME


def uniform(ids: Ids, seed: int) -> Ids:
    """Map each example id to a pseudorandom value in [0, 1), independent across seeds."""
    return _hash_to_uniform(ids, **_hash_coefficients(seed))


def uniform_by_seed_index(seeds: Sequence[int], seed_index: Column) -> Column:
    """Apply ``uniform`` to each row's ``example_id``, using the seed at ``seed_index``."""
    coeffs = [_hash_coefficients(seed) for seed in seeds]
    row_coeffs = get(
        collection_literal(coeffs, "array<struct<slope: bigint, offset: bigint>>"),
        seed_index,
    )
    return _hash_to_uniform(
        col("example_id"), row_coeffs["slope"], row_coeffs["offset"]
    )


class RandomSplit(NamedTuple):
    """A model's random seed and the fraction of examples held out from its training."""

    seed: int
    held_out_share: float = HELD_OUT_SHARE

    def holds_out(self, ids: Ids) -> Ids:
        """Return whether each example is held out."""
        return uniform(ids, self.seed) < self.held_out_share


def held_out_flags(splits: Sequence[RandomSplit]) -> Column:
    """Return an array with one flag per split, true where the row's ``example_id`` is held out."""
    params = [
        _hash_coefficients(split.seed) | {"share": split.held_out_share}
        for split in splits
    ]
    return transform(
        collection_literal(
            params, "array<struct<slope: bigint, offset: bigint, share: double>>"
        ),
        lambda split: _hash_to_uniform(
            col("example_id"), split["slope"], split["offset"]
        )
        < split["share"],
    )
