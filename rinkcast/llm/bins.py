"""Distributed best-fit-decreasing bin packing that matches the result of the serial algorithm.

Items of equal size are interchangeable, as are identically filled bins. Spark counts the items by
size, the packing is planned from those counts, and Spark ranks the items within each size to look
up their bins. Items with a total size of T have fewer than sqrt(2 T) distinct sizes, and never
more than the capacity, so the plan stays small regardless of the number of items and bins.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rinkcast.llm.balanced_tree import insert, pop_ceiling
from rinkcast.llm.frames import MAX_BROADCAST_BYTES
from rinkcast.operators.joins import broadcast_if_small
from rinkcast.operators.ranking import with_row_number
from rinkcast.sources.tables import small_table


class Bins(NamedTuple):
    """A range of consecutive bins with the same remaining capacity."""

    room: int
    first: int
    number: int


class Run(NamedTuple):
    """Equal-size items, starting at ``first_rank``, packed ``per_bin`` into consecutive bins."""

    run_size: int
    first_rank: int
    n_items: int
    first_bin: int
    per_bin: int
    first_offset: int


class Plan:
    """Bin assignments for items identified by their size and their rank within that size."""

    def __init__(self, capacity: int):
        if capacity < 1:
            raise ValueError("the capacity must be positive")
        self.capacity, self.n_bins = capacity, 0
        self.runs: list[Run] = []
        self._placed: Counter[int] = Counter()

    def _open(self, n_bins: int) -> Bins:
        self.n_bins += n_bins
        return Bins(self.capacity, self.n_bins - n_bins, n_bins)

    def _put(self, bins: Bins, size: int, per_bin: int) -> Bins:
        n_items = bins.number * per_bin
        offset = self.capacity - bins.room
        self.runs.append(
            Run(size, self._placed[size], n_items, bins.first, per_bin, offset)
        )
        self._placed[size] += n_items
        return bins._replace(room=bins.room - size * per_bin)

    def fix(self, sizes: Sequence[int], n_bins: int) -> None:
        """Add ``n_bins`` closed bins, each holding exactly one item per entry in ``sizes``."""
        bins = self._open(n_bins)
        for size in sizes:
            bins = self._put(bins, size, 1)

    def best_fit(self, counts: Mapping[int, int]) -> "Plan":
        """Assign items, largest first, to the fullest bin they fit in, opening bins as needed.

        An item that exceeds the capacity gets its own bin. Ties go to the lowest bin index.
        """
        open_bins = None
        for size, n_remaining in sorted(counts.items(), reverse=True):
            while n_remaining:
                open_bins, bins = pop_ceiling(open_bins, (size,))
                bins = bins or self._open(
                    -(-n_remaining // max(1, self.capacity // size))
                )
                per_bin = min(n_remaining, max(1, bins.room // size))
                n_used = min(bins.number, n_remaining // per_bin)
                filled = self._put(bins._replace(number=n_used), size, per_bin)
                n_remaining -= n_used * per_bin
                for group in (
                    filled,
                    Bins(bins.room, bins.first + n_used, bins.number - n_used),
                ):
                    if group.room > 0 and group.number:
                        open_bins = insert(open_bins, group)
        return self

    def apply(self, items: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Add ``bin`` and ``offset`` to the planned items; ``order_by`` breaks ties in ``size``."""
        schema = ", ".join(f"{field} long" for field in Run._fields)
        runs = small_table(items.sparkSession, self.runs, schema)
        position = col("rank") - col("first_rank")
        in_run = (col("size") == col("run_size")) & position.between(
            0, col("n_items") - 1
        )
        offset = col("first_offset") + position % col("per_bin") * col("size")
        return (
            with_row_number(items, order_by, ["size"], "rank")
            .join(broadcast_if_small(runs, MAX_BROADCAST_BYTES), in_run)
            .withColumn("bin", expr("first_bin + (rank - first_rank) div per_bin"))
            .select(*items.columns, "bin", offset.alias("offset"))
        )


def size_counts(items: DataFrame) -> dict[int, int]:
    """Count items by ``size``, which must be positive."""
    table = items.groupBy("size").count().toArrow()
    counts = dict(zip(table["size"].to_pylist(), table["count"].to_pylist()))
    if any(size is None or size < 1 for size in counts):
        raise ValueError("every item needs a positive size")
    return counts
