"""Exact row numbers, ranks and medians for groups of any size.

A window over a season, a team or a whole table sorts that group in a single task. To avoid this,
rows are range-partitioned so that each group is split into slices. Rows are counted within each
slice, and the total size of the preceding slices is added as an offset.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    lit,
    median,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from rinkcast.operators.joins import broadcast_if_small, join_null_safe
from rinkcast.session import materialize, run_concurrently

# Maximum number of values per group that Spark's built-in median may collect in one task.
MAX_COLLECTED_VALUES = 100_000

Order = Sequence[str | Column]

_SLICE_KEY = ["_group", "_slice"]


def _materialize_slices(
    rows: DataFrame, group_key: Column, slice_key: Column
) -> DataFrame:
    """Tag and materialize the rows so that counting and numbering see the same slices."""
    helper_columns = {
        "_group": group_key,
        "_slice": slice_key,
        "_serial": monotonically_increasing_id(),
    }
    return materialize(rows.withColumns(helper_columns))


def _range_partition_and_sort(
    rows: DataFrame, order_by: Order, within: Sequence[str]
) -> DataFrame:
    return rows.repartitionByRange(*within, *order_by).sortWithinPartitions(
        *within, *order_by
    )


def _group(within: Sequence[str]) -> Column:
    return struct(*within) if within else lit(0)


def _slice_offset() -> Column:
    """Return the total ``size`` of a group's preceding slices, given one row per slice."""
    return F.sum("size").over(Window.partitionBy("_group").orderBy("_slice")) - col(
        "size"
    )


def number_presorted_rows(
    rows: DataFrame, group_key: Column, slice_key: Column, name: str, start: int
) -> DataFrame:
    """Number each group's rows from ``start`` in their existing order, without repartitioning.

    Within a group, rows with the same ``slice_key`` must be contiguous in one partition. Slices
    are ordered by that key.
    """
    sliced = _materialize_slices(rows, group_key, slice_key)
    offsets = (
        sliced.groupBy(_SLICE_KEY)
        .agg(count("*").alias("size"), F.min("_serial").alias("first"))
        .select(*_SLICE_KEY, (_slice_offset() - col("first") + start).alias("_shift"))
    )
    row_number = (col("_serial") + col("_shift")).alias(name)
    return sliced.join(broadcast_if_small(offsets), _SLICE_KEY).select(
        *rows.columns, row_number
    )


def with_row_number(
    rows: DataFrame,
    order_by: Order,
    within: Sequence[str] = (),
    name: str = "place",
    start: int = 0,
) -> DataFrame:
    """Number each group's rows from ``start``. ``order_by`` should be unique within a group."""
    sorted_rows = _range_partition_and_sort(rows, order_by, within)
    return number_presorted_rows(
        sorted_rows, _group(within), spark_partition_id(), name, start
    )


def with_row_number_allowing_duplicates(
    rows: DataFrame, order_by: Order, within: Sequence[str]
) -> DataFrame:
    """Number rows like ``with_row_number``, giving duplicates consecutive numbers.

    A materialized unique id is the tiebreaker, so any number of duplicates can span slices.
    """
    rows_with_id = materialize(rows.withColumn("_copy", monotonically_increasing_id()))
    return with_row_number(rows_with_id, [*order_by, "_copy"], within).drop("_copy")


def with_running_counts(
    rows: DataFrame, weight: Column, order_by: Order, within: Sequence[str] = ()
) -> DataFrame:
    """Add per-group sums of ``weight``: ``n_before`` for preceding rows, ``n_total`` for all."""
    weight = weight.cast("long")
    sliced = _materialize_slices(
        _range_partition_and_sort(rows, order_by, within),
        _group(within),
        spark_partition_id(),
    )
    group_total = F.sum("size").over(Window.partitionBy("_group"))
    offsets = (
        sliced.groupBy(_SLICE_KEY)
        .agg(F.sum(weight).alias("size"))
        .select(
            *_SLICE_KEY, _slice_offset().alias("_offset"), group_total.alias("n_total")
        )
    )
    preceding_weight = (
        F.sum(weight).over(Window.partitionBy(_SLICE_KEY).orderBy("_serial")) - weight
    )
    return (
        sliced.withColumn("_earlier", preceding_weight)
        .join(offsets, _SLICE_KEY)
        .select(
            *rows.columns,
            (col("_offset") + col("_earlier")).alias("n_before"),
            "n_total",
        )
    )


def value_counts(rows: DataFrame, value: str, within: Sequence[str]) -> DataFrame:
    """Return each group's distinct non-null values with their frequencies and running counts.

    Of the group's ``n_total`` non-null rows, ``n_tied`` equal the value and ``n_before`` exceed it.
    """
    grouped = rows.filter(isnotnull(value)).groupBy(*within, value)
    counts = grouped.agg(count("*").alias("n_tied"))
    return with_running_counts(counts, col("n_tied"), [desc(value)], within)


def with_ranks(
    rows: DataFrame,
    rank_specs: Mapping[str, tuple[str, Sequence[str]]],
    average_ties: bool = False,
) -> DataFrame:
    """Add 1-based descending ranks, each specified as name: (value column, group columns).

    Ties get the minimum rank, or the average rank with ``average_ties``. Rows with a null value
    are dropped. ``rows`` is scanned once per rank, so it should be materialized.
    """
    tie_offset = (col("n_tied") + 1) / 2 if average_ties else lit(1)
    count_jobs = [
        partial(value_counts, rows, value, within)
        for value, within in rank_specs.values()
    ]
    for name, counts in zip(
        rank_specs, run_concurrently(rows.sparkSession, count_jobs)
    ):
        value, within = rank_specs[name]
        lookup = counts.select(
            *within, value, (col("n_before") + tie_offset).alias(name)
        )
        rows = join_null_safe(rows, lookup, [*within, value])
    return rows


def _compute_sliced_medians(
    rows: DataFrame, value: str, within: Sequence[str], name: str
) -> DataFrame:
    n_before = col("n_before")
    n_total = col("n_total")

    def value_at(position: Column) -> Column:
        return F.max(
            when(position.between(n_before, n_before + col("n_tied") - 1), col(value))
        )

    middle_sum = value_at(shiftright(n_total - 1, 1)) + value_at(shiftright(n_total, 1))
    return (
        value_counts(rows, value, within)
        .groupBy(*within)
        .agg((middle_sum / 2).alias(name))
    )


def compute_medians(
    rows: DataFrame,
    value: str,
    within: Sequence[str],
    name: str,
    max_collected_values: int = MAX_COLLECTED_VALUES,
) -> DataFrame:
    """Compute the exact median of each group that has a non-null value.

    Groups are counted first. Only those too large for Spark's built-in median are sliced.
    """
    rows = rows.filter(isnotnull(value)).select(*within, value)
    group_sizes = rows.groupBy(*within).count()
    large_groups = broadcast_if_small(
        group_sizes.filter(col("count") > max_collected_values).drop("count")
    )
    small_group_rows = join_null_safe(rows, large_groups, within, "left_anti")
    small_group_medians = small_group_rows.groupBy(*within).agg(
        median(value).alias(name)
    )
    if large_groups.isEmpty():
        return small_group_medians
    return small_group_medians.union(
        _compute_sliced_medians(
            join_null_safe(rows, large_groups, within), value, within, name
        )
    )


def top_per_group(
    rows: DataFrame, order_by: Order, within: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 0-based row number in ``place``.

    Spark trims every partition to ``limit`` rows per group before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    top_rows = rows.withColumn("place", row_number).filter(col("place") <= limit)
    return top_rows.withColumn("place", col("place").cast("long") - 1)
