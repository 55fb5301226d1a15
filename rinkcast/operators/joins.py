"""Join helpers for handling data skew."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from rinkcast.functions.sql_text import quoted
from rinkcast.session import materialize

MAX_BROADCAST_BYTES = 128 << 20

# Keys with more joined rows than this are split into salt buckets of about this size.
ROWS_PER_SALT = 5_000

# More salts per shuffle partition would only replicate rows within the same tasks.
_SALTS_PER_PARTITION = 16


def broadcast_if_small(rows: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Materialize a join input and add a broadcast hint if its measured size is within the limit.

    Spark can't predict that an aggregate of a large table is small, and would shuffle the other
    side before finding out. Inputs over the limit fall back to a regular shuffle join.
    """
    materialized = materialize(rows)
    (size_bytes,) = materialized.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()
    return (
        broadcast(materialized)
        if size_bytes <= (max_bytes or MAX_BROADCAST_BYTES)
        else materialized
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left or anti equi-join, keeping one copy of the join keys.

    Spark reshuffles both sides for null-safe keys, so adaptive query execution (AQE) can split a
    hot key even if ``right`` has just been aggregated by it.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{quoted(key)} <=> {quoted(right_keys[key])}" for key in keys)
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def _find_hot_keys(
    sides: Sequence[DataFrame], keys: Sequence[str], max_salts: int
) -> DataFrame:
    """Find hot join keys, each with its salt count and the index of the side with the most rows."""
    tagged = (
        side.select(*keys, lit(index).alias("_side"))
        for index, side in enumerate(sides)
    )
    counts = [count_if(col("_side") == index) for index in range(len(sides))]
    n_joined = reduce(lambda product, count: product * count, counts, lit(1.0))
    largest_side = array_position(array(*counts), array_max(array(*counts))) - 1
    n_salts = ceil(least(n_joined / ROWS_PER_SALT, lit(max_salts)))
    # Include frequent keys that have no match, so that their rows are never shuffled.
    is_hot = greatest(n_joined, *counts) > ROWS_PER_SALT
    return (
        reduce(DataFrame.union, tagged)
        .groupBy(*keys)
        .agg(
            n_salts.alias("_salts"),
            largest_side.alias("_largest"),
            is_hot.alias("_hot"),
        )
        .filter("_hot")
        .withColumn("_hot", monotonically_increasing_id())
    )


def join_salted(
    rows: DataFrame,
    *lookups: DataFrame,
    keys: Sequence[str],
    spread: Sequence[str | Column],
    multiplying: bool = False,
) -> DataFrame:
    """Perform null-safe inner joins, salting hot keys to distribute them across tasks.

    AQE detects skew from compressed input size, so it misses large groups of near-duplicate rows
    and many-to-many fan-out. This join counts rows per key instead. Set ``multiplying`` if keys
    may also repeat in the lookups.

    For each hot key, the largest side is split into salt buckets and the other sides are
    replicated once per bucket. ``rows`` is salted by a hash of ``spread``, and a lookup by a hash
    of all its columns.
    """
    sides = [rows, *lookups]
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = _find_hot_keys(
        sides if multiplying else [rows], keys, n_partitions * _SALTS_PER_PARTITION
    )
    hot_keys = broadcast_if_small(hot_keys)

    def join_unsalted(left: DataFrame, right: DataFrame) -> DataFrame:
        # A broadcast join would concentrate the fan-out of many keys in the task that reads them.
        return join_null_safe(left, right.hint("merge") if multiplying else right, keys)

    def salt_side(index: int) -> DataFrame:
        row_salt = array(
            pmod(xxhash64(*(sides[index].columns if index else spread)), "_salts")
        )
        all_salts = sequence(lit(0), col("_salts") - 1)
        salts = when(
            col("_salts") > 0,
            when(col("_largest") == index, row_salt).otherwise(all_salts),
        )
        salted = join_null_safe(sides[index], hot_keys, keys).withColumn(
            "_salt", explode(salts)
        )
        # An explicit partition count stops AQE from coalescing small inputs back into one task.
        salted = salted.drop("_salts", "_largest", *(keys if index else ()))
        return salted.repartition(n_partitions, "_hot", "_salt").hint("merge")

    if hot_keys.isEmpty():
        return reduce(join_unsalted, sides)
    cold_joined = reduce(
        join_unsalted,
        (join_null_safe(side, hot_keys, keys, "left_anti") for side in sides),
    )
    salted_sides = map(salt_side, range(len(sides)))
    hot_joined = reduce(
        lambda left, right: left.join(right, ["_hot", "_salt"]), salted_sides
    )
    return cold_joined.unionByName(hot_joined.drop("_hot", "_salt"))
