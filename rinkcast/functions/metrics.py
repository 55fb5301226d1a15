"""Expressions over the statistics provider's rows and their 147 metric columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, get

from rinkcast.functions.sql_text import collection_literal
from rinkcast.schemas import ALL_SITUATIONS, METRICS


def in_seasons(seasons: range) -> Column:
    """Check whether a row's ``season`` is in the given range."""
    return expr(f"season >= {seasons.start} AND season < {seasons.stop}")


def is_season_total() -> Column:
    """Check whether a statistics row is the total across all game situations."""
    return col("situation") == ALL_SITUATIONS


def metric_array(metrics: Sequence[str] = METRICS) -> Column:
    """Pack the metrics into one array, which is far cheaper to shuffle and lag than 147 columns."""
    return expr(f"array({', '.join(metrics)})")


def metric_digest(metrics: Sequence[str] = METRICS) -> Column:
    """Hash the metrics to 64 bits to tell duplicates from conflicts without shuffling full rows.

    Spark's hash functions skip nulls, so nulls are hashed as NaN to preserve column positions.
    """
    hash_inputs = ", ".join(f"coalesce({metric}, double('NaN'))" for metric in metrics)
    return expr(f"xxhash64({hash_inputs})")


def metric_name(position: Column, metrics: Sequence[str] = METRICS) -> Column:
    """Return the name of the metric at ``position`` in ``metric_array``."""
    return get(collection_literal(metrics, "array<string>"), position)
