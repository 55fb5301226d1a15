"""Aggregate functions for cases that Spark's built-ins don't handle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, stddev_pop, try_divide, when


def correlation(left: str, right: str) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant.

    On a constant column, ``corr`` fails in ANSI mode or returns floating-point noise.
    """
    both_vary = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    stddev_product = stddev_pop(left) * stddev_pop(right)
    return when(both_vary, try_divide(covar_pop(left, right), stddev_product))
