"""Fantasy points as column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from rinkcast.functions.sql_text import quoted
from rinkcast.settings import FULL_SCHEDULE_GAMES


def weighted_sum(df: DataFrame, terms: Iterable[tuple[str, float]]) -> Column:
    """Return the weighted sum of the (column, weight) ``terms``, or null if any value is null.

    A column may appear in several terms. Raises ``ValueError`` if one is missing from ``df``.
    """
    terms = list(terms)
    missing = {column for column, _ in terms} - set(df.columns)
    if missing:
        raise ValueError(f"weights name missing columns: {sorted(missing)}")
    products = [
        f"{quoted(column)} * double('{float(weight)}')" for column, weight in terms
    ]
    return expr(" + ".join(["0D", *products]))


def scale_to_full_schedule(value: Column, games: Column) -> Column:
    """Prorate ``value`` from ``games`` games to a full schedule; null if no games were played."""
    return when(games > 0, value.cast("double") * FULL_SCHEDULE_GAMES / games)


def rounded_desc(score_col: str) -> Column:
    """Return a descending sort key, rounded to ignore float noise from summation order."""
    return F.round(score_col, 6).desc()
