"""Build feature vectors for the models. Names and past points are never used as features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, expr, get, lit, transform, when

from rinkcast.functions.metrics import in_seasons
from rinkcast.functions.sql_text import collection_literal
from rinkcast.operators.histories import lag_column_name
from rinkcast.operators.pivot import (
    METRIC_ARRAYS,
    attach_metrics_by_player,
    fill_missing_situations,
    wide_metric_names,
)
from rinkcast.operators.rows import with_computed
from rinkcast.schemas import BOX_CATEGORIES

_COUNT_FEATURES = ("games_played", *BOX_CATEGORIES)


def vector_names(metrics: Sequence[str]) -> list[str]:
    """Return the feature names of a season's ``vector``, in order."""
    return [*_COUNT_FEATURES, *wide_metric_names(metrics)]


def filled_array(columns: Sequence[str]) -> Column:
    """Combine numeric columns into an array of doubles, filling nulls with 0."""
    return expr(
        f"array({', '.join(f'coalesce(double({name}), 0)' for name in columns)})"
    )


def stored_vector(lag: int) -> Column:
    """Build a season's ``vector`` from its lagged counts and metric arrays, with 0 for nulls."""
    values = concat(*(lag_column_name(name, lag) for name in METRIC_ARRAYS))
    counts = filled_array([lag_column_name(name, lag) for name in _COUNT_FEATURES])
    return concat(counts, transform(values, lambda value: coalesce(value, lit(0.0))))


def with_season_vector(
    scored: DataFrame, stats: DataFrame, seasons: range, metrics: Sequence[str]
) -> DataFrame:
    """Add a ``vector`` of the ``vector_names`` features to rows in ``seasons``, 0 where missing."""
    filled = stats.filter(in_seasons(seasons)).fillna(0.0, metrics)
    wide = fill_missing_situations(
        attach_metrics_by_player(scored, filled, metrics), 0.0, metrics
    )
    vector = concat(filled_array(_COUNT_FEATURES), *METRIC_ARRAYS)
    return wide.withColumn("vector", when(in_seasons(seasons), vector))


def feature_names(base_names: Sequence[str], lookback: int) -> list[str]:
    """Return the lagged feature names for ``lookback`` seasons, most recent season first."""
    return [
        lag_column_name(name, lag) for lag in range(lookback) for name in base_names
    ]


def reorder_features(
    df: DataFrame, names: Sequence[str], target_names: Sequence[str]
) -> DataFrame:
    """Reorder ``features`` from ``names`` to ``target_names``, filling missing features with 0."""
    if list(names) == list(target_names):
        return df
    name_to_idx = {name: i for i, name in enumerate(names)}
    indices = collection_literal(
        [name_to_idx.get(name, -1) for name in target_names], "array<int>"
    )
    reordered = transform(indices, lambda i: coalesce(get("_given", i), lit(0.0)))
    source_df = with_computed(df, _given=col("features"))
    return source_df.withColumn("features", reordered).drop("_given")
