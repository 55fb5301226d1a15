"""Build lagged per-player season histories, labelled with the next season's points.

``<column>_lagN`` is a column's value N seasons before the row's ``season``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
)

from rinkcast.operators.joins import join_salted
from rinkcast.schemas import CATEGORIES
from rinkcast.settings import LOOKBACKS

MAX_LOOKBACK = max(LOOKBACKS)
SUMMARY_COLUMNS = ("games_played", *CATEGORIES)


def lag_column_name(column: str, lag: int) -> str:
    """Return the name of ``column`` lagged by ``lag`` seasons."""
    return f"{column}_lag{lag}"


def _lag_by_season(offset: int, value: Column) -> Column:
    """Lag ``value`` by ``offset`` seasons per player, returning null across a gap in seasons.

    A season table has one row per player and season, so the size of a window partition is bounded
    by the number of seasons.
    """
    if offset == 0:
        return value
    player_window = Window.partitionBy("player_id").orderBy("season")
    is_consecutive = (
        F.lag("season", offset).over(player_window) == col("season") - offset
    )
    return when(is_consecutive, F.lag(value, offset).over(player_window))


def with_label(seasons: DataFrame) -> DataFrame:
    """Add the next season's points as ``label``: 0 for null points, null for a missing season."""
    return seasons.withColumn("label", _lag_by_season(-1, coalesce("points", lit(0.0))))


def build_player_histories(
    seasons: DataFrame,
    columns: Sequence[str],
    max_lookback: int = MAX_LOOKBACK,
    *passthrough: str,
) -> DataFrame:
    """Return the lagged ``columns``, ``span`` and ``label`` (if present) for each player-season.

    ``span`` is the number of consecutive seasons ending at the row, capped at ``max_lookback``.
    Lags of ``span`` or more are null. ``passthrough`` columns are returned unchanged.
    """
    lags = range(max_lookback)
    lagged = seasons.withColumns(
        {f"lag{lag}": _lag_by_season(lag, struct(*columns)) for lag in lags}
    )
    span = " + ".join(f"int(lag{lag} IS NOT NULL)" for lag in lags)
    lag_exprs = [
        f"lag{lag}.{name} AS {lag_column_name(name, lag)}"
        for lag in lags
        for name in columns
    ]
    label_columns = ["label"] if "label" in seasons.columns else []
    return lagged.selectExpr(
        "player_id",
        "season",
        f"{span} AS span",
        *lag_exprs,
        *label_columns,
        *passthrough,
    )


def build_careers(
    seasons: DataFrame, columns: Sequence[str], max_lookback: int
) -> DataFrame:
    """Return one row per player with a ``histories`` array and a ``vectors`` map keyed by season.

    Only narrow columns are lagged. Lagging the wide ``vector`` column would duplicate it in every
    history that includes it.
    """
    histories = build_player_histories(seasons, columns, max_lookback, "vector")
    history_struct = struct(*histories.drop("player_id", "vector").columns)
    return histories.groupBy("player_id").agg(
        collect_list(history_struct).alias("histories"),
        map_from_entries(collect_list(struct("season", "vector"))).alias("vectors"),
    )


def explode_careers(careers: DataFrame, max_lookback: int) -> DataFrame:
    """Explode ``build_careers`` output into histories with lagged vectors, without a shuffle."""
    vector_exprs = [
        f"IF(span > {lag}, vectors[season - {lag}], NULL) AS {lag_column_name('vector', lag)}"
        for lag in range(max_lookback)
    ]
    histories = careers.select("player_id", "vectors", inline("histories"))
    return histories.selectExpr("* EXCEPT (vectors)", *vector_exprs)


def build_labelled_histories(seasons: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build training histories, dropping those without a label."""
    return build_player_histories(with_label(seasons), columns).dropna(subset="label")


def build_latest_histories(
    seasons: DataFrame, columns: Sequence[str], last_season: int
) -> DataFrame:
    """Build unlabelled histories ending at ``last_season``, reading only the lookback range."""
    recent = seasons.filter(
        col("season").between(last_season - MAX_LOOKBACK + 1, last_season)
    )
    return build_player_histories(recent, columns).filter(col("season") == last_season)


def explode_lookbacks(histories: DataFrame) -> DataFrame:
    """Explode each history into one row per ``lookback`` from 1 to its ``span``."""
    return histories.withColumn("lookback", explode(sequence(lit(1), "span")))


def summary_feature_exprs() -> list[str]:
    """Return ``selectExpr`` expressions for the lagged summary features.

    Nulls within the lookback are filled with 0. Lags beyond the lookback are null.
    """
    return [
        f"IF(lookback > {lag}, coalesce(double({name}), 0), NULL) AS {name}"
        for lag in range(MAX_LOOKBACK)
        for name in (lag_column_name(column, lag) for column in SUMMARY_COLUMNS)
    ]


def summarize_examples(labelled: DataFrame) -> DataFrame:
    """Return one row per history and lookback, with the lagged ``SUMMARY_COLUMNS`` and label."""
    keys = ["lookback", "player_id", "season"]
    return explode_lookbacks(labelled).selectExpr(
        *keys, *summary_feature_exprs(), "label"
    )


def summarize_attrition(seasons: DataFrame, last_season: int) -> DataFrame:
    """Summarize the rows kept as training examples and those dropped, per lookback and season."""
    histories = (
        build_player_histories(with_label(seasons), ["points"])
        .filter(col("season") < last_season)
        .withColumn("lookback", explode(lit(list(LOOKBACKS))))
    )
    is_too_short = col("span") < col("lookback")
    is_example = ~is_too_short & col("label").isNotNull()
    points = col(lag_column_name("points", 0))
    return histories.groupBy("lookback", "season").agg(
        count_if(is_too_short).alias("n_short"),
        count_if(~is_too_short & ~is_example).alias("n_unlabelled"),
        count_if(is_example).alias("n_examples"),
        avg(when(is_example, points)).alias("kept_mean_points"),
        avg(when(~is_example, points)).alias("lost_mean_points"),
    )


def _shift_seasons(seasons: DataFrame, lag: int, *values: str) -> DataFrame:
    return seasons.selectExpr("name_key", f"season + {lag} AS season", *values)


def _lag_aliases(columns: Sequence[str], lag: int) -> list[str]:
    return [f"{name} AS {lag_column_name(name, lag)}" for name in columns]


def _join_lags(
    base_df: DataFrame, seasons: DataFrame, columns: Sequence[str], lags: range
) -> DataFrame:
    # Keep a row id on each side so it can be salted even if its rows match in all ``columns``.
    id_columns = {lag: f"_row_id_{lag}" for lag in lags}
    lagged_dfs = [
        _shift_seasons(
            seasons, lag, f"row_id {id_columns[lag]}", *_lag_aliases(columns, lag)
        )
        for lag in lags
    ]
    join_keys = ["name_key", "season"]
    joined = join_salted(
        base_df, *lagged_dfs, keys=join_keys, spread=["row_id"], multiplying=True
    )
    return joined.drop(*id_columns.values())


def with_row_id(seasons: DataFrame) -> DataFrame:
    """Add a ``row_id`` hash to distinguish rows with a duplicate key within a season."""
    return seasons.selectExpr("*", "xxhash64(*) AS row_id")


def labelled_name_histories(
    seasons: DataFrame, columns: Sequence[str], lookback: int
) -> DataFrame:
    """Build training histories by name key, each with the ``row_id`` of its label row.

    Duplicate keys within a season produce every combination, which a window function can't do.
    """
    labels = _shift_seasons(seasons, -1, "row_id", "coalesce(points, 0) AS label")
    return _join_lags(labels, seasons, columns, range(lookback))


def latest_name_histories(
    seasons: DataFrame, columns: Sequence[str], lookback: int, last_season: int
) -> DataFrame:
    """Build unlabelled name-key histories ending at ``last_season``, with that row's ``row_id``.

    If ``lookback`` exceeds 1, the key must also exist in the season before the history starts.
    """
    latest = seasons.filter(col("season") == last_season)
    base_df = _shift_seasons(latest, 0, "row_id", *_lag_aliases(columns, 0))
    if lookback == 1:
        return base_df
    preceding_season = seasons.filter(col("season") == last_season - lookback)
    base_df = base_df.join(
        preceding_season.select("name_key").distinct(), "name_key", "left_semi"
    )
    recent = seasons.filter(col("season") > last_season - lookback)
    return _join_lags(base_df, recent, columns, range(1, lookback))
