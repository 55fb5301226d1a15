"""Heuristic forecasts that require no model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    least,
    lit,
    max_by,
    try_divide,
    when,
)

from rinkcast.operators.histories import lag_column_name, build_latest_histories
from rinkcast.operators.joins import join_null_safe
from rinkcast.operators.seasons import display_name
from rinkcast.operators.standings import with_season_length
from rinkcast.settings import FULL_SCHEDULE_GAMES, LOOKBACKS

# Weight of each season's games in the scoring rate, most recent season first.
RECENCY_WEIGHTS = (1.0, 0.6, 0.3)

# Smaller samples are padded to this many games at the position's average scoring rate.
SMALL_SAMPLE_GAMES = 15


def trailing_mean_forecast(seasons: DataFrame, last_season: int) -> DataFrame:
    """Forecast points with an ensemble of trailing means, one member per lookback."""

    def trailing_mean(lookback: int) -> Column:
        total_points = sum(
            coalesce(lag_column_name("points", lag), lit(0.0))
            for lag in range(lookback)
        )
        return when(col("span") >= lookback, total_points / lookback).otherwise(0.0)

    prediction_sum = sum(map(trailing_mean, LOOKBACKS))
    named_seasons = seasons.select("*", display_name())
    return build_latest_histories(
        named_seasons, ["points", "display_name"], last_season
    ).select(
        "player_id",
        col(lag_column_name("display_name", 0)).alias("display_name"),
        col("span").alias("n_members"),
        (prediction_sum / len(LOOKBACKS)).alias("prediction"),
        (prediction_sum / col("span")).alias("available_mean"),
    )


def healthy_season_forecast(seasons: DataFrame, last_season: int) -> DataFrame:
    """Project each player's recent points per game over a full schedule.

    Missed games reduce a season's weight, not its rate. Only small samples are shrunk towards the
    position average, and players with no usable data get that average. ``unadjusted`` is the
    recency-weighted mean of raw season totals. Includes players from the last two seasons;
    ``missed_last_season`` flags those who may be injured or retired.
    """
    seasons_ago = last_season - col("season")
    first_season = last_season - len(RECENCY_WEIGHTS) + 1
    recent_seasons = seasons.filter(col("season").between(first_season, last_season))
    games = col("games_played")
    points = col("points")
    weight = when(
        (games > 0) & points.isNotNull(), get(lit(list(RECENCY_WEIGHTS)), seasons_ago)
    )
    player_totals = (
        with_season_length(recent_seasons.select("*", display_name()))
        .groupBy("player_id")
        .agg(
            F.max("season").alias("season"),
            *(max_by(name, "season").alias(name) for name in ("pos", "display_name")),
            F.sum(games).alias("games_played"),
            F.sum(col("season_length") - games).alias("games_missed"),
            F.sum(when(weight.isNotNull(), games)).alias("evidence"),
            F.sum(weight * games).alias("games"),
            F.sum(weight * points).alias("points"),
            (F.sum(weight * points) / F.sum(weight)).alias("unadjusted"),
        )
        .filter(col("season") >= last_season - 1)
        .fillna(0, ["evidence", "games", "points"])
    )
    position_rate = coalesce(try_divide(F.sum("points"), F.sum("games")), lit(0.0))
    position_averages = player_totals.groupBy("pos").agg(
        position_rate.alias("usual_rate")
    )
    player_weight = least(col("evidence") / SMALL_SAMPLE_GAMES, lit(1.0))
    player_rate = coalesce(try_divide(points, col("games")), lit(0.0))
    blended_rate = player_weight * player_rate + (1 - player_weight) * col("usual_rate")
    return join_null_safe(player_totals, position_averages, ["pos"]).select(
        "player_id",
        "display_name",
        "games_played",
        "games_missed",
        (col("season") < last_season).alias("missed_last_season"),
        blended_rate.alias("points_per_game"),
        "unadjusted",
        (blended_rate * FULL_SCHEDULE_GAMES).alias("prediction"),
    )
