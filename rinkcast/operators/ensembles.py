"""Aggregate model predictions into ensemble forecasts.

A forecast divides by the total number of models in a run, including those that couldn't score the
player. This deliberately penalizes short histories, since fewer seasons are less reliable evidence.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    stddev_samp,
)

from rinkcast.functions.paths import prediction_tags
from rinkcast.operators.joins import join_null_safe
from rinkcast.operators.ranking import compute_medians


def prediction_total() -> Column:
    """Sum a group's predictions, ignoring nulls and returning 0 if all are null."""
    return coalesce(F.sum("prediction"), lit(0.0))


def filter_tagged_predictions(predictions: DataFrame) -> DataFrame:
    """Parse ``lookback``, ``family`` and ``replica`` from the file path and drop untagged rows."""
    return predictions.withColumns(prediction_tags(col("file_path"))).dropna(
        subset="replica"
    )


def sum_predictions(
    predictions: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute each group's ``total`` and any ``extra_aggs``, dropping rows with a null key."""
    grouped = predictions.dropna(subset=list(keys)).groupBy(*keys)
    return grouped.agg(prediction_total().alias("total"), *extra_aggs)


def mean_over_files(
    predictions: DataFrame,
    player_keys: Sequence[str],
    ensemble_keys: Sequence[str],
    *extra_aggs: Column
) -> DataFrame:
    """Compute each player's ``forecast`` as ``total`` divided by the ensemble's ``n_files``."""
    totals = sum_predictions(predictions, [*ensemble_keys, *player_keys], *extra_aggs)
    sizes = predictions.groupBy(*ensemble_keys).agg(
        count_distinct("file_path").alias("n_files")
    )
    if ensemble_keys:
        totals_with_size = join_null_safe(totals, sizes, ensemble_keys)
    else:
        totals_with_size = totals.withColumn("n_files", sizes.scalar())
    return totals_with_size.withColumn("forecast", col("total") / col("n_files"))


def mean_over_members(predictions: DataFrame, n_members: int | None) -> DataFrame:
    """Count the ensemble members that scored each player and average their predictions.

    The divisor is ``n_members`` if given, and the player's own member count otherwise.
    """
    divisor = count("*") if n_members is None else n_members
    return predictions.groupBy("player_id", "display_name").agg(
        count("*").cast("int").alias("n_members"),
        (prediction_total() / divisor).alias("prediction"),
    )


def combine_run_predictions(predictions: DataFrame) -> DataFrame:
    """Average a single run's files into one ``prediction`` per player id and name."""
    player_keys = ["player_id", "player_name"]
    combined = mean_over_files(predictions, player_keys, [])
    return combined.select(*player_keys, col("forecast").alias("prediction"))


def compute_run_forecasts(predictions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the ``forecast`` for each run and player id."""
    return mean_over_files(
        predictions, ["player_id"], ["run_season"], *extra_aggs
    ).drop("total", "n_files")


def describe_forecasts(predictions: DataFrame) -> DataFrame:
    """Return ``compute_run_forecasts`` with summary statistics of each player's predictions."""
    keys = ["run_season", "player_id"]
    summary = compute_run_forecasts(
        predictions,
        count("prediction").alias("n_values"),
        avg("prediction").alias("available_mean"),
        F.min("prediction").alias("lowest"),
        F.max("prediction").alias("highest"),
        stddev_samp("prediction").alias("spread"),
    )
    return summary.join(
        compute_medians(predictions, "prediction", keys, "median"), keys, "left"
    ).select(
        *keys,
        "n_values",
        "forecast",
        "available_mean",
        "lowest",
        "median",
        "highest",
        "spread"
    )


def build_file_manifest(predictions: DataFrame) -> DataFrame:
    """List each prediction file with its model tags, row, player and null counts and write time."""
    aggs = {
        "n_rows": count("*"),
        "n_players": count_distinct("player_id"),
        "n_null": count_if(isnull("prediction")),
        "written_at": F.max("written_at"),
    }
    tags = prediction_tags(col("file_path"))
    file_stats = predictions.groupBy("run_season", "file_path").agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    return file_stats.withColumns(tags).select("run_season", "file_path", *tags, *aggs)
