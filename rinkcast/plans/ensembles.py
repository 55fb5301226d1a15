"""Jobs that ensemble stored prediction files and evaluate them against actual results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, spark_partition_id

from rinkcast.functions.scoring import rounded_desc
from rinkcast.operators import ensembles, evaluation
from rinkcast.operators.blending import fit_blend
from rinkcast.operators.joins import join_salted
from rinkcast.operators.ranking import (
    with_row_number,
    with_row_number_allowing_duplicates,
)
from rinkcast.operators.seasons import build_directory, with_display_name
from rinkcast.plans.archive import Archive
from rinkcast.session import resolve_output_dir, materialize
from rinkcast.settings import DEFAULTS, MODEL_TYPES, MODELS_PER_TYPE, Settings
from rinkcast.sources import forecast_files
from rinkcast.sources.tables import read_run, read_table


def _read_member_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member_predictions")


def _load_forecast_seasons(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load the season table, skipping seasons before the earliest stored forecast."""
    (min_run_season,) = (
        _read_member_predictions(spark, data_dir).select(F.min("run_season")).first()
    )
    return Archive.read(spark, data_dir, settings.since(min_run_season or 0)).seasons


def leaderboard_from_folder(
    spark: SparkSession, predictions_dir: str, output_dir: str
) -> DataFrame:
    """Combine all Parquet prediction tables under a directory and publish the result as CSV."""
    forecast = ensembles.combine_run_predictions(
        forecast_files.read_prediction_tree(spark, predictions_dir)
    )
    order_by = [rounded_desc("prediction"), "player_id", "player_name"]
    return forecast_files.publish_leaderboard(forecast, order_by, output_dir)


def final_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Restore the current run's prediction files, combine them and publish the ranked forecast."""
    predictions_dir = f"{resolve_output_dir(spark)}/predictions"
    forecast_files.write_prediction_tree(
        read_run(spark, data_dir, settings.current_year), predictions_dir
    )
    return leaderboard_from_folder(
        spark, predictions_dir, resolve_output_dir(spark, output_dir)
    )


def prediction_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List prediction files with their model types to help find unexpected, stale or corrupt files."""
    return ensembles.build_file_manifest(_read_member_predictions(spark, data_dir))


def member_rankings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank known players within each prediction file and add their current display names."""
    file_keys = ["run_season", "file_path"]
    predictions = _read_member_predictions(spark, data_dir).select(
        *file_keys, "player_id", "prediction"
    )
    display_names = Archive.read(spark, data_dir, settings).directory.drop(
        "last_season"
    )
    salt_columns = [*predictions.columns, spark_partition_id()]
    joined = join_salted(
        predictions, display_names, keys=["player_id"], spread=salt_columns
    )
    ranked = with_row_number_allowing_duplicates(
        joined, [desc_nulls_last("prediction"), "player_id"], file_keys
    )
    return ranked.select(*file_keys, "place", "player_id", "display_name", "prediction")


def ensemble_fixed_count(
    spark: SparkSession, data_dir: str, models_per_type: int = MODELS_PER_TYPE
) -> DataFrame:
    """Sum each run's predictions by player name and divide by the configured number of models."""
    predictions = ensembles.filter_tagged_predictions(
        _read_member_predictions(spark, data_dir)
    )
    totals = ensembles.sum_predictions(predictions, ["run_season", "player_name"])
    n_models = len(MODEL_TYPES) * models_per_type
    forecast = totals.withColumn("prediction", col("total") / n_models)
    return with_row_number(
        forecast, [rounded_desc("total"), "player_name"], ["run_season"]
    )


def ensemble_by_model_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a separate leaderboard for each run, lookback and model family."""
    group_keys = ["run_season", "lookback", "family"]
    predictions = ensembles.filter_tagged_predictions(
        _read_member_predictions(spark, data_dir)
    )
    forecast = ensembles.mean_over_files(predictions, ["player_id"], group_keys).select(
        *group_keys, "player_id", "total", col("forecast").alias("prediction")
    )
    return with_row_number(forecast, [rounded_desc("total"), "player_id"], group_keys)


def ensemble_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's forecast per run with the range and spread of the member predictions."""
    return ensembles.describe_forecasts(_read_member_predictions(spark, data_dir))


def member_errors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each stored model's error against the actual results of its forecast season."""
    seasons = _load_forecast_seasons(spark, data_dir, settings)
    return evaluation.errors_by_file(_read_member_predictions(spark, data_dir), seasons)


def rank_accuracy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, top: int = 80
) -> DataFrame:
    """Measure agreement between predicted and actual player rankings for each past run."""
    forecasts = ensembles.compute_run_forecasts(
        _read_member_predictions(spark, data_dir)
    )
    with_actuals = evaluation.with_outcome(
        forecasts, _load_forecast_seasons(spark, data_dir, settings)
    )
    return evaluation.rank_agreement(with_actuals, top)


def forecast_surprises(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, count: int = 20
) -> DataFrame:
    """Return the players with the largest positive and negative residuals in each past run."""
    seasons = materialize(_load_forecast_seasons(spark, data_dir, settings))
    with_actuals = evaluation.with_outcome(
        ensembles.compute_run_forecasts(_read_member_predictions(spark, data_dir)),
        seasons,
    )
    outliers = evaluation.surprises(with_actuals, count).select(
        "run_season",
        "direction",
        "place",
        "player_id",
        "forecast",
        "points",
        "surprise",
    )
    return with_display_name(outliers, build_directory(seasons))


def ensemble_size_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each past run's error as a function of the number of replicas per model type."""
    predictions = ensembles.filter_tagged_predictions(
        _read_member_predictions(spark, data_dir)
    )
    seasons = _load_forecast_seasons(spark, data_dir, settings)
    return evaluation.error_by_ensemble_size(predictions, seasons)


def blend_weights(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit blend weights for the six model types on past runs, as an alternative to averaging."""
    predictions = ensembles.filter_tagged_predictions(
        _read_member_predictions(spark, data_dir)
    )
    return fit_blend(predictions, _load_forecast_seasons(spark, data_dir, settings))
