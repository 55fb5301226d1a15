"""Batch inference jobs that use previously exported models without retraining."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from rinkcast.functions.paths import safe_folder_name
from rinkcast.functions.scoring import rounded_desc
from rinkcast.learning import exported
from rinkcast.operators.ensembles import mean_over_members
from rinkcast.operators.ranking import with_row_number
from rinkcast.plans.archive import Archive
from rinkcast.plans.datasets import PlayerPanel
from rinkcast.session import resolve_output_dir, run_concurrently
from rinkcast.settings import DEFAULTS, Settings
from rinkcast.sources.forecast_files import publish_leaderboard
from rinkcast.sources.store import read_folders, replace_partitions
from rinkcast.sources.tables import read_table

_PREDICTION_SCHEMA = (
    "model_path string, lookback int, family string, player_id bigint, display_name string, "
    "prediction double"
)


def score_saved_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score the latest histories with every saved model that has a lookback and family in its path.

    Overwrites one Parquet partition per model with its predictions and player display names.
    Returns only the partitions written by this run.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/saved_model_predictions"
    archive = Archive.read(spark, data_dir, settings)
    datasets = PlayerPanel.build(archive, latest_only=True).datasets()
    models = exported.import_models(
        read_table(spark, data_dir, "saved_models"), datasets
    )

    def score_and_write(model_group: DataFrame) -> str:
        predictions = exported.score_group(model_group, datasets)
        partition_columns = ["lookback", "family", "model"]
        model_name = safe_folder_name(col("model_path"))
        partitions = (
            model_group.withColumn("model", model_name)
            .select(partition_columns)
            .collect()
        )
        return replace_partitions(
            predictions.withColumn("model", model_name),
            path,
            partition_columns,
            partitions,
        )

    model_groups = exported.split_into_broadcast_groups(models)
    written_paths = run_concurrently(
        spark, [partial(score_and_write, group) for group in model_groups]
    )
    return read_folders(
        spark, path, written_paths, StructType.fromDDL(_PREDICTION_SCHEMA)
    )


def summed_model_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank players within each lookback by the sum (not the mean) of saved model predictions."""
    totals = (
        score_saved_models(spark, data_dir, output_dir, settings)
        .groupBy("lookback", "player_id", "display_name")
        .agg(
            count("*").cast("int").alias("n_models"),
            F.sum("prediction").alias("prediction"),
        )
    )
    return with_row_number(
        totals, [rounded_desc("prediction"), "player_id"], ["lookback"]
    )


def forecast_without_retraining(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score provider data with saved models, average the predictions and publish the leaderboard."""
    folder = resolve_output_dir(spark, output_dir)
    n_models = exported.filter_valid_models(
        read_table(spark, data_dir, "saved_models")
    ).count()
    forecast = mean_over_members(
        score_saved_models(spark, data_dir, folder, settings), n_models
    )
    return publish_leaderboard(
        forecast, [rounded_desc("prediction"), "player_id"], folder
    )
