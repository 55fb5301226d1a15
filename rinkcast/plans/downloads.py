"""End-to-end forecast jobs that read the providers' CSV directories."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by

from rinkcast.learning.grid import MemberCounts
from rinkcast.operators import histories
from rinkcast.operators.arrays import arrays_to_columns
from rinkcast.plans.datasets import PlayerPanel
from rinkcast.plans.features import store_name_histories
from rinkcast.plans.forecasts import EnsembleRun, forecast, forecast_by_name
from rinkcast.plans.seasons import (
    HISTORY_TABLES,
    read_downloads,
    restore_downloads,
    store_season_table_by_name,
)
from rinkcast.session import resolve_output_dir, run_concurrently
from rinkcast.settings import (
    DEFAULTS,
    LATER_METRICS,
    METRIC_LEAGUE_WEIGHTS,
    MODEL_TYPES,
    MODELS_PER_TYPE,
    Settings,
)


def forecast_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train on both providers' newly downloaded CSV files and return a ranked forecast."""
    resolved_output_dir = resolve_output_dir(spark, output_dir)
    archive = read_downloads(
        spark, *restore_downloads(spark, data_dir), resolved_output_dir, settings
    )
    return forecast(archive, resolved_output_dir)


def forecast_from_folders(
    spark: SparkSession,
    situation_dir: str,
    box_dir: str,
    output_dir: str,
    settings: Settings = DEFAULTS,
    member_counts: MemberCounts | None = None,
) -> DataFrame:
    """Publish a forecast from the two CSV directories and return it with supporting statistics.

    Each row includes the player's season count, their latest points, and the largest feature
    count among the models that could score them.
    """
    archive = read_downloads(spark, situation_dir, box_dir, output_dir, settings)
    run = EnsembleRun.train(PlayerPanel.build(archive), output_dir, member_counts)
    career_stats = archive.seasons.groupBy("player_id").agg(
        count("*").alias("n_seasons"), max_by("points", "season").alias("last_points")
    )
    detail_columns = "n_seasons", "last_points", "n_members", "n_features"
    rankings = (
        run.publish()
        .join(career_stats, "player_id")
        .join(run.widest_inputs(), "player_id")
    )
    return rankings.select(
        "player_id", "display_name", *detail_columns, "prediction", "place"
    )


def forecast_from_history_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    id_as_feature: bool = True,
    season_as_feature: bool = True,
) -> DataFrame:
    """Forecast from the full historical download, with player id and season as features."""
    settings = replace(
        settings, id_as_feature=id_as_feature, season_as_feature=season_as_feature
    )
    input_dirs = restore_downloads(spark, data_dir, HISTORY_TABLES)
    return forecast_from_folders(
        spark, *input_dirs, resolve_output_dir(spark, output_dir), settings
    )


def forecast_by_name_from_folders(
    spark: SparkSession,
    situation_dir: str,
    box_dir: str,
    output_dir: str,
    settings: Settings = DEFAULTS,
    models_per_type: int = MODELS_PER_TYPE,
) -> DataFrame:
    """Publish the name-keyed forecast and its intermediate tables from the two CSV directories.

    Each key is returned with its match count, total points and the sum of each of the
    ``extra_metrics`` across all seasons.
    """
    archive = read_downloads(
        spark, situation_dir, box_dir, output_dir, settings, by_name=True
    )
    seasons = arrays_to_columns(archive.name_table, {"metrics": settings.metrics})
    build_latest = partial(
        histories.latest_name_histories, last_season=settings.last_season
    )
    history_builders = {
        "training": histories.labelled_name_histories,
        "inference": build_latest,
    }
    member_counts = dict.fromkeys(MODEL_TYPES, models_per_type)
    rankings, *_ = run_concurrently(
        spark,
        [
            partial(forecast_by_name, archive, output_dir, member_counts),
            partial(store_season_table_by_name, archive, output_dir),
            *(
                partial(
                    store_name_histories,
                    archive,
                    f"{output_dir}/{kind}_sets_by_name",
                    builder,
                )
                for kind, builder in history_builders.items()
            ),
        ],
    )
    totals = seasons.groupBy("name_key").agg(
        count("*").alias("n_pairs"),
        F.sum("points").alias("total_points"),
        *(F.sum(metric).alias(metric) for metric in settings.extra_metrics),
    )
    return totals.join(rankings.drop("spread"), "name_key")


def custom_metric_forecast_by_name(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    models_per_type: int = MODELS_PER_TYPE,
) -> DataFrame:
    """Forecast by name from the full download, for a league with additional scoring metrics.

    Metrics that the provider introduced later are also included as features.
    """
    weights = {**METRIC_LEAGUE_WEIGHTS, **settings.weights}
    settings = replace(settings.with_metrics(LATER_METRICS), weights=weights)
    dirs = *restore_downloads(spark, data_dir, HISTORY_TABLES), resolve_output_dir(
        spark, output_dir
    )
    return forecast_by_name_from_folders(spark, *dirs, settings, models_per_type)
