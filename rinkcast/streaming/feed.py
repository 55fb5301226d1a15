"""Streaming tables built from the statistics provider's feed of corrections and running totals."""

from collections.abc import Collection, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit

from rinkcast.functions.metrics import is_season_total
from rinkcast.functions.scoring import scale_to_full_schedule, weighted_sum
from rinkcast.functions.text import remap
from rinkcast.operators.ensembles import compute_run_forecasts
from rinkcast.operators.pivot import select_metrics
from rinkcast.operators.rows import latest_per_key
from rinkcast.operators.seasons import to_directory_entries
from rinkcast.operators.updates import UPDATE_KEY, UPDATE_ORDER
from rinkcast.plans.archive import Archive
from rinkcast.schemas import METRIC_CATEGORIES, METRICS
from rinkcast.session import resolve_output_dir, materialize
from rinkcast.settings import DEFAULTS, Settings
from rinkcast.sources.tables import read_run, read_table
from rinkcast.streaming.inbox import (
    NUM_DELIVERIES,
    replay,
    to_epoch_seconds,
    upsert_changes,
    read_inbox_stream,
)

LATE_AFTER_SECONDS = 24 * 60 * 60

# Maps each feed metric that earns points to its scoring category.
_REPORTED_CATEGORIES = {
    **{metric: category for category, metric in METRIC_CATEGORIES.items()},
    "i_f_primaryassists": "assists",
    "i_f_secondaryassists": "assists",
}


def _read_feed_stream(spark: SparkSession, inbox: str) -> DataFrame:
    return read_inbox_stream(spark, inbox, "situation_updates")


def _replay_feed(
    spark: SparkSession,
    data_dir: str,
    num_deliveries: int,
    metrics: Collection[str] = (),
) -> Iterator[str]:
    updates = select_metrics(read_table(spark, data_dir, "situation_updates"), metrics)
    return replay(updates, to_epoch_seconds("received_at"), num_deliveries)


def stream_statistics(spark: SparkSession, inbox: str, output_dir: str) -> DataFrame:
    """Maintain the full latest update and the update count per player, season and situation."""
    updates = _read_feed_stream(spark, inbox).dropDuplicates(["update_id"])
    latest_df = latest_per_key(updates, UPDATE_KEY, UPDATE_ORDER, n_updates=count("*"))
    return upsert_changes(latest_df, f"{output_dir}/current_statistics", UPDATE_KEY)


def stream_directory(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    directory: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update player attributes in ``directory`` from totals after the last completed season."""
    current_totals = (
        _read_feed_stream(spark, inbox)
        .filter(is_season_total())
        .filter(f"season > {settings.last_season}")
    )
    order_cols = ["season", *UPDATE_ORDER]
    team = remap(col("team"), settings.team_aliases).alias("team")
    attributes = current_totals.select(
        "player_id", "player_name", team, "pos", *order_cols
    )
    return upsert_changes(
        to_directory_entries(
            latest_per_key(attributes, ["player_id"], order_cols), "update_id"
        ),
        f"{output_dir}/live_directory",
        ["player_id"],
        initial=directory.withColumn("update_id", lit(None).cast("long")),
    )


def stream_pace(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    forecasts: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain each player's points to date and full-season pace, joined with their ``forecast``.

    Points include only the scoring categories that the feed reports.
    """
    totals = _read_feed_stream(spark, inbox).filter(is_season_total())
    current_totals = totals.filter(col("season") == settings.current_year)
    metric_weights = [
        (metric, settings.weights[category])
        for metric, category in _REPORTED_CATEGORIES.items()
        if category in settings.weights
    ]
    points = F.round(weighted_sum(current_totals, metric_weights), 2).alias(
        "points_so_far"
    )
    points_df = current_totals.select(
        "player_id", "games_played", points, *UPDATE_ORDER
    )
    latest_df = latest_per_key(points_df, ["player_id"], UPDATE_ORDER).drop(
        *UPDATE_ORDER
    )
    forecast_lookup = forecasts.select("player_id", "forecast")
    return upsert_changes(
        latest_df.withColumn(
            "pace", scale_to_full_schedule(col("points_so_far"), col("games_played"))
        ),
        f"{output_dir}/pace",
        ["player_id"],
        complete=lambda batch_df: batch_df.join(forecast_lookup, "player_id", "left"),
    )


def stream_activity(
    spark: SparkSession, inbox: str, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain counts of updates, corrections and late arrivals by issue date and team."""
    delay = (col("received_at") - col("issued_at")).cast("decimal(20, 6)")
    activity = (
        _read_feed_stream(spark, inbox)
        .select("update_id", "issued_at", "received_at", "season", "team")
        .dropDuplicates(["update_id"])
        .groupBy(col("issued_at").cast("date").alias("issue_day"), "team")
        .agg(
            count("*").alias("n_updates"),
            count_if(col("season") <= settings.last_season).alias("n_corrections"),
            count_if(delay > LATE_AFTER_SECONDS).alias("n_late"),
            F.max(floor(delay).cast("long")).alias("max_delay_seconds"),
        )
    )
    return upsert_changes(
        activity, f"{output_dir}/feed_activity", ["issue_day", "team"]
    )


def stream_stat_upserts(
    spark: SparkSession, data_dir: str, num_deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Replay the stored feed into the current statistics table and return its main metrics."""
    output_dir = resolve_output_dir(spark)
    for inbox in _replay_feed(spark, data_dir, num_deliveries, METRICS):
        result_df = stream_statistics(spark, inbox, output_dir)
    metrics = [
        "games_played",
        "icetime",
        "i_f_goals",
        "i_f_hits",
        "shotsblockedbyplayer",
    ]
    return result_df.select(
        *UPDATE_KEY, "update_id", "issued_at", "team", *metrics, "n_updates"
    )


def stream_player_directory(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    num_deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Replay the stored feed into the player directory, adding new players and applying trades."""
    output_dir = resolve_output_dir(spark)
    directory = Archive.read(spark, data_dir, settings).directory
    for inbox in _replay_feed(spark, data_dir, num_deliveries):
        result_df = stream_directory(spark, inbox, output_dir, directory, settings)
    return result_df


def stream_forecast_tracking(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    num_deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Replay the stored feed into a table comparing scoring pace with the preseason forecast."""
    output_dir = resolve_output_dir(spark)
    forecasts = materialize(
        compute_run_forecasts(read_run(spark, data_dir, settings.current_year))
    )
    for inbox in _replay_feed(spark, data_dir, num_deliveries, _REPORTED_CATEGORIES):
        result_df = stream_pace(spark, inbox, output_dir, forecasts, settings)
    return result_df


def stream_update_activity(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    num_deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Replay the stored feed into daily activity counts. Late updates count on their issue date."""
    output_dir = resolve_output_dir(spark)
    for inbox in _replay_feed(spark, data_dir, num_deliveries):
        result_df = stream_activity(spark, inbox, output_dir, settings)
    return result_df
