"""A streaming leaderboard that updates as model prediction files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull

from rinkcast.operators.ensembles import prediction_total
from rinkcast.operators.joins import join_null_safe
from rinkcast.operators.rows import union_by_name
from rinkcast.session import resolve_output_dir
from rinkcast.sources.store import replace_table
from rinkcast.sources.tables import read_table
from rinkcast.streaming.inbox import (
    NUM_DELIVERIES,
    replay,
    to_epoch_seconds,
    upsert_changes,
    read_inbox_stream,
)

_PLAYER_KEY = ("run_season", "player_id", "player_name")


def _build_leaderboard(totals: DataFrame) -> DataFrame:
    is_file = isnotnull("file_path")
    file_counts = (
        totals.filter(is_file).groupBy("run_season").agg(count("*").alias("n_files"))
    )
    return join_null_safe(totals.filter(~is_file), file_counts, ["run_season"]).select(
        *_PLAYER_KEY, "n_files", (col("total") / col("n_files")).alias("prediction")
    )


def follow_leaderboard(spark: SparkSession, inbox: str, output_dir: str) -> DataFrame:
    """Republish each run's forecast after every micro-batch of prediction files.

    A new file changes the denominator for every player, so the stream maintains per-player and
    per-file totals and computes the average at publish time.
    """
    predictions = read_inbox_stream(spark, inbox, "member_predictions")
    players = predictions.dropna(subset="player_name").select(
        *_PLAYER_KEY, "prediction"
    )
    files = predictions.select("run_season", "file_path")
    keys = [*_PLAYER_KEY, "file_path"]
    path = f"{output_dir}/live_leaderboard"
    totals = upsert_changes(
        union_by_name([players, files])
        .groupBy(*keys)
        .agg(prediction_total().alias("total")),
        f"{output_dir}/tallies",
        keys,
        after_batch=lambda table: replace_table(_build_leaderboard(table.read()), path),
    )
    return _build_leaderboard(totals)


def stream_leaderboard(
    spark: SparkSession, data_dir: str, num_deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Replay the stored prediction files into the leaderboard, ordered by write time."""
    output_dir = resolve_output_dir(spark)
    predictions = read_table(spark, data_dir, "member_predictions")
    for inbox in replay(predictions, to_epoch_seconds("written_at"), num_deliveries):
        leaderboard = follow_leaderboard(spark, inbox, output_dir)
    return leaderboard
