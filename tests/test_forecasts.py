import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from rinkcast.learning import exported
from rinkcast.learning.grid import ModelGrid, list_members
from rinkcast.operators.ensembles import mean_over_members
from rinkcast.plans import downloads, ensembles, saved_models
from rinkcast.plans.archive import Archive
from rinkcast.plans.datasets import build_summary_dataset
from rinkcast.settings import RANDOM_FORESTS
from rinkcast.statements import build_statement
from tests.rows import box_row, make_df, stat_row, write_tables
from tests.support import assert_rows, connect, sample_dir


def _run_statement(data_dir, name):
    return connect(data_dir).sql(build_statement(name)).df()


def _assert_ranked(leaderboard, tiebreak_col):
    sorted_leaderboard = leaderboard.sort_values(
        ["prediction", tiebreak_col], ascending=[False, True]
    )
    assert sorted_leaderboard.place.tolist() == list(range(len(leaderboard)))
    assert np.isfinite(leaderboard.prediction).all()


def test_missing_predictions_count_as_zero_only_when_ensemble_size_is_given(spark):
    rows = [(1, "a", 30.0), (1, "a", 60.0), (2, "b", 90.0)]
    predictions = spark.createDataFrame(
        rows, ["player_id", "display_name", "prediction"]
    )
    assert_rows(
        mean_over_members(predictions, 3), [(1, "a", 2, 30.0), (2, "b", 1, 30.0)]
    )
    assert_rows(
        mean_over_members(predictions, None), [(1, "a", 2, 45.0), (2, "b", 1, 90.0)]
    )


def test_partial_writes_are_ignored(spark, tmp_path):
    dataset = build_summary_dataset(Archive.read(spark, sample_dir("sf0.001")))
    grid = ModelGrid(spark, str(tmp_path), {1: dataset})
    members = list_members({(1, RANDOM_FORESTS): 2})
    first_run_rows = grid.run(members[:1], "run").collect()

    # Simulate interrupted writes with deliberately corrupt files.
    partition_path = f"version=1/lookback=1/family={RANDOM_FORESTS}/replica=1"
    for folder in (
        f"models/{partition_path}",
        f"runs/run/predictions/{partition_path}",
    ):
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / "part-00000-cut.parquet").write_bytes(b"PAR1")

    assert grid.stored(members) == grid.finished(members, "run") == members[:1]
    assert_rows(grid.run(members[:1], "run"), first_run_rows)
    assert grid.run(members, "run").count() == 2 * len(first_run_rows)
    assert_rows(grid.models(members).select("replica", "attempt"), [(0, 1), (1, 2)])


def test_forecast_from_files_covers_the_downloaded_players(spark):
    data_dir = sample_dir("sf0.1")
    leaderboard = downloads.forecast_from_files(spark, data_dir).toPandas()
    _assert_ranked(leaderboard, "player_id")
    last_season = _run_statement(data_dir, "season_table_from_files").query(
        "season == 2024"
    )
    assert sorted(leaderboard.player_id) == sorted(last_season.player_id)
    joined = leaderboard.merge(last_season, on="player_id")
    assert joined.prediction.corr(joined.points) > 0.6


def test_rescoring_replaces_saved_model_predictions(spark, tmp_path):
    def run_forecast(name, intercepts):
        models = [
            {"model_path": f"models/{path}", "intercept": value}
            for path, value in intercepts
        ]
        data_dir = write_tables(
            tmp_path / name,
            situation_stats=[stat_row()],
            box_scores=[box_row()],
            saved_models=models,
        )
        leaderboard = saved_models.forecast_without_retraining(
            spark, data_dir, f"{tmp_path}/out"
        )
        return leaderboard.select("n_members", "prediction")

    assert_rows(
        run_forecast(
            "a", [("1_year/neural_nets/a", 10.0), ("1_year/neural_nets/b", 30.0)]
        ),
        [(2, 20.0)],
    )
    assert_rows(
        run_forecast(
            "b", [("1_year/neural_nets/a", 8.0), ("2_year/neural_nets/a", 9.0)]
        ),
        [(1, 4.0)],
    )


def test_leaderboard_reads_only_latest_committed_predictions_after_rescoring(
    spark, tmp_path
):
    output_dir = tmp_path / "my + output"

    def rescore(name, seasons, intercept):
        paths = [f"models/{lookback}_year/neural_nets/a" for lookback in (1, 2)]
        data_dir = write_tables(
            tmp_path / name,
            situation_stats=[stat_row(1, season) for season in seasons],
            box_scores=[box_row(1, season) for season in seasons],
            saved_models=[
                {"model_path": path, "intercept": intercept} for path in paths
            ],
        )
        saved_models.score_saved_models(spark, data_dir, str(output_dir))

    def get_ensemble_prediction():
        predictions_dir = f"{output_dir}/saved_model_predictions"
        return (
            ensembles.leaderboard_from_folder(spark, predictions_dir, str(output_dir))
            .first()
            .prediction
        )

    rescore("first", [2023, 2024], 10.0)
    # The two-season model now produces no predictions, but still counts in the denominator.
    rescore("second", [2024], 30.0)
    assert get_ensemble_prediction() == 15.0
    for marker in output_dir.glob("saved_model_predictions/version=[23]/_SUCCESS"):
        marker.unlink()
    assert get_ensemble_prediction() == 10.0


def test_saved_models_are_broadcast_in_groups_of_bounded_size(spark):
    dataset = build_summary_dataset(Archive.read(spark, sample_dir("sf0.001")))
    paths = [f"models/1_year/neural_nets/{number}" for number in range(7)]
    saved_models_df = make_df(
        spark, "saved_models", [{"model_path": path} for path in paths]
    )
    models = exported.import_models(saved_models_df, {1: dataset})
    groups = exported.split_into_broadcast_groups(
        models, max_bytes=3 * len(models.first().payload)
    )
    paths_by_group = [[row.model_path for row in group.collect()] for group in groups]
    assert (
        sorted(sum(paths_by_group, [])) == paths and max(map(len, paths_by_group)) <= 3
    )
