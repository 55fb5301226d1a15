"""Tests for forecasts built from a full download of CSV files."""

import pyarrow.parquet as pq

from rinkcast.operators.arrays import arrays_to_columns
from rinkcast.plans import downloads
from rinkcast.plans.archive import Archive
from rinkcast.settings import DEFAULTS, Settings
from rinkcast.sources.box_scores import (
    ALL_HEADINGS,
    parse_box_lines,
    rejected_box_files,
)
from rinkcast.statements import build_statement
from tests.rows import BOX_HEADER, box_row, file_lines, make_df, stat_row, write_tables
from tests.support import assert_matches_sql, assert_rows, connect, newest, sample_dir


def _feature_names(output_dir):
    models = pq.read_table(output_dir / "models", columns=["lookback", "feature_names"])
    return dict(zip(*models.to_pydict().values()))


def test_all_box_columns_are_resolved_by_header_name(spark):
    reordered_header = BOX_HEADER.replace("Team,", "") + ",Team"
    lines = file_lines(
        "box2023.csv",
        "-",
        reordered_header,
        "Al,C,1,2,3,4,5,6,7,8,9,10,11,12,13,14, KRV",
    )
    lines += file_lines("box2024.csv", "-", BOX_HEADER.replace("GWG", "OTG"), "," * 16)
    lines = make_df(spark, "box_csv_lines", lines)
    parsed_df = parse_box_lines(lines, ALL_HEADINGS).accepted
    assert_rows(
        parsed_df.select("team", "goals", "gwg", "blocked_shots"), [(" KRV", 2, 8, 14)]
    )
    assert_rows(
        rejected_box_files(lines, ALL_HEADINGS), [("box2024.csv", "missing_column:gwg")]
    )


def test_name_keyed_scoring_truncates_metrics_and_ignores_unsupported_weights(
    spark, tmp_path
):
    stats = [stat_row(1, i_f_xgoals=7.9, gamescore=-2.7), stat_row(2, gamescore=1.0)]
    data_dir = write_tables(
        tmp_path, situation_stats=stats, box_scores=[box_row(1), box_row(2)]
    )
    weights = {"i_f_xgoals": 2, "gamescore": 10, "gwg": 1, "games_played": 1}
    weights |= {"icetime": 0, "saves": 9, "season": 9, "digest": 9}
    scored = Archive.read(spark, data_dir, Settings(weights=weights)).scored_by_name
    wide_df = arrays_to_columns(scored.accepted, {"metrics": DEFAULTS.metrics})
    assert_rows(
        wide_df.select("player_id", "points", "i_f_xgoals"),
        [(1, 14.0 - 20 + 2 + 70, 7.9)],
    )
    assert_rows(
        scored.rejected.select("player_id", "reason"), [(2, "missing_value:i_f_xgoals")]
    )


def test_extra_metrics_and_metric_weights_propagate_to_name_keyed_forecast(
    spark, tmp_path
):
    data_dir = sample_dir("sf0.01")
    leaderboard = downloads.custom_metric_forecast_by_name(
        spark, data_dir, str(tmp_path), DEFAULTS, 1
    )
    totals_df = leaderboard.drop("n_predictions", "prediction", "place")
    n_keys = assert_matches_sql(
        totals_df, data_dir, build_statement("metric_league_totals")
    )
    assert n_keys and sorted(row.place for row in leaderboard.collect()) == list(
        range(n_keys)
    )
    assert {"skatingdistance_lag2", "i_f_zoneentries_lag0"} < set(
        _feature_names(tmp_path)[3]
    )
    for kind in ("training", "inference"):
        table = pq.read_table(newest(tmp_path / f"{kind}_sets_by_name/lookback_2"))
        assert "skatingdistance_lag1" in table.column_names
    assert (
        "i_f_zoneentries"
        in pq.read_table(tmp_path / "season_table_by_name").column_names
    )


def test_full_history_forecast_uses_player_id_and_seasons_as_features(spark, tmp_path):
    data_dir = sample_dir("sf0.1")
    leaderboard = downloads.forecast_from_history_files(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    careers = (
        connect(data_dir)
        .sql(build_statement("downloaded_careers"))
        .order("player_id")
        .df()
    )
    assert leaderboard.sort_values("player_id", ignore_index=True)[
        careers.columns
    ].equals(careers)
    feature_names = _feature_names(tmp_path)
    assert feature_names[3][-4:] == [
        "season_lag0",
        "season_lag1",
        "season_lag2",
        "player_id",
    ]
    expected_counts = {(3, len(feature_names[1])), (4, len(feature_names[3]))}
    assert set(zip(leaderboard.n_members, leaderboard.n_features)) == expected_counts
    assert leaderboard.prediction.corr(leaderboard.last_points) > 0.6
