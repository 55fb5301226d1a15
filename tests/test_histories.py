from itertools import product

import pytest
from pyspark.sql.functions import spark_partition_id

from rinkcast.operators import histories, projections
from tests.support import assert_rows

# One player per case: full history, missing season, rookie, retired, three seasons, null score.
POINTS = {
    1: {2021: 10.0, 2022: 20.0, 2023: 30.0, 2024: 40.0},
    2: {2021: 50.0, 2023: 70.0, 2024: 80.0},
    3: {2024: 90.0},
    4: {2021: 15.0, 2022: 25.0},
    5: {2022: 30.0, 2023: 60.0, 2024: 90.0},
    6: {2015: 5.0, 2016: None},
}
_SCHEMA = "player_id bigint, season int, games_played int, points double"


def _make_season_table(spark, rows):
    identity_exprs = (
        "'Al' AS player_name",
        "'KRV' AS team",
        "'C' AS pos",
        "string(player_id) AS name_key",
    )
    return histories.with_row_id(
        spark.createDataFrame(rows, _SCHEMA).selectExpr("*", *identity_exprs)
    )


@pytest.fixture
def seasons(spark):
    rows = [
        (player, year, 82, points)
        for player, by_year in POINTS.items()
        for year, points in by_year.items()
    ]
    return _make_season_table(spark, rows)


def test_missing_season_resets_history_and_drops_unlabelled_rows(seasons):
    examples_df = histories.build_labelled_histories(seasons, ["points"])
    assert_rows(
        examples_df.select("player_id", "season", "span", "points_lag1", "label"),
        [
            (1, 2021, 1, None, 20.0),
            (1, 2022, 2, 10.0, 30.0),
            (1, 2023, 3, 20.0, 40.0),
            (2, 2023, 1, None, 80.0),
            (4, 2021, 1, None, 25.0),
            (5, 2022, 1, None, 60.0),
            (5, 2023, 2, 30.0, 90.0),
            (6, 2015, 1, None, 0.0),
        ],
    )


@pytest.mark.parametrize("lookback", [1, 2, 3])
def test_join_and_window_histories_match_on_unique_keys(seasons, lookback):
    columns = [
        "season",
        "label",
        *(histories.lag_column_name("points", lag) for lag in range(lookback)),
    ]
    window_df = histories.build_labelled_histories(seasons, ["points"]).filter(
        f"span >= {lookback}"
    )
    join_df = histories.labelled_name_histories(seasons, ["points"], lookback)
    assert_rows(join_df.select(*columns), window_df.select(*columns).collect())


@pytest.mark.parametrize(("lookback", "keys"), [(1, "1235"), (2, "15"), (3, "1")])
def test_multi_season_name_histories_require_an_extra_season(seasons, lookback, keys):
    duplicated_df = seasons.union(seasons.filter(f"season = {2024 - lookback}"))
    latest_df = histories.latest_name_histories(
        duplicated_df, ["points"], lookback, 2024
    )
    assert_rows(latest_df.select("name_key"), [(key,) for key in keys])


def test_hot_key_produces_all_combinations_across_partitions(spark, many_partitions):
    rows = [
        (1, year, 82, float(points))
        for year in (2022, 2023, 2024)
        for points in range(30)
    ]
    histories_df = histories.labelled_name_histories(
        _make_season_table(spark, rows), ["points"], 2
    )
    actual = histories_df.select(
        "label", "points_lag0", "points_lag1", spark_partition_id()
    ).collect()
    assert sorted(row[:3] for row in actual) == list(product(range(30), repeat=3))
    assert len({row[3] for row in actual}) > 2


def test_trailing_mean_penalizes_short_histories(seasons):
    forecast_df = projections.trailing_mean_forecast(seasons, 2024)
    assert_rows(
        forecast_df.select("player_id", "n_members", "prediction", "available_mean"),
        [
            (5, 3, 75.0, 75.0),
            (2, 2, 155 / 3, 77.5),
            (1, 3, 35.0, 35.0),
            (3, 1, 30.0, 90.0),
        ],
    )


def test_missed_games_do_not_lower_healthy_season_forecast(spark):
    star, injured_star, regular, one_game_player, null_stats, retired, absent_star = (
        range(7)
    )
    rows = [(star, year, 82, 492.0) for year in (2022, 2023, 2024)]
    rows += [(injured_star, 2022, 82, 492.0), (injured_star, 2024, 30, 180.0)]
    rows += [
        (player, year, 82, 287.0)
        for player in (regular, 7, 8, 9)
        for year in (2023, 2024)
    ]
    rows += [
        (one_game_player, 2024, 1, 12.0),
        (null_stats, 2024, None, None),
        (retired, 2022, 82, 300.0),
    ]
    rows += [
        (absent_star, 2023, 82, 492.0),
        (20, 2024, 20, 120.0),
        (82, 2024, 82, 492.0),
    ]
    forecast_df = projections.healthy_season_forecast(
        _make_season_table(spark, rows), 2024
    )
    by_player = {row.player_id: row for row in forecast_df.collect()}

    assert retired not in by_player
    assert [player for player, row in by_player.items() if row.missed_last_season] == [
        absent_star
    ]
    for player in (absent_star, 20, 82):
        assert by_player[player].prediction == pytest.approx(492)
    assert by_player[injured_star].games_missed == 52
    assert by_player[injured_star].unadjusted < by_player[regular].unadjusted
    assert by_player[injured_star].prediction == pytest.approx(
        by_player[star].prediction, rel=0.05
    )
    assert (
        by_player[regular].prediction
        < by_player[one_game_player].prediction
        < by_player[injured_star].prediction
    )
    assert 0 < by_player[null_stats].prediction < by_player[star].prediction
