"""Tests that compare approximate aggregates and learned blend weights with exact results."""

from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from rinkcast.operators.blending import solve_blend_weights
from rinkcast.operators.quality import (
    estimate_distinct_players,
    estimate_metric_quantiles,
)
from rinkcast.plans import ensembles, quality, scoring
from rinkcast.schemas import METRICS
from rinkcast.settings import TEAM_ALIASES
from rinkcast.statements import build_statement
from tests.support import assert_rows, connect, sample_dir


@pytest.fixture(params=["rough", "sample"])
def data_dir(request, rough_dir):
    return rough_dir if request.param == "rough" else sample_dir("sf0.01")


def _assert_quantiles(values, estimates: dict[float, float], tolerance: float) -> None:
    ordered_estimates = [estimates[quantile] for quantile in sorted(estimates)]
    assert ordered_estimates == sorted(ordered_estimates)
    for quantile, estimate in estimates.items():
        assert (values == estimate).any()
        assert (values < estimate).mean() <= quantile + tolerance
        assert (values <= estimate).mean() >= quantile - tolerance


def test_points_quantiles_are_within_a_percentage_point(spark, data_dir):
    groups = defaultdict(list)
    estimates = defaultdict(dict)
    sql = f"SELECT season, pos, points FROM ({build_statement('season_table')}) WHERE points IS NOT NULL"
    for season, pos, points in connect(data_dir).sql(sql).fetchall():
        groups[season, pos].append(points)
    for row in scoring.approx_points_quantiles(spark, data_dir).collect():
        assert row.n_players == len(groups[row.season, row.pos])
        estimates[row.season, row.pos][row.pct / 100] = row.points
    for key, values in groups.items():
        assert len(estimates[key]) == 6
        _assert_quantiles(np.array(values), estimates[key], 0.01)


def test_bin_edges_produce_equal_frequency_bins(spark, data_dir):
    sql = (
        "FROM situation_stats WHERE situation = 'all' AND season BETWEEN 2010 AND 2024"
    )
    totals = connect(data_dir).sql(sql).df()
    edges = quality.approx_metric_bin_edges(spark, data_dir).toPandas()
    assert len(edges) == 31 * len(METRICS)
    for metric, metric_edges in edges.groupby("metric"):
        values = totals[metric].dropna().to_numpy()
        assert set(metric_edges.n_values) == {len(values)}
        _assert_quantiles(
            values, dict(zip(metric_edges.cut_no / 32, metric_edges.cut_value)), 0.005
        )


def test_bin_edges_are_accurate_on_large_input_and_skip_null_metrics(spark):
    null_columns = [f"double(NULL) AS {name}" for name in METRICS[1:]]
    stats_df = spark.range(200_000).selectExpr(
        f"double(id) AS {METRICS[0]}", *null_columns
    )
    edges = estimate_metric_quantiles(stats_df, 32).toPandas()
    assert len(edges) == 31 and set(edges.n_values) == {200_000}
    _assert_quantiles(
        np.arange(200_000), dict(zip(edges.cut_no / 32, edges.cut_value)), 0.005
    )


def test_distinct_counts_are_exact_for_small_tables(spark, data_dir):
    groups = defaultdict(list)
    sql = "SELECT team, player_id, player_name FROM situation_stats"
    for team, *player in connect(data_dir).sql(sql).fetchall():
        groups["team", TEAM_ALIASES.get(team, team)].append(player)
        groups["total", None].append(player)
    expected = [
        (*key, len(rows), *(len(set(column) - {None}) for column in zip(*rows)))
        for key, rows in groups.items()
    ]
    assert_rows(quality.approx_distinct_players(spark, data_dir), expected)


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    players_df = spark.range(300_000).selectExpr(
        "id AS player_id", "string(id) AS player_name", "'A' AS team"
    )
    counts, counts_with_duplicates = (
        estimate_distinct_players(df, {}).drop("n_rows").collect()
        for df in (players_df, players_df.union(players_df).repartition(3))
    )
    assert_rows(counts, counts_with_duplicates)
    assert [count for row in counts for count in row[2:]] == pytest.approx(
        [300_000] * 4, rel=0.05
    )


_GRID = (
    np.array([steps for steps in product(range(11), repeat=4) if sum(steps) == 10]) / 10
)


@settings(deadline=None, database=None, derandomize=True)
@given(
    arrays(
        np.int64,
        st.tuples(st.integers(1, 6), st.just(4)),
        elements=st.integers(-99, 99),
    )
)
def test_blend_weights_are_no_worse_than_grid_search(errors):
    weights = solve_blend_weights(errors.T @ errors / len(errors))
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    min_grid_mse = np.square(errors @ _GRID.T).mean(axis=0).min()
    assert np.square(errors @ weights).mean() <= min_grid_mse + 1e-6


def test_blend_weights_minimise_the_error_of_past_runs(spark, data_dir):
    connection = connect(data_dir)
    predictions, outcomes = (
        connection.sql(build_statement(name)).df()
        for name in ("tagged_predictions", "outcomes")
    )
    join_keys = ["run_season", "player_id"]
    forecasts = predictions.pivot_table("prediction", join_keys, ["lookback", "family"])
    errors = (
        forecasts.sub(outcomes.set_index(join_keys).points, axis=0).dropna().to_numpy()
    )

    blend = (
        ensembles.blend_weights(spark, data_dir)
        .toPandas()
        .sort_values(["lookback", "family"])
    )
    blend_errors = errors @ blend.weight.to_numpy()
    assert set(blend.n_cases) == {len(errors)}
    assert blend.own_rmse.to_numpy() == pytest.approx(
        np.sqrt(np.square(errors).mean(axis=0))
    )
    assert blend.blend_rmse.to_numpy() == pytest.approx(
        np.sqrt(np.square(blend_errors).mean())
    )
    # At the optimum, shifting weight towards any single model type can't lower the error.
    assert (errors.T @ blend_errors >= blend_errors @ blend_errors * (1 - 1e-9)).all()
