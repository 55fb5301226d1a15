"""Tests for scoring weights on arbitrary metrics and for metrics the provider added later."""

import pytest

from rinkcast.plans import features, seasons
from rinkcast.plans.archive import Archive
from rinkcast.settings import Settings
from rinkcast.sources.store import read_seasons, read_stored_table
from tests.rows import BOX_HEADER, box_row, file_lines, stat_row, write_tables
from tests.support import assert_rows


def test_narrow_pivot_adds_only_weighted_metrics_and_matches_full_pivot_scores(
    spark, tmp_path
):
    stats = [stat_row(1), stat_row(1, situation="5on4", icetime=1200.0), stat_row(2)]
    data_dir = write_tables(
        tmp_path, situation_stats=stats, box_scores=[box_row(1), box_row(2)]
    )
    weights = {
        "all_i_f_shotsongoal": 0.5,
        "5on4_icetime": 0.01,
        "games_played": 1,
        "goals": 2,
    }
    unweighted, weighted = (
        Archive.read(spark, data_dir, Settings(weights=w)) for w in ({}, weights)
    )
    added_columns = set(weighted.pivoted.accepted.columns) - set(
        unweighted.pivoted.accepted.columns
    )
    assert added_columns == {"5on4_icetime"}
    for df in (
        weighted.seasons,
        seasons.season_table(spark, data_dir, None, weighted.settings),
    ):
        assert_rows(
            df.select("player_id", "points"), [(1, 75.0 + 12 + 70 + 20), (2, None)]
        )


@pytest.mark.parametrize("name", ["6on5_icetime", "icetime", "season", "variant"])
def test_weight_on_unsupported_column_raises(spark, tmp_path, name):
    with pytest.raises(ValueError, match=name):
        Archive.read(spark, write_tables(tmp_path), Settings(weights={name: 1})).seasons


@pytest.mark.parametrize("names", [("icetime",), ("Team",), ("a b",), ("new", "new")])
def test_extra_metrics_reject_duplicate_or_invalid_names(names):
    with pytest.raises(ValueError):
        Settings(extra_metrics=names)


def test_extra_metrics_propagate_to_season_table_and_features(spark, tmp_path):
    def make_situation_file(season, *rows):
        lines = [",".join(rows[0]), *(",".join(map(str, row.values())) for row in rows)]
        return file_lines(f"situations{season}.csv", *lines)

    def make_box_file(season):
        lines = [",".join(list(box_row(player).values())[2:]) for player in (1, 2, 3)]
        return file_lines(f"box{season}.csv", "Banner", BOX_HEADER, *lines)

    def make_row(player, entries, situation="all", bursts=0):
        return stat_row(
            player, situation=situation, i_f_zoneentries=entries, speedbursts=bursts
        )

    # Player 1's duplicates differ only in an undeclared column; player 2's in a declared one.
    latest_rows = [
        make_row(1, 40),
        make_row(1, 40, bursts="fast"),
        make_row(1, 9, "5on4"),
    ]
    latest_rows += [make_row(2, 5), make_row(2, "")]
    data_dir = write_tables(
        tmp_path,
        situation_history_lines=make_situation_file(2023, stat_row(1, 2023))
        + make_situation_file(2024, *latest_rows, make_row(3, "many")),
        box_history_lines=make_box_file(2023) + make_box_file(2024),
    )
    output_dir, nulls = f"{tmp_path}/out", [None] * 5
    assert_rows(
        features.add_provider_metrics(spark, data_dir, output_dir),
        [
            (1, 2023, 169.0, nulls, nulls),
            (1, 2024, 169.0, [40.0, None, 9.0, None, None], nulls),
        ],
    )
    rejected_df = read_stored_table(spark, f"{output_dir}/quarantine/situation_lines")
    assert_rows(rejected_df.select("reason"), [("not_number:i_f_zoneentries",)])
    assert len(read_seasons(spark, f"{output_dir}/season_table").columns) == 19 + 745
    for dataset_name, expected in (("training_sets", 0.0), ("inference_sets", 9.0)):
        stored_df = read_stored_table(spark, f"{output_dir}/{dataset_name}/lookback_1")
        assert_rows(stored_df.select("5on4_i_f_zoneentries_lag0"), [(expected,)])
