from dataclasses import replace

import pytest

from rinkcast.operators.pivot import WIDE_METRICS
from rinkcast.plans import scoring, seasons
from rinkcast.plans.archive import Archive
from rinkcast.schemas import BOX_COUNTS, METRICS
from rinkcast.settings import DEFAULTS, Settings
from rinkcast.sources.store import read_seasons, read_stored_table
from tests.rows import box_row, stat_row, write_tables
from tests.support import assert_rows, file_contents


@pytest.fixture
def archive(spark, tmp_path):
    def build(stats, box, settings=DEFAULTS):
        data_dir = write_tables(tmp_path / "in", situation_stats=stats, box_scores=box)
        return Archive.read(spark, data_dir, settings)

    return build


def test_points_preserve_fractions_and_nulls(archive):
    stats = [stat_row(1), stat_row(2, faceoffswon=100.8), stat_row(3, i_f_goals=None)]
    loaded_archive = archive(stats, [box_row(1), box_row(2), box_row(3)])
    assert_rows(
        loaded_archive.seasons.select("player_id", "points"),
        [(1, 169.0), (2, 169.2), (3, None)],
    )
    by_name = loaded_archive.scored_by_name
    assert_rows(
        by_name.accepted.select("player_id", "points"),
        [(1, 169.0), (2, 169.0), (3, 169.0)],
    )


def test_weights_and_team_aliases_are_configurable(archive):
    settings = Settings(
        weights={"goals": 2, "hits": -0.5}, team_aliases={"L.A": "It's"}
    )
    seasons_df = archive([stat_row()], [box_row()], settings).seasons
    assert_rows(seasons_df.select("team", "points"), [("It's", 5.0)])


def test_weight_for_missing_column_raises_unless_keyed_by_name(archive):
    loaded_archive = archive(
        [stat_row()], [box_row()], Settings(weights={"goals": 1, "saves": 2})
    )
    with pytest.raises(ValueError, match="saves"):
        loaded_archive.seasons.collect()
    assert_rows(loaded_archive.scored_by_name.accepted.select("points"), [(10.0,)])


def test_link_requires_all_fingerprint_columns_to_match(archive):
    stats = [
        stat_row(1),
        stat_row(2),
        stat_row(3, i_f_hits=None),
        stat_row(4),
        stat_row(5),
    ]
    box = [
        box_row(1, hits="31"),
        box_row(2, season=2023),
        box_row(3, hits=" "),
        box_row(4, player_name="player 4"),
        box_row(5, team="KRV", pos="D"),
    ]
    assert_rows(
        archive(stats, box).seasons.select("player_id", "team"),
        [(3, "LAK"), (5, "LAK")],
    )


def test_same_value_in_adjacent_column_is_a_conflict(archive):
    stats = [stat_row(1, icetime=5.0), stat_row(1, shifts=5.0)]
    stats += [stat_row(2, icetime=0.0), stat_row(2, icetime=-0.0)]
    pivoted = archive(stats, []).pivoted
    assert_rows(
        pivoted.rejected.select("player_id", "reason"), [(1, "conflicting_rows:all")]
    )
    assert_rows(pivoted.accepted.select("player_id"), [(2,)])


def test_season_table_writes_wide_schema_and_rejection_reasons(spark, tmp_path):
    stats = [stat_row(player) for player in range(1, 6)]
    stats += [
        stat_row(1, situation="5on4", icetime=7.0),
        stat_row(2, shifts=1.0),
        stat_row(3, pos="D"),
    ]
    box = [
        box_row(1),
        box_row(1, line_no=20, gwg="9"),
        box_row(2),
        box_row(3),
        box_row(4),
    ]
    box += [box_row(4, line_no=21, assists=None), box_row(5, pim="3.7")]
    data_dir = write_tables(tmp_path / "in", situation_stats=stats, box_scores=box)
    seasons.season_table(spark, data_dir, str(tmp_path))

    def read_output(name, *columns):
        return read_seasons(spark, str(tmp_path / name)).select(*columns)

    assert set(WIDE_METRICS) <= set(read_output("season_table", "*").columns)
    metrics_df = read_output(
        "season_table", "player_id", "5on4_icetime", "4on5_icetime"
    )
    assert_rows(metrics_df, [(1, 7.0, None)])
    assert_rows(
        read_output("quarantine/box_cells", "line_no", "reason"),
        [(7, "not_integer:pim")],
    )
    assert_rows(read_output("quarantine/conflicting_rows", "player_id"), [(2,)])
    assert_rows(
        read_output("quarantine/ambiguous_seasons", "player_id", "reason"),
        [(3, "several_linked_variants"), (4, "conflicting_box_rows")],
    )


def test_rerun_overwrites_only_configured_seasons(spark, tmp_path):
    def run_job(name, keys, settings):
        stats, box = (
            [make_row(*key) for key in keys] for make_row in (stat_row, box_row)
        )
        data_dir = write_tables(tmp_path / name, situation_stats=stats, box_scores=box)
        return seasons.season_table(spark, data_dir, str(tmp_path / "out"), settings)

    run_job("first", [(1, 2022), (1, 2023), (1, 2024)], DEFAULTS)
    files_before = file_contents(tmp_path / "out")
    seasons_df = run_job("second", [(2, 2024)], replace(DEFAULTS, first_season=2023))
    assert_rows(seasons_df.select("player_id", "season"), [(1, 2022), (2, 2024)])
    assert files_before.items() < file_contents(tmp_path / "out").items()


def test_name_keyed_table_writes_all_columns_and_quarantines_invalid_rows(
    spark, tmp_path
):
    stats = [
        stat_row(1, team="ARI"),
        stat_row(1, team="UTA"),
        stat_row(2),
        stat_row(3, team=None),
    ]
    box = [box_row(1, team="UTA"), box_row(2, hits=""), box_row(3, player_name=None)]
    data_dir = write_tables(tmp_path / "in", situation_stats=stats, box_scores=box)
    seasons_df = seasons.season_table_by_name(spark, data_dir, str(tmp_path))

    assert_rows(seasons_df.select("name_key"), [("Player 1-UTA",)])
    assert {*BOX_COUNTS, *METRICS} <= set(
        read_seasons(spark, f"{tmp_path}/season_table_by_name").columns
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/quarantine", recursiveFileLookup=True)
    expected = [(f"missing_value:{name}",) for name in ("hits", "team", "player_name")]
    assert_rows(rejected_df.select("reason"), expected)


def test_box_scoring_terms_allow_duplicate_columns(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", box_scores=[box_row(1, hits=None), box_row(2, pim="")]
    )
    default_df = scoring.prototype_box_points(spark, data_dir, str(tmp_path))
    assert_rows(default_df.select("points"), [(109.0,)])
    rejected_df = read_stored_table(spark, f"{tmp_path}/quarantine/unscored_box_lines")
    assert_rows(rejected_df.select("reason"), [("missing_value:pim",)])
    custom_df = scoring.prototype_box_points(
        spark, data_dir, terms=[("gwg", 1), ("gwg", 0.5)]
    )
    assert_rows(custom_df.select("points"), [(3.0,), (3.0,)])


def test_league_scoring_quarantines_invalid_rules_and_unscored_rows(spark, tmp_path):
    rules = [(1, "goals", 2.0), (2, "goals", 1.0), (2, "Hits", 1.0), (3, "pim", None)]
    data_dir = write_tables(
        tmp_path / "in",
        situation_stats=[stat_row(1, i_f_goals=10.5), stat_row(2, i_f_goals=None)],
        box_scores=[box_row(1), box_row(2)],
        scoring_rules=[
            dict(zip(("league_id", "category", "weight"), rule)) for rule in rules
        ],
    )
    columns = "league_id", "player_id", "points"
    strict_df = scoring.league_points(spark, data_dir, str(tmp_path))
    assert_rows(strict_df.select(*columns), [(1, 1, 21.0), (1, 2, None)])
    invalid_rules_df = read_stored_table(spark, f"{tmp_path}/quarantine/league_rules")
    assert_rows(
        invalid_rules_df,
        [(2, "Hits", 1.0, "unknown_category"), (3, "pim", None, "missing_weight")],
    )

    lenient_df = scoring.league_points_lenient(spark, data_dir, str(tmp_path))
    assert_rows(
        lenient_df.select(*columns),
        [(1, 1, 20.0), (2, 1, 10.0), (3, 1, 0.0), (3, 2, 0.0)],
    )
    unscored_df = read_stored_table(
        spark, f"{tmp_path}/quarantine/unscored_league_rows"
    )
    assert_rows(unscored_df.select("league_id", "player_id"), [(1, 2), (2, 2)])
