"""Test jobs on small inputs against hand-computed results, independently of any SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rinkcast.cli import find_jobs
from rinkcast.plans.ingest import load_box_scores
from rinkcast.plans.seasons import pivot_situations
from rinkcast.schemas import SITUATIONS
from rinkcast.sources.store import read_seasons
from tests.rows import (
    FEED_START,
    box_row,
    prediction_row,
    stat_row,
    update_row,
    write_tables,
)
from tests.support import assert_rows

NET_PATH = "predictions/1_year/neural_nets/prediction_0.parquet"
FOREST_PATH = "predictions/2_year/random_forests/prediction_1.parquet"
UNRECOGNIZED_PATH = "old/prediction_0.parquet"
BOX_FILE = "box2024.csv"


def public_list(*entries):
    return [
        dict(
            draft_id=1,
            list_kind="public",
            line_no=rank + 1,
            raw_line=f"{rank}. {entry} (C1)",
        )
        for rank, entry in enumerate(entries, 1)
    ]


# Players 1 and 2 link across providers and score 169 and 179 points. Player 3 differs in hits,
# player 4 differs in games, and player 5 has no box score row.
LEAGUE = {
    "situation_stats": [
        stat_row(1),
        stat_row(2, i_f_goals=12.0),
        *map(stat_row, (3, 4, 5)),
    ],
    "box_scores": [
        box_row(1, team="LA"),
        box_row(2, team="KRV", pim="16"),
        box_row(3, hits="31"),
        box_row(4, games="71"),
    ],
    "member_predictions": [
        prediction_row(1, 160.0, NET_PATH, run_season=2024),
        prediction_row(2, 182.0, NET_PATH, run_season=2024),
        prediction_row(1, 200.0, FOREST_PATH, run_season=2024),
        prediction_row(2, None, FOREST_PATH, run_season=2024),
        prediction_row(1, 0.0, UNRECOGNIZED_PATH, run_season=2024),
    ],
}

CASES = {
    "unlinked_rows": (
        LEAGUE,
        [
            ("stats", 2024, "Player 3", 3, None, None, "hits"),
            ("stats", 2024, "Player 4", 4, None, None, "games"),
            ("stats", 2024, "Player 5", 5, None, None, "name"),
            ("box", 2024, "Player 3", None, BOX_FILE, 5, "hits"),
            ("box", 2024, "Player 4", None, BOX_FILE, 6, "games"),
        ],
    ),
    "link_coverage": (LEAGUE, [(2024, 5, 4, 2, 2, 0, 0.4, 0.4)]),
    "provider_discrepancies": (
        LEAGUE,
        [
            (2, 2024, BOX_FILE, 4, "goals", 12.0, 10.0, 10.0),
            (2, 2024, BOX_FILE, 4, "pim", 12.0, 16.0, 1.0),
        ],
    ),
    "team_code_mismatches": (LEAGUE, [("KRV", "LAK", 1, 2024, 2024, 1.0)]),
    "prediction_file_manifest": (
        LEAGUE,
        [
            (2024, NET_PATH, 1, "neural_nets", 0, 2, 2, 0, FEED_START),
            (2024, FOREST_PATH, 2, "random_forests", 1, 2, 2, 1, FEED_START),
            (2024, UNRECOGNIZED_PATH, None, None, None, 1, 1, 0, FEED_START),
        ],
    ),
    "ensemble_fixed_count": (
        LEAGUE,
        [(2024, "Player 1", 360.0, 20.0, 0), (2024, "Player 2", 182.0, 182 / 18, 1)],
    ),
    "ensemble_size_curve": (
        LEAGUE,
        [(2024, 0, 1, 2, (9 + 3) / 2), (2024, 1, 2, 2, (11 + 88) / 2)],
    ),
    "member_errors": (
        LEAGUE,
        [
            (2024, NET_PATH, 2, 6.0, 45**0.5, -3.0),
            (2024, FOREST_PATH, 1, 31.0, 31.0, 31.0),
            (2024, UNRECOGNIZED_PATH, 1, 169.0, 169.0, -169.0),
        ],
    ),
    "rank_accuracy": (LEAGUE, [(2024, 2, -1.0, 1.0, 2)]),
    "duplicate_name_keys": (
        {
            "situation_stats": [
                stat_row(1),
                stat_row(7, player_name="Player 1"),
                stat_row(2),
            ],
            "box_scores": [box_row(1), box_row(2), box_row(2, line_no=9, gwg="3")],
        },
        [(2024, "Player 1-L.A", 2, 2, True), (2024, "Player 2-L.A", 2, 1, False)],
    ),
    "team_stints": (
        {
            "situation_stats": [
                stat_row(1, season, team=team)
                for season, team in {
                    2019: "ARI",
                    2020: "UTA",
                    2022: "UTA",
                    2023: None,
                }.items()
            ],
            "box_scores": [box_row(1, season) for season in range(2019, 2024)],
        },
        [
            (1, 1, "UTA", 2019, 2020, 338.0),
            (1, 2, "UTA", 2022, 2022, 169.0),
            (1, 3, None, 2023, 2023, 169.0),
        ],
    ),
    "situation_row_faults": (
        {
            "situation_stats": [
                *(stat_row(1, situation=situation) for situation in SITUATIONS),
                *[
                    stat_row(2),
                    stat_row(2),
                    stat_row(2, pos="D"),
                    stat_row(2, situation="4on4"),
                ],
            ]
        },
        [(2, 2024, 4, 1, 1, 4, 1, 2)],
    ),
    "box_cell_errors": (
        {
            "box_scores": [
                box_row(1, team=" ", goals=" +3 ", pim="2.5", hits=None),
                box_row(0, games="Games"),
            ]
        },
        [
            (BOX_FILE, 3, 2, "team", " ", "missing"),
            (BOX_FILE, 3, 9, "pim", "2.5", "not_integer"),
            (BOX_FILE, 3, 16, "hits", None, "missing"),
        ],
    ),
    "resolve_list_players": (
        {
            "situation_stats": [
                *map(stat_row, (1, 2)),
                stat_row(7, player_name="Player 2", team="KRV"),
            ],
            "box_scores": [box_row(1), box_row(2)],
            "ranked_list_lines": public_list(
                "PLÁYER 1, Mon", "Player 2, LA", "Player 2, Mon", "Q, LA"
            ),
        },
        [
            (1, 2, "PLÁYER 1", 1, "name", 1, 169.0),
            (1, 3, "Player 2", 2, "team", 2, 169.0),
            (1, 4, "Player 2", 2, "ambiguous", None, None),
            (1, 5, "Q", 0, "unknown", None, None),
        ],
    ),
    "underrated_players": (
        {
            "member_predictions": [
                prediction_row(n, 10.0 * n, NET_PATH) for n in (1, 2, 3, 4)
            ],
            "ranked_list_lines": public_list(
                *(f"Player {n}, LA" for n in (9, 1, 2, 3))
            ),
        },
        [("player 3", 3, 30.0, 4.0, 1, 3, 2)],
    ),
    "restate_season_points": (
        LEAGUE
        | {
            "situation_updates": [
                update_row(1, 0, player_id=1, i_f_goals=11.0),
                update_row(2, 0, player_id=2, i_f_hits=29.0),
                update_row(3, 0, player_id=3, i_f_hits=31.0),
            ]
        },
        [
            (1, 2024, "changed", 169.0, 174.0),
            (2, 2024, "removed", 179.0, None),
            (3, 2024, "added", None, 169.5),
        ],
    ),
    "summed_model_predictions": (
        LEAGUE
        | {
            "saved_models": [
                {
                    "model_path": "models/1_year/neural_nets/model_0.bin",
                    "intercept": 7.0,
                },
                {
                    "model_path": "models/1_year/random_forests/model_0.bin",
                    "trees": [
                        [
                            {"feature": "all_i_f_goals_lag0", "threshold": 10.0},
                            {"estimate": 100.0},
                            {"estimate": 200.0},
                        ]
                    ],
                },
            ]
        },
        [
            (1, 2, "Player 2_LAK_2024_C", 2, 207.0, 0),
            (1, 1, "Player 1_LAK_2024_C", 2, 107.0, 1),
        ],
    ),
    "stream_player_directory": (
        LEAGUE
        | {
            "situation_updates": [
                update_row(1, 5, player_id=1, season=2025, team="MON"),
                update_row(2, 1, 99, player_id=1, season=2025, team="KRV"),
                update_row(3, 2, player_id=8, season=2025, pos=None),
                update_row(4, 3, player_id=2, team="KRV"),
            ]
        },
        [
            (1, 2025, "Player 1_MTL_2025_C", 1),
            (2, 2024, "Player 2_LAK_2024_C", None),
            (8, 2025, "Player 8_LAK_2025_nan", 3),
        ],
    ),
    "stream_forecast_tracking": (
        {
            "member_predictions": [
                prediction_row(1, 300.0, NET_PATH),
                prediction_row(3, 1.0, FOREST_PATH),
            ],
            "situation_updates": [
                update_row(1, 5, player_id=1, season=2025, games_played=41),
                update_row(2, 1, 99, player_id=1, season=2025),
                update_row(3, 2, player_id=2, season=2025, games_played=0),
            ],
        },
        [(1, 41, 147.0, 294.0, 150.0), (2, 0, 147.0, None, None)],
    ),
    "points_on_any_metric": (
        {
            "situation_stats": [
                stat_row(1, i_f_takeaways=8.0, i_f_giveaways=2.0),
                stat_row(1, situation="5on5", i_f_xgoals=4.5),
                stat_row(1, situation="5on4", icetime=1200.0),
                stat_row(1, situation="4on5"),
                stat_row(1, situation="other", i_f_goals=1.0),
                stat_row(2, i_f_takeaways=8.0),
            ],
            "box_scores": [box_row(1), box_row(2)],
        },
        [
            (1, 2024, 169.0 + 60 + 4 - 1 + 9 + 12 + 4 + 1, 0, 169.0),
            (2, 2024, None, 5, 169.0),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Submit all cases concurrently, since small jobs spend most of their time in query planning."""
    base_dir = tmp_path_factory.mktemp("cases")
    jobs = find_jobs()

    def run_job(name):
        return jobs[name](
            spark, write_tables(base_dir / name, **CASES[name][0])
        ).collect()

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_job, name) for name in CASES}


@pytest.mark.parametrize("job", CASES)
def test_job_matches_hand_computed_rows(results, job):
    assert_rows(results[job].result(), CASES[job][1])


def test_pivot_writes_wide_table_and_quarantines_conflicts(spark, tmp_path):
    stats = [stat_row(1), stat_row(1, situation="5on4", icetime=60.0)]
    stats += [stat_row(2), stat_row(2, icetime=1.0)]
    pivot_situations(
        spark, write_tables(tmp_path, situation_stats=stats), str(tmp_path)
    )
    pivoted_df = read_seasons(spark, f"{tmp_path}/pivoted_situations")
    selected_df = pivoted_df.select(
        "player_id", "all_i_f_goals", "5on4_icetime", "4on5_icetime"
    )
    assert len(pivoted_df.columns) == 6 + 735
    assert_rows(selected_df, [(1, 10.0, 60.0, None)])
    rejected_df = read_seasons(spark, f"{tmp_path}/quarantine/conflicting_rows")
    assert_rows(
        rejected_df.select("player_id", "reason"), [(2, "conflicting_rows:all")]
    )


def test_load_box_scores_quarantines_non_integer_values(spark, tmp_path):
    box = [box_row(1, gwg=" "), box_row(2, hits="3.5")]
    loaded_df = load_box_scores(
        spark, write_tables(tmp_path, box_scores=box), str(tmp_path)
    )
    assert_rows(loaded_df.select("player_name", "gwg"), [("Player 1", None)])
    rejected_df = read_seasons(spark, f"{tmp_path}/quarantine/box_cells")
    assert_rows(
        rejected_df.select("line_no", "hits", "reason"),
        [(4, "3.5", "not_integer:hits")],
    )
