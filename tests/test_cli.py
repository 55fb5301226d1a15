from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rinkcast.cli import find_jobs, main
from tests.rows import BOX_HEADER, box_row, stat_row, write_tables
from tests.support import newest


def test_jobs_are_listed_with_descriptions(capsys):
    main(["jobs"])
    assert "season_table: Pivot, link and score" in capsys.readouterr().out


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs/jobs.md").read_text(encoding="utf-8")
    assert [name for name in find_jobs() if f"`{name}`" not in job_docs] == []


def test_job_runs_with_cli_settings(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        situation_stats=[stat_row(1, 2030)],
        box_scores=[box_row(1, 2030)],
    )
    options = [
        "--current-year",
        "2031",
        "--weights",
        '{"goals": 2}',
        "--output",
        str(tmp_path),
    ]
    main(["run", "last_season_leaders", data_dir, *options])
    expected = {"player_id": 1, "display_name": "Player 1_LAK_2030_C", "points": 20.0}
    assert pq.read_table(newest(tmp_path / "result")).to_pylist() == [expected]


@pytest.mark.parametrize(
    "options", [[], ["--by-name", "--models-per-type", "1"]], ids=["id", "name"]
)
def test_forecast_from_two_folders_of_csv_files(spark, tmp_path, capsys, options):
    stats_header = (
        ",".join(stat_row()).replace("player_id", "playerId").replace("i_f_", "I_F_")
    )
    for season in (2023, 2024):
        stats = [stat_row(player, season).values() for player in range(1, 61)]
        box = [
            list(box_row(player, assists=player).values())[2:]
            for player in range(1, 61)
        ]
        for name, header, rows in (
            ("stats", stats_header, stats),
            ("box", f"banner\n{BOX_HEADER}", box),
        ):
            (tmp_path / name).mkdir(exist_ok=True)
            lines = [header, *(",".join(map(str, row)) for row in rows)]
            (tmp_path / name / f"{name}{season}.csv").write_text("\n".join(lines))

    main(
        [
            "forecast",
            f"{tmp_path}/stats",
            f"{tmp_path}/box",
            f"{tmp_path}/out",
            *options,
        ]
    )
    assert "Player 60" in capsys.readouterr().out.splitlines()[3]
    part_files = newest(tmp_path / "out/leaderboard").glob("part-*")
    assert sum(len(path.read_text().splitlines()) - 1 for path in part_files) == 60
