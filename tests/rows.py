"""Row factories for the input tables, with sensible defaults. All names and stats are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rinkcast.schemas import BOX_COUNTS, BOX_LABELS, METRICS

FEED_START = datetime(2025, 10, 1)
BOX_HEADER = "Player Name,Team,Pos,Games,G,A,Pts,+/-,PIM,SOG,GWG,G,A,G,A,Hits,Blk"

_TEXT = pa.string()
_NUMBER = pa.float64()
_TIME = pa.timestamp("us")
_STATS_FIELDS = {
    "player_id": pa.int64(),
    "season": pa.int32(),
    **dict.fromkeys(("player_name", "team", "pos", "situation"), _TEXT),
    "games_played": pa.int32(),
    **dict.fromkeys(METRICS, _NUMBER),
}
_LINE_KEY_FIELDS = {"file_name": _TEXT, "line_no": pa.int64()}
_TERM_TYPE = pa.struct({"feature": _TEXT, "weight": _NUMBER})
_UNIT_TYPE = pa.struct(
    {"bias": _NUMBER, "out_weight": _NUMBER, "terms": pa.list_(_TERM_TYPE)}
)
_NODE_TYPE = pa.struct({"feature": _TEXT, "threshold": _NUMBER, "estimate": _NUMBER})

COLUMNS = {
    "situation_stats": _STATS_FIELDS,
    "situation_updates": {
        "update_id": pa.int64(),
        "issued_at": _TIME,
        "received_at": _TIME,
    }
    | _STATS_FIELDS,
    "box_scores": _LINE_KEY_FIELDS | dict.fromkeys(BOX_LABELS + BOX_COUNTS, _TEXT),
    "situation_csv_lines": _LINE_KEY_FIELDS | {"raw_line": _TEXT},
    "box_csv_lines": _LINE_KEY_FIELDS | {"raw_line": _TEXT},
    "situation_history_lines": _LINE_KEY_FIELDS | {"raw_line": _TEXT},
    "box_history_lines": _LINE_KEY_FIELDS | {"raw_line": _TEXT},
    "member_predictions": {
        "player_id": pa.int64(),
        "player_name": _TEXT,
        "prediction": _NUMBER,
        "run_season": pa.int32(),
        "file_path": _TEXT,
        "written_at": _TIME,
    },
    "saved_models": {
        "model_path": _TEXT,
        "intercept": _NUMBER,
        "units": pa.list_(_UNIT_TYPE),
        "trees": pa.list_(pa.list_(_NODE_TYPE)),
    },
    "injuries": {
        "injury_id": pa.int64(),
        "player_id": pa.int64(),
        "season": pa.int32(),
        "games_missed": pa.int32(),
    },
    "scoring_rules": {"league_id": pa.int64(), "category": _TEXT, "weight": _NUMBER},
    "ranked_list_lines": {
        "draft_id": pa.int64(),
        "list_kind": _TEXT,
        "line_no": pa.int64(),
        "raw_line": _TEXT,
    },
}


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(COLUMNS[table_name]))


def make_df(spark, table_name: str, rows: list[dict]):
    return spark.createDataFrame(arrow_table(table_name, rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in COLUMNS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def stat_row(player_id: int = 1, season: int = 2024, **changes) -> dict:
    """Build a season-total row that joins to ``box_row``. The default pair scores 169 points."""
    return {
        "player_id": player_id,
        "season": season,
        "player_name": f"Player {player_id}",
        "team": "L.A",
        "pos": "C",
        "situation": "all",
        "games_played": 70,
        "i_f_shotsongoal": 150.0,
        "i_f_hits": 30.0,
        "i_f_goals": 10.0,
        "i_f_primaryassists": 12.0,
        "i_f_secondaryassists": 8.0,
        "i_f_penalityminutes": 12.0,
        "faceoffswon": 100.0,
        "faceoffslost": 80.0,
        "shotsblockedbyplayer": 16.0,
    } | changes


def box_row(player_id: int = 1, season: int = 2024, **changes) -> dict:
    cells = f"Player {player_id},L.A,C,70,10,20,30,-4,12,150,2,3,5,1,0,30,16".split(",")
    line_key = {"file_name": f"box{season}.csv", "line_no": player_id + 2}
    return line_key | dict(zip(BOX_LABELS + BOX_COUNTS, cells)) | changes


def update_row(update_id: int, hour: float, delay_hours: float = 0, **changes) -> dict:
    issued_at = FEED_START + timedelta(hours=hour)
    timestamps = {
        "issued_at": issued_at,
        "received_at": issued_at + timedelta(hours=delay_hours),
    }
    return {"update_id": update_id} | timestamps | stat_row(**changes)


def prediction_row(
    player_id: int, prediction: float | None, file_path: str, **changes
) -> dict:
    return {
        "player_id": player_id,
        "player_name": f"Player {player_id}",
        "prediction": prediction,
        "run_season": 2025,
        "file_path": file_path,
        "written_at": FEED_START,
    } | changes


def file_lines(file_name: str, *lines: str, first: int = 1) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "raw_line": line}
        for line_no, line in enumerate(lines, first)
    ]
