"""Generate a synthetic league dataset with every kind of malformed row and heavily skewed keys."""

import csv
import io
import random
from datetime import timedelta
from pathlib import Path

from rinkcast.schemas import BOX_COUNTS, BOX_LABELS, CATEGORIES, METRICS, SITUATIONS
from rinkcast.settings import MODEL_TYPES
from tests.rows import (
    BOX_HEADER,
    COLUMNS,
    FEED_START,
    box_row,
    file_lines,
    prediction_row,
    stat_row,
    update_row,
    write_tables,
)

_NAMES = [
    *["Ari Vale"] * 4,
    *[None] * 2,
    "",
    " Bo  Lund ",
    "Zoë Åkers",
    "Zoë Åkers",
    'Cy "Ace" Moor, Jr.',
    "Dee O'Hara-Stone",
    "Иван Ледов",
    "Back\\slash",
    "#1 Fan",
    "Puck \U0001f3d2",
    "Puck Ａ",
    "nan",
    "NULL",
    *(f"Skater {letter * 3}" for letter in "abcdefghijk"),
]
_TEAMS = [
    "KRV",
    "KRV",
    "KRV",
    "Krv",
    "ARI",
    "UTA",
    "L.A",
    "LA",
    "A-B",
    "",
    "O'`X",
    None,
]
_POSITIONS = ["C", "C", "D", "L", "d", None]
_FEATURES = [
    *(
        f"{name}_lag{lag}"
        for name in ("all_i_f_goals", "5on4_icetime")
        for lag in range(4)
    ),
    *(
        "games_played_lag0",
        "team_KRV_lag0",
        "team_Krv_lag1",
        "pos_D_lag0",
        "team_NEW_lag0",
        None,
    ),
]


def _csv_line(values) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def _add_skew(rows: list[dict]) -> list[dict]:
    """Duplicate the last row until its copies make up a third of the result."""
    return rows + rows[-1:] * (len(rows) // 2)


def _make_player_season(
    rng: random.Random, labels: dict
) -> tuple[list[dict], list[dict]]:
    counts = {name: rng.randint(0, 40) for name in BOX_COUNTS}
    if rng.random() < 0.3:
        counts |= {"games": 1, "sog": 0, "hits": 0}
    if rng.random() < 0.15:
        counts[rng.choice(BOX_COUNTS)] = None
    stats = []
    for situation in SITUATIONS:
        metrics = {
            name: rng.choice([None, 0.0, *[rng.randint(-9, 400) / 5] * 60])
            for name in METRICS
        }
        metrics |= {
            "i_f_shotsongoal": counts["sog"],
            "i_f_hits": counts["hits"],
            "icetimerank": 0.1,
        }
        stats.append(
            stat_row(
                **labels, **metrics, situation=situation, games_played=counts["games"]
            )
        )
    cells = {
        name: count if count is None else str(count) for name, count in counts.items()
    }
    box_scores = [box_row(**labels, **cells)]

    defect_type = rng.randrange(50)
    stats += {
        0: [stats[0]],
        1: [stats[2] | {"fenwickagainstaftershifts": 999.0}],
        2: [stats[0] | {"situation": "ALL"}],
        3: [stats[0] | {"team": "ZZZ"}],
        4: [stats[1] | {"games_played": 99}],
    }.get(defect_type, [])
    if defect_type in (5, 6):
        del stats[defect_type - 5]
    box_scores += {
        7: [box_scores[0]],
        8: [box_scores[0] | {"assists": ""}],
        9: [box_scores[0] | {"gwg": "77"}],
    }.get(defect_type, [])
    name = labels["player_name"] or "x"
    box_scores[0] = box_scores[0] | {
        10: {"hits": str((counts["hits"] or 0) + 2)},
        11: {"player_name": name.upper() + " "},
        12: {"player_name": name[2:] + "y"},
        13: {"goals": "3.7"},
        14: {"pts": " +7 "},
        15: {"pim": "1234567890"},
        16: {"team": "MON"},
        17: {"gwg": "5\n"},
        18: {"sog": "99"},
        19: {"games": "98"},
    }.get(defect_type, {})
    return stats, box_scores


def _make_archives(rng: random.Random) -> tuple[list[dict], list[dict]]:
    stats, box_scores = [], []
    for player_id, name in enumerate(_NAMES, -3):
        team = rng.choice(_TEAMS)
        pos = rng.choice(_POSITIONS)
        for season in (2009, 2010, *range(2019, 2026)):
            if rng.random() < 0.15:
                team = rng.choice(_TEAMS + ["NEW"] * 9 * (season == 2024))
            if rng.random() < 0.9:
                labels = dict(
                    player_id=player_id,
                    season=season,
                    player_name=name,
                    team=team,
                    pos=pos,
                )
                player_stats, player_box_scores = _make_player_season(rng, labels)
                stats += player_stats
                box_scores += player_box_scores
    stats = _add_skew([*stats, stat_row(2**40)])
    invalid_filename_rows = [
        box_row(file_name=name)
        for name in ("box2024.csv.bak", "box2024.CSV", "box.csv")
    ]
    box_scores = _add_skew([*box_scores, *invalid_filename_rows, box_row(2**40)])
    return stats, [
        row | {"line_no": line_no} for line_no, row in enumerate(box_scores, 1)
    ]


def _make_updates(rng: random.Random, stats: list[dict]) -> list[dict]:
    targets = [
        row for row in stats[:900] if row["situation"] == "all" or rng.random() < 0.1
    ]
    updates = []
    for update_id in rng.sample(range(1000), 200):
        change = rng.choice(
            [
                {},
                {"i_f_goals": 50.0},
                {"i_f_hits": None},
                {"team": "T.B"},
                {"player_id": 500},
            ]
            + [{"season": 2025}, {"season": 2026}, {"season": 2025, "games_played": 0}]
        )
        delay = rng.choice([-0.0001, 0, 24, 24.0000001, 900])
        updates.append(
            update_row(
                update_id, rng.randrange(8) * 11, delay, **rng.choice(targets) | change
            )
        )
    return _add_skew(updates + rng.sample(updates, 20))


def _make_situation_files(rng: random.Random, stats: list[dict]) -> list[dict]:
    lines = []
    for season in (2022, 2023, 2024, 2025):
        columns = [*COLUMNS["situation_stats"], "remark, quoted"]
        columns.remove(METRICS[-season % 7 - 7])
        rng.shuffle(columns)
        rows = [row for row in stats[:1400] if row["season"] == season]
        numeric_edge_cases = ["1e2", "-1.5E-1", ".5", "5.", "NaN", " 5", "1d", "٣"]
        rows += [
            rows[0] | {"player_id": 600 + i, "shifts": text}
            for i, text in enumerate(numeric_edge_cases)
        ]
        rows += [
            rows[0] | {"games_played": text} for text in ("+07", "7.0", "2147483648")
        ]
        rows += [rows[0] | {"player_id": 2**63}, rows[0] | {"situation": ""}]
        records = [_csv_line([*map(row.get, columns), "again"]) for row in rows]
        header = _csv_line([*columns, "season"])
        malformed = [
            "",
            header,
            records[0][:80],
            records[0] + ",",
            '"' + records[0],
            records[0] + '"',
        ]
        lines += file_lines(
            f"in box/ситуации{season}.csv", header, *records, *malformed
        )
    return lines + file_lines("headless2024.csv", header, *records[:3], first=2)


def _make_box_files(box_scores: list[dict]) -> list[dict]:
    lines = []
    for season in (2022, 2023, 2024, 2025):
        rows = [
            row
            for row in box_scores
            if row["file_name"] == f"box{season}.csv" and row["gwg"] != "5\n"
        ]
        records = [_csv_line(map(row.get, BOX_LABELS + BOX_COUNTS)) for row in rows]
        header = BOX_HEADER
        if season == 2023:
            header, records = f'"Age",{header}', [f"30,{record}" for record in records]
        malformed = [
            "",
            header,
            records[0][:20],
            'x"y' + records[-1],
            '"x"y' + records[-1],
        ]
        lines += file_lines(
            f"a/box{season}.csv", ',,"Totals', header, *records, *malformed
        )
    lines += file_lines("b/box2024.csv", BOX_HEADER, *records[:3], first=2)
    lines += file_lines(
        "c/box2024.csv", "", BOX_HEADER.replace("SOG", "Shots"), *records[:3]
    )
    return lines + file_lines("d/box.csv", "", BOX_HEADER, *records[:3])


def _make_predictions(rng: random.Random) -> list[dict]:
    paths = [
        f"predictions/{lookback}_year/{family}/prediction_{replica}.parquet"
        for lookback, family in MODEL_TYPES
        for replica in ("0", "4", "007", "7")
    ]
    unexpected_paths = [
        "",
        "черновик/a=b.parquet",
        "x" * 400,
        "old/" + paths[0],
        paths[0].upper(),
    ]
    names = [*_NAMES, "Two\nLines", "Two\r\nLines", '"', "\tTabbed"]
    rows = [
        prediction_row(
            player_id,
            (
                rng.choice([None, 100.0, *[rng.uniform(-20, 400)] * 9])
                if player_id != 5
                else None
            ),
            path,
            player_name=name if rng.random() < 0.95 else "ari vale",
            run_season=season,
            written_at=FEED_START + timedelta(minutes=rng.randrange(999)),
        )
        for season in (2023, 2024, 2025)
        for path in rng.sample(paths, 20) + unexpected_paths
        for player_id, name in enumerate(names, -3)
        if rng.random() < 0.6
    ]
    return _add_skew([*rows, prediction_row(9, 0.125, paths[0], run_season=2024)])


def _make_saved_models(rng: random.Random) -> list[dict]:
    def make_number() -> float | None:
        return rng.choice([None, 0.0, 1.0, *[rng.uniform(-9, 60)] * 6])

    def make_list(make_item, max_size: int) -> list | None:
        items = [
            make_item() if rng.random() < 0.9 else None
            for _ in range(rng.randint(0, max_size))
        ]
        return items if rng.random() < 0.9 else None

    def make_unit() -> dict:
        terms = make_list(
            lambda: {"feature": rng.choice(_FEATURES), "weight": make_number()}, 9
        )
        return {"bias": make_number(), "out_weight": make_number(), "terms": terms}

    def make_node() -> dict:
        return {
            "feature": rng.choice(_FEATURES),
            "threshold": make_number(),
            "estimate": make_number(),
        }

    model_dirs = [
        f"models/{lookback}_year/{family}" for lookback, family in MODEL_TYPES
    ]
    paths = [
        f"{model_dir}/model_{replica}.bin"
        for model_dir in model_dirs
        for replica in range(3)
    ]
    paths += [
        f"old/{model_dirs[1]}_v2/{model_dirs[4]}",
        "models/4_year/neural_nets/a",
        model_dirs[0].upper(),
    ]
    models = [
        dict(
            model_path=path,
            intercept=make_number(),
            units=make_list(make_unit, 6),
            trees=make_list(lambda: make_list(make_node, 20), 6),
        )
        for path in paths
    ]
    return models + [
        {"model_path": f"{model_dir}/blank"} for model_dir in model_dirs[:2]
    ]


def _make_scoring_rules(rng: random.Random) -> list[dict]:
    rules = [
        (league, rng.choice(CATEGORIES), rng.randint(-9, 90) / 20)
        for league in [1, 2, 3, 4] * 7
    ]
    rules += [(1, "hits", 0.0), (2, "Goals", 1.0), (3, "pim", None), (5, "saves", 2.0)]
    rules += [
        (6, "goals", 1.0),
        (6, "goals", -1.0),
        (7, "pim", 0.0),
        (4, "assists", 0.05),
    ]
    return _add_skew([dict(zip(COLUMNS["scoring_rules"], rule)) for rule in rules])


def _make_ranked_lists(rng: random.Random) -> list[dict]:
    public_templates = ['"{rank}. {doubled}, {team} (C{rank})"'] * 6 + [
        "{rank}.{name} ,{team}(D) or so, SJ (G1)",
        "  {rank}. {name}, {team} (c1) ",
        "{rank}. {name}, {team}",
        "{rank}. {name}, {team} (LW1234567890)",
        "123456789{rank}. {name}, {team} (C1)",
        '"{rank}. {doubled}, {team} (C1) ' + 'so ""very"" good, ' * 500 + '"',
    ]
    own_templates = ["{name}-{team}"] * 5 + [
        '" {doubled} - {team} "',
        "{name}",
        "{name}-",
        "-{team}",
        "{name}-éa",
    ]
    lines = []
    for draft_id, length in ((-1, 0), (1, 25), (2, 25), (3, 90)):
        for kind, templates in (("public", public_templates), ("own", own_templates)):
            raw_lines = ["", None, "  ", '""', '"', "Tier 2"][: length + 1]
            for rank in range(1, length + 1):
                name = rng.choice(
                    [name for name in _NAMES if name] + ["ARI VALE", "No Body"]
                )
                team = rng.choice(["KRV", "Krv", "LA", "Ari", "K"])
                escaped_name = name.replace('"', '""')
                raw_lines.append(
                    rng.choice(templates).format(
                        rank=rank, name=name, doubled=escaped_name, team=team
                    )
                )
            lines += [
                {
                    "draft_id": draft_id,
                    "list_kind": kind,
                    "line_no": 2 * i + 1,
                    "raw_line": line,
                }
                for i, line in enumerate(raw_lines)
            ]
    return lines


def write(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    stats, box_scores = _make_archives(rng)
    tables = {
        "situation_stats": stats,
        "situation_updates": _make_updates(rng, stats),
        "box_scores": box_scores,
        "situation_csv_lines": _make_situation_files(rng, stats),
        "box_csv_lines": _make_box_files(box_scores),
        "member_predictions": _make_predictions(rng),
        "saved_models": _make_saved_models(rng),
        "scoring_rules": _make_scoring_rules(rng),
        "ranked_list_lines": _make_ranked_lists(rng),
    }
    return write_tables(
        folder, **{name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    )
