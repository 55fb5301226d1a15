import csv
import io
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col, size, substring_index

from rinkcast.functions.csv_fields import split_fields
from rinkcast.plans import drafts, ensembles, ingest
from rinkcast.schemas import METRICS
from rinkcast.sources.lines import read_lines, write_lines
from rinkcast.sources.situation_files import parse_situation_lines
from rinkcast.sources.store import read_stored_table
from tests.rows import (
    BOX_HEADER,
    arrow_table,
    box_row,
    file_lines,
    make_df,
    prediction_row,
    stat_row,
    write_tables,
)
from tests.support import assert_rows, newest


def _read_csv_parts(table_dir: Path) -> list[list[list[str]]]:
    texts = [
        path.read_bytes().decode() for path in sorted(newest(table_dir).glob("part-*"))
    ]
    return [list(csv.reader(io.StringIO(text, newline=""))) for text in texts]


def test_split_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(2)
    records = [
        [
            "".join(rng.choices('a," é\\', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(300)
    ] + [['",' * 50_000, "x"], ['"'] * 20_000]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = [*buffer.getvalue().splitlines(), '"open', 'a"b', '"a"b', 'a,"b" ']
    lines_df = spark.createDataFrame(enumerate(lines), "n int, line string")
    parsed_df = lines_df.select("n", split_fields(col("line")))
    assert_rows(parsed_df, enumerate([*records, None, None, None, None]))


def test_line_numbers_are_consecutive_across_input_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    long_file_lines = [
        f"line {number}" if number % 7 else "" for number in range(1, 3000)
    ]
    (tmp_path / "long.csv").write_bytes("\r\n".join(long_file_lines).encode())
    (tmp_path / "short.csv").write_text("only\n")
    lines_df = read_lines(spark, str(tmp_path)).withColumn(
        "file_name", substring_index("file_name", "/", -1)
    )
    expected = file_lines("long.csv", *long_file_lines) + file_lines(
        "short.csv", "only"
    )
    assert_rows(lines_df, [row.values() for row in expected])


def test_line_order_is_preserved_across_part_files(spark, tmp_path, many_partitions):
    rows = file_lines("a/b 2024.csv", *map(str, range(2, 500)), first=2)
    write_lines(
        make_df(spark, "box_csv_lines", rows), f"{tmp_path}/out", header_lines=2
    )
    assert len(list(tmp_path.glob("out/*2024.csv/part-*"))) > 1
    lines_df = read_lines(spark, f"{tmp_path}/out").select("line_no", "raw_line")
    assert_rows(
        lines_df, [(1, ""), *((number, str(number)) for number in range(2, 500))]
    )


def test_situation_ingest_reports_headers_and_rejected_lines(spark, tmp_path):
    lines = file_lines(
        "s.csv",
        "situation,extra,season,player_id,shifts",
        "all,x,2024,+7,1.5e1",
        "",
        '"all,x,2024,7,1',
        "all,x,2024,7",
        "all,x,2024.0,7,1",
        "all,x,2024,7,14:05",
        ",x,2024,7,1",
    ) + file_lines("headless.csv", "all,x,2024,7,1", first=9)
    data_dir = write_tables(tmp_path / "in", situation_csv_lines=lines)
    ingest.ingest_situation_files(spark, data_dir, str(tmp_path))

    stored_df = spark.read.parquet(f"{tmp_path}/situation_rows/version=0/season=2024")
    assert_rows(stored_df.select("player_id", "shifts", METRICS[-1]), [(7, 15.0, None)])
    reasons = "empty_line bad_quoting field_count not_integer:season not_number:shifts".split()
    rejected_df = read_stored_table(spark, f"{tmp_path}/quarantine/situation_lines")
    expected = enumerate([*reasons, "missing_value:situation", "no_header"], 3)
    assert_rows(rejected_df.select("line_no", "reason"), expected)
    report_df = read_stored_table(spark, f"{tmp_path}/header_report")
    assert_rows(
        report_df.select("file_name", size("missing_columns"), "unknown_columns"),
        [("s.csv", 150, ["extra"]), ("headless.csv", 154, [])],
    )


def test_loose_headers_accept_provider_column_names(spark):
    rows = file_lines(
        "s.csv",
        "playerId,season,name,position,situation,I_F_goals",
        "7,2024,Al,D,all,3",
    )
    lines_df = make_df(spark, "situation_csv_lines", rows)
    assert parse_situation_lines(lines_df).accepted.isEmpty()
    parsed_df = parse_situation_lines(lines_df, loose_headers=True).accepted
    goals = col("metrics")[METRICS.index("i_f_goals")]
    assert_rows(
        parsed_df.select("player_id", "player_name", "pos", goals),
        [(7, "Al", "D", 3.0)],
    )


def test_box_ingest_disambiguates_duplicate_column_names(spark, tmp_path):
    line = "Ari Vale,LA,C,70,10,20,30,-4,12,150,2,3,5,1,0,30,16"
    lines = file_lines("box2024.csv", "banner", BOX_HEADER, line, BOX_HEADER)
    lines += file_lines(
        "brief2024.csv", "banner", BOX_HEADER.replace("G,A,Hits", "Hits")
    )
    lines += file_lines("box.csv", "banner", BOX_HEADER, line)
    data_dir = write_tables(tmp_path / "in", box_csv_lines=lines)

    ingested_df = ingest.ingest_box_files(spark, data_dir, str(tmp_path))
    assert_rows(
        ingested_df,
        [("box2024.csv", 3, 2024, "Ari Vale", 70, 150, 30, 20, -4, 3, 5, 1, 0)],
    )
    assert_rows(
        read_stored_table(spark, f"{tmp_path}/quarantine/box_files"),
        [
            ("brief2024.csv", "missing_column:sh_goals"),
            ("box.csv", "no_season_in_name"),
        ],
    )
    rejected_df = read_stored_table(spark, f"{tmp_path}/quarantine/box_lines").select(
        "line_no", "reason"
    )
    assert_rows(rejected_df, [(4, "not_integer:games"), (3, "no_season_in_name")])


def test_leaderboard_averages_over_all_nested_prediction_files(spark, tmp_path):
    files = {
        "1_year/nets/a": [(1, 30.0), (2, 90.0)],
        "3 year/b": [(1, 60.0), (1, None)],
        "c": [],
    }
    for name, rows in files.items():
        path = tmp_path / "predictions" / f"{name}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        table = arrow_table(
            "member_predictions", [prediction_row(*row, "") for row in rows]
        )
        pq.write_table(table, path)
    aliased_table = pa.table(
        {"playerId": [2], "name": ["Player 2"], "prediction": [30.0]}
    )
    pq.write_table(aliased_table, tmp_path / "predictions/d.parquet")
    leaderboard = ensembles.leaderboard_from_folder(
        spark, f"{tmp_path}/predictions", str(tmp_path)
    )
    assert_rows(leaderboard, [(2, "Player 2", 30.0, 0), (1, "Player 1", 22.5, 1)])


def test_draft_list_is_written_in_rank_order(spark, tmp_path):
    name = 'Cy "Ace" Moor-Lee, Jr.'
    data_dir = write_tables(
        tmp_path / "in",
        situation_stats=[stat_row(1), stat_row(2, player_name=name)],
        box_scores=[box_row(1), box_row(2, player_name=name)],
        member_predictions=[
            prediction_row(player, 10.0 * player, "f") for player in (1, 2, 3)
        ],
    )
    drafts.draft_board(spark, data_dir, str(tmp_path))
    assert sum(_read_csv_parts(tmp_path / "draft_list"), []) == [
        [f"{name}-LAK"],
        ["Player 1-LAK"],
    ]


def test_rankings_are_read_from_list_files(spark, tmp_path):
    (tmp_path / "17").mkdir()
    (tmp_path / "17/public.csv").write_bytes(
        b'\r\n"7. A.J. O\'Dell-Ray, Tb (C3)"\r\nTier 2'
    )
    (tmp_path / "17/own.csv").write_bytes(
        b"\r\nAri Vale-KRV\r\n\r\nA.J. O'Dell-Ray-TBL"
    )
    (tmp_path / "notes.txt").write_text("Ari Vale-KRV")
    assert_rows(
        drafts.rankings_from_folder(spark, str(tmp_path)),
        [
            (17, "public", 7, "A.J. O'Dell-Ray", "TB"),
            (17, "own", 1, "Ari Vale", "KRV"),
            (17, "own", 2, "A.J. O'Dell-Ray", "TBL"),
        ],
    )
