"""Jobs that ingest raw provider files into typed tables.

Each run overwrites the season partitions it loads, so its input should include all files for
those seasons.
"""

from pyspark.sql import DataFrame, SparkSession

from rinkcast.operators.arrays import columns_to_arrays, arrays_to_columns
from rinkcast.schemas import METRICS
from rinkcast.session import resolve_output_dir, run_concurrently
from rinkcast.settings import DEFAULTS, Settings
from rinkcast.sources import box_scores, situation_files
from rinkcast.sources.store import (
    quarantine,
    read_seasons,
    replace_seasons,
    replace_table,
)
from rinkcast.sources.tables import read_table


def ingest_situation_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loose_headers: bool = False,
) -> DataFrame:
    """Load downloaded statistics files into one typed table, regardless of their column layout.

    Writes the rows partitioned by season with one column per metric, quarantines rejected lines,
    and reports each file's missing and unknown columns. Returns the stored rows with the metrics
    as one array.
    """
    folder = resolve_output_dir(spark, output_dir)
    path = f"{folder}/situation_rows"
    lines = read_table(spark, data_dir, "situation_csv_lines")
    parsed = situation_files.parse_situation_lines(lines, loose_headers).materialized()
    wide_df = arrays_to_columns(parsed.accepted, {"metrics": METRICS})
    header_report = situation_files.check_situation_headers(lines, loose_headers)
    run_concurrently(
        spark,
        [
            lambda: replace_seasons(wide_df, path),
            lambda: quarantine(parsed.rejected, folder, "situation_lines"),
            lambda: replace_table(header_report, f"{folder}/header_report"),
        ],
    )
    return columns_to_arrays(
        read_seasons(spark, path, wide_df.schema), {"metrics": METRICS}
    )


def ingest_box_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the ten columns needed for record linkage from downloaded box-score files.

    Writes the rows partitioned by season and quarantines rejected files and lines with reasons.
    """
    folder = resolve_output_dir(spark, output_dir)
    path = f"{folder}/box_link_rows"
    lines = read_table(spark, data_dir, "box_csv_lines")
    parsed = box_scores.parse_box_lines(lines).materialized()
    run_concurrently(
        spark,
        [
            lambda: replace_seasons(parsed.accepted, path),
            lambda: quarantine(parsed.rejected, folder, "box_lines"),
            lambda: quarantine(
                box_scores.rejected_box_files(lines), folder, "box_files"
            ),
        ],
    )
    return read_seasons(spark, path, parsed.accepted.schema)


def ingest_box_files_by_position(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all 17 columns by position from downloaded box-score files with the standard layout.

    Writes the rows partitioned by season for the name-keyed jobs and quarantines rejected lines.
    """
    folder = resolve_output_dir(spark, output_dir)
    path = f"{folder}/downloaded_box_rows"
    lines = read_table(spark, data_dir, "box_csv_lines")
    parsed = box_scores.parse_box_lines_by_position(lines).materialized()
    run_concurrently(
        spark,
        [
            lambda: replace_seasons(parsed.accepted, path),
            lambda: quarantine(parsed.rejected, folder, "box_lines"),
        ],
    )
    return read_seasons(spark, path, parsed.accepted.schema)


def load_box_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cast the archived box scores of completed seasons, parsing the season from each file name.

    Writes the rows partitioned by season and quarantines lines with non-integer counts.
    """
    folder = resolve_output_dir(spark, output_dir)
    path = f"{folder}/box_rows"
    raw_df = read_table(spark, data_dir, "box_scores")
    parsed = box_scores.cast_box_cells(raw_df, settings.seasons)
    run_concurrently(
        spark,
        [
            lambda: replace_seasons(parsed.accepted, path, settings.seasons),
            lambda: quarantine(parsed.rejected, folder, "box_cells", settings.seasons),
        ],
    )
    return read_seasons(spark, path, parsed.accepted.schema)
