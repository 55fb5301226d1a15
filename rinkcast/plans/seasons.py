"""Jobs that build the scored season tables and the player directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rinkcast.functions.metrics import in_seasons
from rinkcast.operators.arrays import arrays_to_columns
from rinkcast.operators.name_keys import keyless_rows
from rinkcast.operators.pivot import (
    fill_missing_situations,
    metric_array_layout,
    pivot_metrics,
    totals_from_arrays,
    wide_metric_names,
)
from rinkcast.operators.seasons import score_seasons
from rinkcast.plans.archive import Archive
from rinkcast.schemas import CATEGORIES, SEASON_TABLE_SCHEMA
from rinkcast.session import resolve_output_dir, run_concurrently
from rinkcast.settings import DEFAULTS, Settings
from rinkcast.sources import box_scores, situation_files
from rinkcast.sources.lines import read_lines, write_lines
from rinkcast.sources.store import (
    quarantine,
    read_seasons,
    replace_seasons,
    replace_table,
)
from rinkcast.sources.tables import read_table

# Tables holding the raw CSV lines of the full historical download.
HISTORY_TABLES = ("situation_history_lines", "box_history_lines")


def pivot_situations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Pivot each player-season's five game situations into one array column per situation.

    Writes the rows partitioned by season with 735 metric columns and quarantines conflicting rows.
    """
    folder = resolve_output_dir(spark, output_dir)
    stats = read_table(spark, data_dir, "situation_stats", settings.extra_metrics)
    pivoted = pivot_metrics(
        stats.filter(in_seasons(settings.seasons)), settings.metrics
    )
    pivoted = pivoted.materialized()
    valid_df = pivoted.accepted.drop("variant")
    wide_df = arrays_to_columns(valid_df, metric_array_layout(settings.metrics))
    run_concurrently(
        spark,
        [
            lambda: replace_seasons(
                wide_df, f"{folder}/pivoted_situations", settings.seasons
            ),
            lambda: quarantine(
                pivoted.rejected, folder, "conflicting_rows", settings.seasons
            ),
        ],
    )
    return fill_missing_situations(valid_df, None, settings.metrics)


def read_season_table(
    spark: SparkSession, folder: str, metrics: Sequence[str] = ()
) -> DataFrame:
    """Read the season table from ``folder``, including ``metrics`` for all five situations."""
    metric_fields = [f"`{name}` double" for name in wide_metric_names(metrics)]
    schema = StructType.fromDDL(", ".join([SEASON_TABLE_SCHEMA, *metric_fields]))
    return read_seasons(spark, f"{folder}/season_table", schema)


def store_season_table(archive: Archive, folder: str) -> DataFrame:
    """Replace the archive's seasons in ``<folder>/season_table``; return it without metrics.

    The metrics are read and shuffled once. Their pivot is cached where it lies, lends the link its
    few columns, and is joined again on its own partitioning.
    """
    spark = archive.stats.sparkSession
    settings = archive.settings
    array_layout = metric_array_layout(settings.metrics)
    pivoted = pivot_metrics(archive.stats, settings.metrics)
    pivoted.rows.persist()
    try:
        totals = totals_from_arrays(pivoted.accepted, settings)
        scored = score_seasons(totals, archive.box, settings).materialized()
        metrics_df = pivoted.rows.select("variant", *array_layout).hint("merge")
        wide_df = arrays_to_columns(
            scored.accepted.join(metrics_df, "variant").drop("variant"), array_layout
        )
        run_concurrently(
            spark,
            [
                lambda: replace_seasons(
                    wide_df, f"{folder}/season_table", settings.seasons
                ),
                lambda: quarantine(
                    pivoted.rejected, folder, "conflicting_rows", settings.seasons
                ),
                lambda: quarantine(
                    scored.rejected, folder, "ambiguous_seasons", settings.seasons
                ),
            ],
        )
    finally:
        pivoted.rows.unpersist()
    return read_season_table(spark, folder)


def season_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Pivot, link and score both providers' archives: one row per player and season.

    Stores the table by season with all 735 situation metrics, replacing the seasons of an earlier
    run, and quarantines bad box lines, conflicting situation rows and ambiguous links.
    """
    folder = resolve_output_dir(spark, output_dir)
    parsed_box = box_scores.cast_box_cells(
        read_table(spark, data_dir, "box_scores"), settings.seasons
    )
    archive = Archive.read(spark, data_dir, settings)
    seasons, _ = run_concurrently(
        spark,
        [
            lambda: store_season_table(archive, folder),
            lambda: quarantine(
                parsed_box.rejected, folder, "box_cells", settings.seasons
            ),
        ],
    )
    return seasons


def read_downloads(
    spark: SparkSession,
    situation_dir: str,
    box_dir: str,
    output_dir: str,
    settings: Settings = DEFAULTS,
    loose_headers: bool = False,
    by_name: bool = False,
) -> Archive:
    """Parse both providers' CSV downloads, write a header report and quarantine rejected input.

    ``by_name`` requires all 17 box-score columns instead of the ten needed for the fingerprint join.
    """
    required_headers = box_scores.ALL_HEADINGS if by_name else box_scores.LINK_HEADINGS

    def read_stats() -> DataFrame:
        lines = read_lines(spark, situation_dir)
        metrics = settings.metrics
        parsed = situation_files.parse_situation_lines(
            lines, loose_headers, metrics
        ).materialized()
        quarantine(parsed.rejected, output_dir, "situation_lines")
        header_report = situation_files.check_situation_headers(
            lines, loose_headers, metrics
        )
        replace_table(header_report, f"{output_dir}/header_report")
        return arrays_to_columns(parsed.accepted, {"metrics": metrics})

    def read_box_scores() -> DataFrame:
        lines = read_lines(spark, box_dir)
        quarantine(
            box_scores.rejected_box_files(lines, required_headers),
            output_dir,
            "box_files",
        )
        parsed = box_scores.parse_box_lines(lines, required_headers).materialized()
        quarantine(parsed.rejected, output_dir, "box_lines")
        return parsed.accepted

    return Archive(*run_concurrently(spark, [read_stats, read_box_scores]), settings)


def season_table_from_folders(
    spark: SparkSession,
    situation_dir: str,
    box_dir: str,
    output_dir: str,
    settings: Settings = DEFAULTS,
    loose_headers: bool = False,
) -> DataFrame:
    """Build and write the season table from two directories of CSV files named by year."""
    archive = read_downloads(
        spark, situation_dir, box_dir, output_dir, settings, loose_headers
    )
    return store_season_table(archive, output_dir)


def restore_downloads(
    spark: SparkSession,
    data_dir: str,
    tables: tuple[str, str] = ("situation_csv_lines", "box_csv_lines"),
) -> tuple[str, str]:
    """Restore CSV files from the raw line tables to two new directories and return their paths."""
    downloads_dir = resolve_output_dir(spark)
    situation_dir = f"{downloads_dir}/situations"
    box_dir = f"{downloads_dir}/box"
    situation_lines, box_lines = (
        read_table(spark, data_dir, table) for table in tables
    )
    run_concurrently(
        spark,
        [
            lambda: write_lines(
                situation_lines, situation_dir, situation_files.HEADER_LINE
            ),
            lambda: write_lines(box_lines, box_dir, box_scores.HEADER_LINE),
        ],
    )
    return situation_dir, box_dir


def season_table_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build and write the season table from both providers' newly downloaded files."""
    folder = resolve_output_dir(spark, output_dir)
    return season_table_from_folders(
        spark, *restore_downloads(spark, data_dir), folder, settings
    )


def store_season_table_by_name(archive: Archive, folder: str) -> DataFrame:
    """Replace the archive's seasons in ``<folder>/season_table_by_name``; return its summary."""
    spark = archive.stats.sparkSession
    settings = archive.settings
    path = f"{folder}/season_table_by_name"
    scored = archive.scored_by_name.materialized()
    missing_key_df = keyless_rows(archive.stats, archive.box)
    wide_df = arrays_to_columns(scored.accepted, {"metrics": settings.metrics})
    run_concurrently(
        spark,
        [
            lambda: replace_seasons(wide_df, path, settings.seasons),
            lambda: quarantine(
                missing_key_df, folder, "keyless_rows", settings.seasons
            ),
            lambda: quarantine(
                scored.rejected, folder, "unscored_pairs", settings.seasons
            ),
        ],
    )
    summary_columns = [
        "name_key",
        "season",
        "player_id",
        "games",
        *CATEGORIES,
        "points",
    ]
    return read_seasons(spark, path, scored.accepted.select(*summary_columns).schema)


def season_table_by_name(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Join season totals to box scores on the non-unique ``name-team`` key and score the matches.

    Writes the table partitioned by season with all box-score columns and metrics, and quarantines
    rows with a missing key and matches that can't be scored.
    """
    archive = Archive.read(spark, data_dir, settings)
    return store_season_table_by_name(archive, resolve_output_dir(spark, output_dir))


def player_directory(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every player's ``name_team_season_pos`` display name as of their latest season."""
    return Archive.read(spark, data_dir, settings).directory
