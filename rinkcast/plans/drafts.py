"""Draft-day jobs for public rankings, drafters' own rankings and the forecast's draft board."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rinkcast.operators import drafts, ensembles
from rinkcast.operators.rows import union_by_name
from rinkcast.plans.archive import Archive
from rinkcast.session import resolve_output_dir
from rinkcast.settings import DEFAULTS, Settings
from rinkcast.sources.forecast_files import publish_draft_list
from rinkcast.sources.ranked_lists import (
    own_entries,
    public_entries,
    read_list_files,
    write_list_files,
)
from rinkcast.sources.tables import read_run, read_table


def _load_roster(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Load the season table for the last completed season only."""
    return Archive.read(spark, data_dir, settings.since(settings.last_season)).seasons


def parse_public_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rank, name, team and position from each line of the public lists."""
    return public_entries(read_table(spark, data_dir, "ranked_list_lines"))


def parse_own_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract name and team from the drafters' own lists, ranked by line order."""
    return own_entries(read_table(spark, data_dir, "ranked_list_lines"))


def rankings_from_folder(spark: SparkSession, lists_dir: str) -> DataFrame:
    """Read all ranked players from the public and drafters' own list files under ``lists_dir``."""
    lines = read_list_files(spark, lists_dir)
    entries_by_kind = {"public": public_entries(lines), "own": own_entries(lines)}
    entries = union_by_name(
        df.withColumn("list_kind", lit(kind)) for kind, df in entries_by_kind.items()
    )
    valid_entries = entries.dropna(subset="player_name")
    return valid_entries.select(
        "draft_id", "list_kind", "list_rank", "player_name", "team"
    )


def rankings_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the public and drafters' own lists to CSV and read them into one rankings table."""
    lists_dir = f"{resolve_output_dir(spark)}/lists"
    write_list_files(read_table(spark, data_dir, "ranked_list_lines"), lists_dir)
    return rankings_from_folder(spark, lists_dir)


def draft_board(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank last season's players by the current forecast and publish the ``name-team`` list."""
    forecasts = ensembles.compute_run_forecasts(
        read_run(spark, data_dir, settings.current_year)
    )
    board = drafts.build_board(forecasts, _load_roster(spark, data_dir, settings))
    publish_draft_list(board, resolve_output_dir(spark, output_dir))
    return board


def compare_draft_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each drafter's ranking with the public one, ignoring case and accents."""
    lines = read_table(spark, data_dir, "ranked_list_lines")
    return drafts.compare_lists(own_entries(lines), public_entries(lines))


def resolve_list_players(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add last season's player id and points to public entries resolved by name or team."""
    entries = parse_public_lists(spark, data_dir)
    roster = _load_roster(spark, data_dir, settings)
    return drafts.resolve_players(entries, roster, settings.team_aliases)


def public_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all public lists into one ranking by mean rank."""
    return drafts.build_consensus(parse_public_lists(spark, data_dir))


def underrated_players(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return players ranked higher by the current forecast than by the public lists."""
    forecast = ensembles.combine_run_predictions(
        read_run(spark, data_dir, settings.current_year)
    )
    return drafts.find_underrated_players(forecast, parse_public_lists(spark, data_dir))
