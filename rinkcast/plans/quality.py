"""Data quality and profiling jobs for raw provider data."""

from pyspark.sql import DataFrame, SparkSession

from rinkcast.functions.metrics import in_seasons, is_season_total
from rinkcast.operators import quality
from rinkcast.operators.pivot import pivot_metrics
from rinkcast.settings import DEFAULTS, Settings
from rinkcast.sources.box_scores import is_data_line
from rinkcast.sources.tables import read_table


def situation_row_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, conflicting, missing and mislabelled situation rows per player-season."""
    return quality.find_invalid_player_seasons(
        read_table(spark, data_dir, "situation_stats")
    )


def situation_totals_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the season totals that differ from the sum of the four game situations."""
    stats = read_table(spark, data_dir, "situation_stats").filter(
        in_seasons(settings.seasons)
    )
    return quality.find_mismatched_totals(pivot_metrics(stats).accepted)


def box_cell_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing or non-integer cells across all box-score files."""
    return quality.find_invalid_cells(
        read_table(spark, data_dir, "box_scores").filter(is_data_line())
    )


def metric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile metrics by season and situation to reveal missing values zero-filling would hide."""
    return quality.profile_metrics(read_table(spark, data_dir, "situation_stats"))


def approx_metric_bin_edges(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, n_bins: int = 32
) -> DataFrame:
    """Estimate quantile bin edges per season-total metric, a compact form of its ordinal codes."""
    stats = read_table(spark, data_dir, "situation_stats")
    totals = stats.filter(in_seasons(settings.seasons) & is_season_total())
    return quality.estimate_metric_quantiles(totals, n_bins)


def approx_distinct_players(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct player and name counts per franchise and for the whole archive."""
    stats = read_table(spark, data_dir, "situation_stats")
    return quality.estimate_distinct_players(stats, settings.team_aliases)
