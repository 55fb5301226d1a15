"""Jobs that score and rank completed seasons."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, isnull, lit

from rinkcast.functions.scoring import weighted_sum
from rinkcast.operators import leagues, standings
from rinkcast.operators.ranking import top_per_group
from rinkcast.operators.seasons import (
    SEASON_COLUMNS,
    build_directory,
    display_name,
    score_seasons,
    with_display_name,
)
from rinkcast.plans.archive import Archive
from rinkcast.session import resolve_output_dir, materialize
from rinkcast.settings import ALL_ROUND_WEIGHTS, BOX_ONLY_TERMS, DEFAULTS, Settings
from rinkcast.sources.box_scores import cast_box_cells
from rinkcast.sources.store import quarantine
from rinkcast.sources.tables import read_table


def last_season_leaders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, count: int = 5
) -> DataFrame:
    """Return last season's top players by points. No other season is read."""
    archive = Archive.read(spark, data_dir, settings.since(settings.last_season))
    scored = archive.seasons.dropna(subset="points").select(
        "player_id", display_name(), "points"
    )
    return scored.orderBy(desc("points"), "player_id").limit(count)


def points_on_any_metric(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    weights: Mapping[str, float] = ALL_ROUND_WEIGHTS,
) -> DataFrame:
    """Score every player-season with custom weights on any metric in any situation.

    ``points`` is null if any weighted value is null, and ``n_missing`` counts those nulls.
    ``usual_points`` holds the score under ``settings.weights`` for comparison.
    """
    archive = Archive.read(
        spark, data_dir, replace(settings, weights=settings.weights | weights)
    )
    extra_metrics = [
        name for name in archive.settings.weights if name not in SEASON_COLUMNS
    ]
    seasons = score_seasons(
        archive.pivoted.accepted, archive.box, archive.settings, *extra_metrics
    ).accepted
    return seasons.select(
        "player_id",
        "season",
        F.round(weighted_sum(seasons, weights.items()), 2).alias("points"),
        sum((isnull(name).cast("int") for name in weights), lit(0)).alias("n_missing"),
        F.round(weighted_sum(seasons, settings.weights.items()), 2).alias(
            "usual_points"
        ),
    )


def league_points(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score player-seasons in each league whose rules are all valid; quarantine invalid rules."""
    rules = read_table(spark, data_dir, "scoring_rules")
    quarantine(
        leagues.find_invalid_rules(rules),
        resolve_output_dir(spark, output_dir),
        "league_rules",
    )
    return leagues.score_strictly(
        Archive.read(spark, data_dir, settings).seasons, rules
    )


def league_points_lenient(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score every player-season in every league using integer values, skipping invalid rules.

    Rows missing a value required by a league are quarantined.
    """
    seasons = materialize(Archive.read(spark, data_dir, settings).seasons)
    scored = leagues.score_leniently(
        seasons, read_table(spark, data_dir, "scoring_rules")
    )
    quarantine(
        scored.rejected, resolve_output_dir(spark, output_dir), "unscored_league_rows"
    )
    return scored.accepted


def league_leaders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, count: int = 5
) -> DataFrame:
    """Return the top players per league and season with their current display names."""
    seasons = materialize(Archive.read(spark, data_dir, settings).seasons)
    scored = leagues.score_strictly(
        seasons, read_table(spark, data_dir, "scoring_rules")
    )
    group_keys = ["league_id", "season"]
    order_by = [desc("points"), "player_id"]
    leaders = top_per_group(scored.dropna(subset="points"), order_by, group_keys, count)
    leaders = leaders.select(*group_keys, "place", "player_id", "points")
    return with_display_name(leaders, build_directory(seasons))


def prototype_box_points(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    terms: Sequence[tuple[str, float]] = BOX_ONLY_TERMS,
) -> DataFrame:
    """Score box-score lines with weighted ``terms``; quarantine lines missing a required count."""
    box_df = cast_box_cells(
        read_table(spark, data_dir, "box_scores"), settings.seasons
    ).accepted
    scored = leagues.score_box_lines(box_df, terms)
    quarantine(
        scored.rejected, resolve_output_dir(spark, output_dir), "unscored_box_lines"
    )
    return scored.accepted


def season_ranks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank each scored player-season within its season, position and franchise, and overall."""
    return standings.rank_player_seasons(
        Archive.read(spark, data_dir, settings).seasons
    )


def team_season_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return total points, median points and the top player per franchise and season."""
    return standings.team_totals(Archive.read(spark, data_dir, settings).seasons)


def scaled_season_points(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Scale each player-season to 82 games to adjust for shortened schedules and missed games."""
    return standings.scale_to_full_schedule(
        Archive.read(spark, data_dir, settings).seasons
    )


def team_stints(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split each player's career into stints of consecutive seasons with the same franchise."""
    return standings.stints(Archive.read(spark, data_dir, settings).seasons)


def approx_points_quantiles(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    percents: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute approximate percentiles of season points for each position."""
    return standings.points_quantiles(
        Archive.read(spark, data_dir, settings).seasons, percents
    )
