"""The season table, with one scored row per player and season, and the player directory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, lit, when

from rinkcast.functions.scoring import weighted_sum
from rinkcast.functions.sql_text import case_when, quoted
from rinkcast.functions.text import join_as_label, remap
from rinkcast.operators.joins import join_null_safe
from rinkcast.operators.linking import (
    FINGERPRINT_COLUMNS,
    fingerprint_box,
    fingerprint_stats,
)
from rinkcast.operators.rows import Checked, latest_per_key
from rinkcast.schemas import (
    BOX_CATEGORIES,
    CATEGORIES,
    METRIC_CATEGORIES,
    PLAYER_SEASON_COLUMNS,
)
from rinkcast.settings import Settings

SEASON_COLUMNS = (*PLAYER_SEASON_COLUMNS, *CATEGORIES, "points")

_AMBIGUITY_CHECKS = (
    ("count(*) > 1", "several_linked_variants"),
    ("bool_or(partners_differ)", "conflicting_box_rows"),
)


def _deduplicate_box_scores(box_scores: DataFrame) -> DataFrame:
    """Deduplicate box scores by fingerprint to prevent join fan-out, flagging any conflicts."""
    conflict_condition = " OR ".join(
        f"min({name}) != max({name}) OR count({name}) NOT IN (0, count(*))"
        for name in BOX_CATEGORIES
    )
    aggregates = [expr(f"max({name}) AS {name}") for name in BOX_CATEGORIES]
    grouped = fingerprint_box(box_scores).groupBy(*FINGERPRINT_COLUMNS)
    return grouped.agg(expr(conflict_condition).alias("partners_differ"), *aggregates)


def score_seasons(
    pivoted: DataFrame, box_scores: DataFrame, settings: Settings, *extra_columns: str
) -> Checked:
    """Join the providers' data and score each player-season that has exactly one match.

    Box-score rows with the same fingerprint and category values count as one match. A player-season
    that still has multiple matches is rejected. Accepted rows have ``SEASON_COLUMNS``, ``variant``
    and any weighted metrics listed in ``extra_columns``.
    """
    keys = ["player_id", "season"]
    source_columns = {name: name for name in ("variant", *BOX_CATEGORIES)}
    source_columns |= {
        name: f"all_{metric}" for name, metric in METRIC_CATEGORIES.items()
    }
    metrics = set(pivoted.columns) - {"variant", *PLAYER_SEASON_COLUMNS}
    source_columns |= {name: name for name in settings.weights if name in metrics}
    matched = (
        join_null_safe(
            fingerprint_stats(pivoted),
            _deduplicate_box_scores(box_scores),
            FINGERPRINT_COLUMNS,
        )
        .groupBy(*keys)
        .agg(
            case_when(_AMBIGUITY_CHECKS).alias("reason"),
            *(first(source).alias(name) for name, source in source_columns.items()),
        )
        .selectExpr(
            "*",
            *(f"variant.{name}" for name in PLAYER_SEASON_COLUMNS if name not in keys),
        )
    )
    scoring_inputs = matched.select(
        "games_played", *(name for name in source_columns if name != "variant")
    )
    scored = matched.withColumns(
        {
            "team": remap(col("team"), settings.team_aliases),
            "points": F.round(
                weighted_sum(scoring_inputs, settings.weights.items()), 2
            ),
        }
    )
    return Checked(
        scored, [*SEASON_COLUMNS, "variant", *map(quoted, extra_columns)], keys
    )


def find_changed_points(old_seasons: DataFrame, new_seasons: DataFrame) -> DataFrame:
    """Return player-seasons that were added or removed, or whose points changed."""
    keys = ["player_id", "season"]
    before = old_seasons.select(
        *keys, col("points").alias("old_points"), lit(True).alias("in_old")
    )
    after = new_seasons.select(
        *keys, col("points").alias("new_points"), lit(True).alias("in_new")
    )
    change_type = (
        when(col("in_old").isNull(), "added")
        .when(col("in_new").isNull(), "removed")
        .when(~col("old_points").eqNullSafe(col("new_points")), "changed")
    )
    joined = before.join(after, keys, "full")
    return joined.select(
        *keys, change_type.alias("change"), "old_points", "new_points"
    ).dropna(subset="change")


def display_name() -> Column:
    """Build a season row's display name. A player's latest season gives their current one."""
    return join_as_label("player_name", "team", "season", "pos").alias("display_name")


def to_directory_entries(players: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert a DataFrame with one row per player to directory entries."""
    return players.select(
        "player_id", col("season").alias("last_season"), display_name(), *extra_columns
    )


def build_directory(seasons: DataFrame) -> DataFrame:
    """Return each player's ``last_season`` and their ``display_name`` for that season."""
    player_attributes = seasons.select(
        "player_id", "season", "player_name", "team", "pos"
    )
    return to_directory_entries(
        latest_per_key(player_attributes, ["player_id"], ["season"])
    )


def with_display_name(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Add ``display_name`` after ``player_id``, dropping players missing from the directory."""
    columns = list(df.columns)
    columns.insert(columns.index("player_id") + 1, "display_name")
    display_names = directory.select("player_id", "display_name")
    return df.join(display_names, "player_id").select(*columns)
