"""Legacy player matching by name and team, with checks for missing and colliding keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    first,
    lit,
)

from rinkcast.functions.metrics import is_season_total
from rinkcast.functions.scoring import weighted_sum
from rinkcast.functions.text import name_key, remap
from rinkcast.operators.components import connected_components
from rinkcast.operators.joins import join_null_safe, join_salted
from rinkcast.operators.ranking import top_per_group
from rinkcast.operators.rows import Checked, first_null_reason, union_by_name
from rinkcast.schemas import (
    BOX_COUNTS,
    BOX_LABELS,
    METRIC_CATEGORIES,
    PLAYER_SEASON_COLUMNS,
)
from rinkcast.session import materialize
from rinkcast.settings import NAME_KEY_ALIASES

FACEOFFS = ("faceoffs_won", "faceoffs_lost")

# Player attribute columns in the name-keyed season table, in addition to the ``metrics`` array.
TEXT_COLUMNS = ("team", "pos")
COUNT_COLUMNS = (*BOX_COUNTS, *FACEOFFS)

_PAIR_KEY = ["name_key", "season"]


def _add_required_name_key(df: DataFrame) -> DataFrame:
    team = remap(col("team"), NAME_KEY_ALIASES)
    keyed = df.withColumns(
        {"team": team, "name_key": name_key(col("player_name"), team)}
    )
    return keyed.dropna(subset="name_key")


def keyless_rows(stats: DataFrame, box: DataFrame) -> DataFrame:
    """Return rows from either provider that can't be joined because the name or team is missing."""
    key_columns = ["season", "player_name", "team"]
    totals = stats.filter(is_season_total())
    combined = union_by_name(
        [
            totals.select(lit("stats").alias("side"), *key_columns, "player_id"),
            box.select(lit("box").alias("side"), *key_columns, "file_name", "line_no"),
        ]
    )
    return combined.withColumn("reason", first_null_reason(key_columns)).dropna(
        subset="reason"
    )


def _get_applicable_weights(
    stats: DataFrame, weights: Mapping[str, float]
) -> dict[str, float]:
    """Return the nonzero weights that refer to a known count or metric column."""
    metrics = (name for name, dtype in stats.dtypes if dtype == "double")
    known_columns = {*COUNT_COLUMNS, "games_played", *metrics}
    return {
        name: weight
        for name, weight in weights.items()
        if weight and name in known_columns
    }


def _deduplicate_totals(
    stats: DataFrame, terms: Mapping[str, float], *passthrough: str
) -> DataFrame:
    weighted_metrics = [
        name for name in terms if name not in (*COUNT_COLUMNS, "games_played")
    ]
    return (
        _add_required_name_key(stats.filter(is_season_total()))
        .groupBy("name_key", *PLAYER_SEASON_COLUMNS, "digest")
        .agg(
            *(
                first(METRIC_CATEGORIES[name]).try_cast("long").alias(name)
                for name in FACEOFFS
            ),
            *(
                first(col(name) - col(name) % 1).alias(name)
                for name in weighted_metrics
            ),
            *(first(name).alias(name) for name in passthrough),
        )
        .select(
            *_PAIR_KEY,
            "player_id",
            "games_played",
            *FACEOFFS,
            *weighted_metrics,
            *passthrough,
        )
    )


def _deduplicate_box_lines(box: DataFrame) -> DataFrame:
    return (
        _add_required_name_key(box)
        .selectExpr(*_PAIR_KEY, *BOX_LABELS, *BOX_COUNTS)
        .distinct()
    )


def score_seasons_by_name(
    stats: DataFrame, box: DataFrame, weights: Mapping[str, float], *passthrough: str
) -> Checked:
    """Join ``slim_stats`` totals to box scores on season and name key, and score each pair.

    Both sides are deduplicated before the join; keys that still repeat produce every combination.
    Faceoffs and weighted metrics are truncated to whole numbers, and pairs with a null in a
    weighted column are rejected. Accepted rows keep the ``passthrough`` columns.
    """
    terms = _get_applicable_weights(stats, weights)
    totals = _deduplicate_totals(stats, terms, *passthrough)
    box_rows = materialize(_deduplicate_box_lines(box))
    pairs = join_salted(
        box_rows, totals, keys=_PAIR_KEY, spread=box_rows.columns, multiplying=True
    )
    scored = pairs.withColumns(
        {
            "points": F.round(weighted_sum(pairs, terms.items()), 2),
            "reason": first_null_reason(terms),
        }
    )
    columns = [*_PAIR_KEY, "player_id", *BOX_LABELS, *COUNT_COLUMNS]
    return Checked(scored, [*columns, "points", *passthrough], columns)


def count_scored_pairs(
    stats: DataFrame, box: DataFrame, weights: Mapping[str, float]
) -> DataFrame:
    """Count the pairs ``score_seasons_by_name`` accepts per season total, without join fan-out."""
    terms = _get_applicable_weights(stats, weights)

    def filter_scorable(df: DataFrame) -> DataFrame:
        return df.dropna(subset=[name for name in terms if name in df.columns])

    box_counts = (
        filter_scorable(_deduplicate_box_lines(box))
        .groupBy(_PAIR_KEY)
        .agg(count("*").alias("n_pairs"))
    )
    return join_null_safe(
        filter_scorable(_deduplicate_totals(stats, terms)), box_counts, _PAIR_KEY
    )


def find_duplicate_keys(pair_counts: DataFrame) -> DataFrame:
    """Find name keys with multiple scored rows in a season and flag each season's most frequent."""
    duplicates = materialize(
        pair_counts.groupBy("season", "name_key")
        .agg(
            F.sum("n_pairs").alias("n_rows"),
            count_distinct("player_id").alias("n_players"),
        )
        .filter(col("n_rows") > 1)
    )
    most_frequent = top_per_group(
        duplicates, [desc("n_rows"), "name_key"], ["season"], 1
    )
    # Safe to broadcast: at most one row per season in the configured range.
    top_keys = broadcast(most_frequent.select("season", col("name_key").alias("top")))
    return duplicates.join(top_keys, "season").select(
        *duplicates.columns, (col("name_key") == col("top")).alias("most_frequent")
    )


def cluster_identities(stats: DataFrame) -> DataFrame:
    """Cluster player ids that are connected by shared name keys, directly or transitively."""
    player_keys = materialize(
        _add_required_name_key(stats).select("player_id", "name_key").distinct()
    )
    # Linking each player to the key's minimum player id connects them without generating all pairs.
    min_ids = player_keys.groupBy("name_key").agg(F.min("player_id").alias("owner"))
    edges = materialize(
        join_null_safe(player_keys, min_ids, ["name_key"]).select("player_id", "owner")
    )
    components = connected_components(edges).toDF("player_id", "root")
    players = (
        edges.groupBy("player_id")
        .agg(count_if(col("player_id") == col("owner")).alias("n_owned"))
        .join(components, "player_id", "left")
        .withColumn("cluster_id", coalesce("root", "player_id"))
    )
    cluster_sizes = players.groupBy("cluster_id").agg(
        count("*").alias("n_players"), F.sum("n_owned").alias("n_keys")
    )
    return join_null_safe(
        players.select("player_id", "cluster_id"), cluster_sizes, ["cluster_id"]
    )
