"""Audit record linkage coverage and data consistency between the two providers."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
)

from rinkcast.functions.text import remap
from rinkcast.operators.joins import join_null_safe, join_salted
from rinkcast.operators.linking import (
    FINGERPRINT_COLUMNS,
    fingerprint_box,
    fingerprint_stats,
)
from rinkcast.operators.rows import union_by_name
from rinkcast.schemas import LINE_KEY
from rinkcast.session import materialize

# Maps each box-score column to the equivalent expression over the pivoted statistics.
_SHARED_STATS = {
    "goals": "all_i_f_goals",
    "assists": "all_i_f_primaryassists + all_i_f_secondaryassists",
    "pim": "all_i_f_penalityminutes",
    "blocked_shots": "all_shotsblockedbyplayer",
}


def compute_link_coverage(
    stats: DataFrame, box: DataFrame, by_id: DataFrame, by_name: DataFrame
) -> DataFrame:
    """Compute, per season of ``stats``, the count and share of players in each season table."""
    sources = {"listed": stats, "by_fingerprint": by_id, "by_name": by_name}
    tagged = union_by_name(
        df.select("season", "player_id", lit(name).alias("source"))
        for name, df in sources.items()
    )
    players = tagged.groupBy("season", "player_id").agg(
        *(bool_or(col("source") == name).alias(name) for name in sources)
    )
    counts = players.groupBy("season").agg(
        count_if("listed").alias("n_players"),
        count_if("by_fingerprint").alias("n_by_fingerprint"),
        count_if("by_name").alias("n_by_name"),
        count_if(col("by_fingerprint") & col("by_name")).alias("n_both"),
    )
    return counts.join(box.groupBy("season").count(), "season", "left").select(
        "season",
        "n_players",
        coalesce("count", lit(0)).alias("n_box_lines"),
        "n_by_fingerprint",
        "n_by_name",
        "n_both",
        (col("n_by_fingerprint") / col("n_players")).alias("fingerprint_share"),
        (col("n_by_name") / col("n_players")).alias("name_share"),
    )


def find_discrepancies(
    pivoted: DataFrame, box: DataFrame, weights: Mapping[str, float]
) -> DataFrame:
    """Find the shared statistics on which the providers disagree for each linked pair.

    Distinct values are compared first, so rows that agree are never joined.
    """
    stats_values = expr(f"array({', '.join(_SHARED_STATS.values())})")
    box_values = array(*_SHARED_STATS).cast("array<double>")
    link_key = struct(*FINGERPRINT_COLUMNS).alias("link")
    stats_rows = materialize(
        fingerprint_stats(pivoted).select(
            link_key, stats_values.alias("stats"), "player_id"
        )
    )
    box_rows = materialize(
        fingerprint_box(box).select(link_key, box_values.alias("box"), *LINE_KEY)
    )
    comparisons = [
        struct(
            lit(category).alias("category"),
            col("stats")[index].alias("stats_value"),
            col("box")[index].alias("box_value"),
            lit(float(weights.get(category, 0))).alias("weight"),
        )
        for index, category in enumerate(_SHARED_STATS)
    ]
    join = partial(join_salted, multiplying=True)
    distinct_values = (
        stats_rows.drop("player_id").distinct(),
        box_rows.drop(*LINE_KEY).distinct(),
    )
    value_pairs = join(*distinct_values, keys=["link"], spread=["stats"])
    mismatches = materialize(
        value_pairs.select("*", inline(array(*comparisons))).filter(
            "stats_value != box_value"
        )
    )
    player_mismatches = materialize(
        join(stats_rows, mismatches, keys=["link", "stats"], spread=["player_id"])
    )
    return join(
        box_rows, player_mismatches, keys=["link", "box"], spread=LINE_KEY
    ).selectExpr(
        "player_id",
        "link.season",
        *LINE_KEY,
        "category",
        "stats_value",
        "box_value",
        "(stats_value - box_value) * weight AS points_effect",
    )


def find_team_mismatches(
    pivoted: DataFrame, box: DataFrame, aliases: Mapping[str, str]
) -> DataFrame:
    """Find team codes that still differ between linked rows after applying ``aliases``.

    ``share`` is the mismatch's fraction of all linked pairs with that box-score team code. Pair
    counts are computed by multiplying each side's row counts per fingerprint and team.
    """

    def count_by_team(df: DataFrame, side: str) -> DataFrame:
        team = remap(col("team"), aliases).alias(f"{side}_team")
        grouped = df.dropna(subset="team").groupBy(*FINGERPRINT_COLUMNS, team)
        return grouped.agg(count("*").alias(f"n_{side}"))

    sides = count_by_team(fingerprint_stats(pivoted), "stats"), count_by_team(
        fingerprint_box(box), "box"
    )
    pair_counts = materialize(
        join_null_safe(*sides, FINGERPRINT_COLUMNS)
        .groupBy("box_team", "stats_team")
        .agg(
            F.sum(col("n_stats") * col("n_box")).alias("n_pairs"),
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
        )
    )
    totals = pair_counts.groupBy("box_team").agg(F.sum("n_pairs").alias("total"))
    return (
        pair_counts.filter(col("box_team") != col("stats_team"))
        .join(totals, "box_team")
        .select(*pair_counts.columns, (col("n_pairs") / col("total")).alias("share"))
    )
