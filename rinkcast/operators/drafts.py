"""Compare draft ranking lists with each other, the season table and the forecast."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    isnull,
    lit,
    struct,
    when,
)

from rinkcast.functions.scoring import rounded_desc
from rinkcast.functions.text import normalize_name, name_key, remap
from rinkcast.operators.joins import join_salted
from rinkcast.operators.ranking import Order, with_row_number
from rinkcast.operators.rows import union_by_name
from rinkcast.session import materialize


def _with_folded_name(df: DataFrame) -> DataFrame:
    valid_df = df.dropna(subset="player_name")
    return valid_df.withColumn("folded_name", normalize_name(col("player_name")))


def _consensus_order() -> Order:
    return ["mean_rank", desc("n_lists"), "folded_name"]


def build_board(forecasts: DataFrame, roster: DataFrame) -> DataFrame:
    """Rank players with a name and team in ``roster`` by forecast, overall and per position."""
    entry = name_key(col("player_name"), col("team")).alias("entry")
    players = roster.select("player_id", entry, "pos").dropna(subset="entry")
    board = players.join(forecasts.select("player_id", "forecast"), "player_id")
    order = [rounded_desc("forecast"), "player_id"]
    board = with_row_number(board, order, name="list_rank", start=1)
    return with_row_number(board, order, ["pos"], "pos_rank", start=1)


def compare_lists(own_lists: DataFrame, public_lists: DataFrame) -> DataFrame:
    """Compare each name's best rank on a draft's own and public lists.

    A positive ``rank_gap`` means the player ranks better on the own list.
    """
    entries = union_by_name(
        df.select("draft_id", "player_name", col("list_rank").alias(rank_col))
        for rank_col, df in (("own_rank", own_lists), ("public_rank", public_lists))
    )
    return (
        _with_folded_name(entries)
        .groupBy("draft_id", "folded_name")
        .agg(
            F.min("own_rank").alias("own_rank"),
            F.min("public_rank").alias("public_rank"),
        )
        .withColumn("rank_gap", col("public_rank") - col("own_rank"))
    )


def resolve_players(
    entries: DataFrame, roster: DataFrame, aliases: Mapping[str, str]
) -> DataFrame:
    """Match each entry to a ``roster`` player by name, disambiguating duplicate names by team.

    Candidates are pre-aggregated and each distinct name and team code is resolved once, so neither
    duplicate names nor a player who appears on every list cause join fan-out.
    """
    candidate = struct("player_id", "points")
    by_team = (
        _with_folded_name(roster)
        .groupBy("folded_name", "team")
        .agg(count("*").alias("n_on_team"), F.min(candidate).alias("on_team"))
    )
    by_name = by_team.groupBy("folded_name").agg(
        F.sum("n_on_team").alias("n_named"), F.min("on_team").alias("named")
    )
    entry_keys = ["draft_id", "line_no"]
    join_keys = ["player_name", "code"]
    valid_entries = entries.dropna(subset="player_name").withColumnRenamed(
        "team", "code"
    )
    valid_entries = materialize(valid_entries.select(*entry_keys, *join_keys))
    lookup_df = _with_folded_name(valid_entries.select(*join_keys).distinct())
    lookup_df = lookup_df.withColumn("team", remap(col("code"), aliases))
    lookup_df = lookup_df.join(by_name, "folded_name", "left")
    lookup_df = lookup_df.join(by_team, ["folded_name", "team"], "left")

    unique_by_name = col("n_named") == 1
    unique_by_team = col("n_on_team") == 1
    player = when(unique_by_name, col("named")).when(unique_by_team, col("on_team"))
    status = (
        when(unique_by_name, "name")
        .when(unique_by_team, "team")
        .when(isnull("n_named"), "unknown")
        .otherwise("ambiguous")
    )
    resolved = lookup_df.select(
        *join_keys,
        coalesce("n_named", lit(0)).alias("n_candidates"),
        status.alias("status"),
        player["player_id"].alias("player_id"),
        player["points"].alias("points"),
    )
    return join_salted(valid_entries, resolved, keys=join_keys, spread=entry_keys).drop(
        "code"
    )


def _aggregate_ranks(public_lists: DataFrame) -> DataFrame:
    per_draft = (
        _with_folded_name(public_lists)
        .groupBy("draft_id", "folded_name")
        .agg(F.min("list_rank").alias("list_rank"))
    )
    return per_draft.groupBy("folded_name").agg(
        count("*").alias("n_lists"),
        F.min("list_rank").alias("best_rank"),
        F.max("list_rank").alias("worst_rank"),
        avg("list_rank").alias("mean_rank"),
    )


def build_consensus(public_lists: DataFrame) -> DataFrame:
    """Build a consensus ranking from each name's mean rank on the public lists that include it."""
    return with_row_number(
        _aggregate_ranks(public_lists),
        _consensus_order(),
        name="consensus_rank",
        start=1,
    )


def find_underrated_players(forecast: DataFrame, public_lists: DataFrame) -> DataFrame:
    """Return players the forecast ranks above the consensus, ranking only names in both inputs."""
    sort_key = struct(
        -F.round("prediction", 6), "player_id", "player_name", "prediction"
    )
    best = (
        _with_folded_name(forecast)
        .groupBy("folded_name")
        .agg(F.min(sort_key).alias("best"))
    )
    matched = best.join(_aggregate_ranks(public_lists), "folded_name")
    matched = with_row_number(matched, ["best"], name="model_rank", start=1)
    matched = with_row_number(matched, _consensus_order(), name="public_rank", start=1)
    return matched.select(
        "folded_name",
        "best.player_id",
        "best.prediction",
        "mean_rank",
        "model_rank",
        "public_rank",
        (col("public_rank") - col("model_rank")).alias("rank_gap"),
    ).filter(col("rank_gap") > 0)
