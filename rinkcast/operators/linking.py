"""Link records from the two providers, which share no id, using a player-season fingerprint."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from rinkcast.operators.joins import join_null_safe, join_salted
from rinkcast.operators.rows import union_by_name
from rinkcast.schemas import LINE_KEY
from rinkcast.session import materialize

FINGERPRINT_COLUMNS = ("season", "player_name", "link_games", "link_shots", "link_hits")

# Maps each mismatch reason to the length of the shortest fingerprint prefix with no match.
_MISMATCHES = {"name": 2, "games": 3, "shots": 4, "hits": 5}


def fingerprint_stats(pivoted: DataFrame) -> DataFrame:
    """Add the ``FINGERPRINT_COLUMNS`` to pivoted statistics."""
    return pivoted.selectExpr(
        "*",
        "games_played AS link_games",
        "all_i_f_shotsongoal AS link_shots",
        "all_i_f_hits AS link_hits",
    )


def fingerprint_box(box: DataFrame) -> DataFrame:
    """Add the ``FINGERPRINT_COLUMNS`` to typed box scores."""
    return box.selectExpr(
        "*",
        "games AS link_games",
        "double(sog) AS link_shots",
        "double(hits) AS link_hits",
    )


def join_on_fingerprint(pivoted: DataFrame, box: DataFrame) -> DataFrame:
    """Inner join statistics to box scores on the fingerprint (null-safe, many-to-many)."""
    box_rows = fingerprint_box(box).withColumnsRenamed(
        {"team": "box_team", "pos": "box_pos"}
    )
    stats_renames = {"team": "stats_team", "pos": "stats_pos"}
    stats_rows = materialize(
        fingerprint_stats(pivoted).withColumnsRenamed(stats_renames)
    )
    return join_salted(
        box_rows,
        stats_rows,
        keys=FINGERPRINT_COLUMNS,
        spread=LINE_KEY,
        multiplying=True,
    )


def union_fingerprints(pivoted: DataFrame, box: DataFrame) -> DataFrame:
    """Union and materialize both providers' fingerprints, tagging each row with its ``side``."""
    stats_side = fingerprint_stats(pivoted).select(
        lit("stats").alias("side"), *FINGERPRINT_COLUMNS, "player_id"
    )
    box_side = fingerprint_box(box).select(
        lit("box").alias("side"), *FINGERPRINT_COLUMNS, "file_name", "line_no"
    )
    return materialize(union_by_name([stats_side, box_side]))


def _find_unmatched_keys(combined: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Return the values of ``keys`` that appear in only one provider."""
    is_stats = col("side") == "stats"
    groups = combined.groupBy(*keys).agg(
        (F.min(is_stats) == F.max(is_stats)).alias("alone")
    )
    return groups.filter("alone").select(*keys)


def _filter_by_fingerprints(combined: DataFrame, fingerprints: DataFrame) -> DataFrame:
    return join_salted(
        combined,
        fingerprints,
        keys=FINGERPRINT_COLUMNS,
        spread=["player_id", *LINE_KEY],
    )


def find_unlinked_rows(combined: DataFrame) -> DataFrame:
    """Return the rows of ``union_fingerprints`` that have no match in the other provider."""
    return _filter_by_fingerprints(
        combined, _find_unmatched_keys(combined, FINGERPRINT_COLUMNS)
    )


def explain_unlinked(combined: DataFrame) -> DataFrame:
    """Return unlinked rows with the first fingerprint field that failed to match as ``reason``."""
    *prefix_checks, (last_reason, _) = _MISMATCHES.items()
    explained = _find_unmatched_keys(combined, FINGERPRINT_COLUMNS).withColumn(
        "reason", lit(last_reason)
    )
    for reason, prefix_length in reversed(prefix_checks):
        keys = FINGERPRINT_COLUMNS[:prefix_length]
        unmatched = _find_unmatched_keys(combined, keys).withColumn(
            "earlier", lit(reason)
        )
        explained = join_null_safe(explained, unmatched, keys, "left").select(
            *FINGERPRINT_COLUMNS, coalesce("earlier", "reason").alias("reason")
        )
    return _filter_by_fingerprints(combined, explained)
