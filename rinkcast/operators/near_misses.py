"""Suggest fuzzy matches for rows left unmatched by the exact provider join.

Both searches use blocking to avoid comparing all rows that share a name or a stat line. Each
derives blocking keys that a near match is guaranteed to share, joins distinct values on those
keys, and computes distances only for the resulting candidates.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    length,
    levenshtein,
    sequence,
    struct,
    xxhash64,
)

from rinkcast.functions.text import normalize_name
from rinkcast.operators.joins import join_salted
from rinkcast.operators.linking import FINGERPRINT_COLUMNS
from rinkcast.schemas import LINE_KEY
from rinkcast.session import materialize

_LINK_COUNT_COLUMNS = ("link_games", "link_shots", "link_hits")


def _find_same_name_candidates(
    stats: DataFrame, box: DataFrame, max_distance: int
) -> DataFrame:
    """Find candidate pairs with the same name whose counts fall in the same or adjacent buckets."""
    bucket_width = 2 * max_distance + 1

    def get_bucket(side: str, column: str, offset: int = 0) -> Column:
        return floor((col(f"{side}.{column}") + offset) / bucket_width)

    for column in _LINK_COUNT_COLUMNS:
        buckets = sequence(
            get_bucket("stats", column, -max_distance),
            get_bucket("stats", column, max_distance),
        )
        stats = stats.withColumn(column, explode(buckets))
    box = box.withColumns(
        {column: get_bucket("box", column) for column in _LINK_COUNT_COLUMNS}
    )
    return stats.select("*", "stats.season", "stats.name").join(
        box.select("*", "box.season", "box.name"),
        ["season", "name", *_LINK_COUNT_COLUMNS],
    )


def _explode_name_segments(
    df: DataFrame, side: str, max_distance: int, segment_specs: list[tuple]
) -> DataFrame:
    """Generate one blocking key per row and segment spec, from the stat line and a name segment.

    A spec ``(length_delta, segment_index, offset)`` splits a name ``length_delta`` characters
    longer than this one into ``max_distance + 1`` segments. It selects the substring of this name
    at the position of segment ``segment_index``, shifted by ``offset`` characters.
    """
    name = col(f"{side}.name")
    spec_col = col("cut")
    target_length = length(name) + spec_col[0]
    segment_index = spec_col[1]
    start, end = (
        (target_length * boundary / (max_distance + 1)).cast("int")
        for boundary in (segment_index, segment_index + 1)
    )
    stat_columns = [f"{side}.{column}" for column in ("season", *_LINK_COUNT_COLUMNS)]
    segment = name.substr(start + spec_col[2] + 1, end - start)
    specs_array = expr(f"array({', '.join(f'array{spec}' for spec in segment_specs)})")
    return (
        df.withColumn("cut", explode(specs_array))
        .filter((target_length >= 0) & (start + spec_col[2] >= 0))
        .select(
            side,
            xxhash64(*stat_columns, target_length, segment_index, segment).alias("key"),
        )
    )


def _find_same_stats_candidates(
    stats: DataFrame, box: DataFrame, max_distance: int
) -> DataFrame:
    """Find candidate pairs with the same stat line whose names share a segment.

    Uses Pass-Join (Li et al., 2011): ``max_distance`` edits leave one of ``max_distance + 1``
    segments intact, with at most as many edits before it as there are segments before it, and
    likewise after it.
    """
    deltas = range(-max_distance, max_distance + 1)
    segment_indices = range(max_distance + 1)
    probe_specs = [
        (length_delta, segment_index, offset)
        for length_delta in deltas
        for segment_index in segment_indices
        for offset in deltas
        if abs(offset) <= segment_index
        and abs(length_delta + offset) <= max_distance - segment_index
    ]
    box_segments = _explode_name_segments(
        box, "box", max_distance, [(0, index, 0) for index in segment_indices]
    )
    return _explode_name_segments(stats, "stats", max_distance, probe_specs).join(
        box_segments, "key"
    )


def find_near_misses(
    unlinked: DataFrame, max_name_distance: int = 3, max_stat_distance: int = 2
) -> DataFrame:
    """Pair unlinked rows within a season that have similar names and equal counts, or vice versa.

    Names are normalized and compared by edit distance. Counts are compared by Manhattan distance.
    """
    counts = [
        col(column).cast("double").alias(column) for column in _LINK_COUNT_COLUMNS
    ]
    fingerprint = struct(
        "season", normalize_name(col("player_name")).alias("name"), *counts
    )
    normalized = materialize(
        unlinked.dropna(subset=FINGERPRINT_COLUMNS).withColumn("value", fingerprint)
    )
    stats_rows = normalized.filter(col("side") == "stats").select(
        col("value").alias("stats"), "player_id", col("player_name").alias("stats_name")
    )
    box_rows = normalized.filter(col("side") == "box").select(
        col("value").alias("box"), *LINE_KEY, col("player_name").alias("box_name")
    )
    stats = stats_rows.select("stats").distinct()
    box = box_rows.select("box").distinct()

    name_distance = levenshtein("stats.name", "box.name")
    stat_distance = sum(
        F.abs(col(f"stats.{column}") - col(f"box.{column}"))
        for column in _LINK_COUNT_COLUMNS
    )
    same_name = _find_same_name_candidates(stats, box, max_stat_distance).select(
        "stats", "box"
    )
    same_stats = _find_same_stats_candidates(stats, box, max_name_distance).select(
        "stats", "box"
    )
    near_matches = materialize(
        same_name.filter(stat_distance <= max_stat_distance)
        .union(same_stats.filter(name_distance <= max_name_distance))
        .distinct()
    )
    join = partial(join_salted, multiplying=True)
    matched_stats = materialize(
        join(stats_rows, near_matches, keys=["stats"], spread=stats_rows.columns)
    )
    return join(box_rows, matched_stats, keys=["box"], spread=LINE_KEY).select(
        "stats.season",
        "player_id",
        "stats_name",
        *LINE_KEY,
        "box_name",
        name_distance.alias("name_distance"),
        stat_distance.alias("stat_distance"),
    )
