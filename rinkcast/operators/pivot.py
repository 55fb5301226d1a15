"""Pivot statistics from one row per game situation to one row per player-season.

Each pivoted row represents a *variant* of a player-season: a distinct combination of id, season,
name, team, position and games, stored both as columns and as the ``variant`` struct. Exact
duplicates are dropped and unknown situations are ignored. A variant with conflicting rows for the
same situation is rejected.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, coalesce, col, lit, struct

from rinkcast.functions.metrics import metric_array, metric_digest
from rinkcast.functions.sql_text import case_when, quoted
from rinkcast.operators.joins import broadcast_if_small
from rinkcast.operators.rows import Checked, union_by_name
from rinkcast.schemas import (
    ALL_SITUATIONS,
    METRIC_CATEGORIES,
    METRICS,
    PLAYER_SEASON_COLUMNS,
    SITUATIONS,
)
from rinkcast.settings import DEFAULTS, Settings

# Players with more statistics rows than this have mostly duplicates and are deduplicated first.
MAX_ROWS_PER_PLAYER = 1_000


def metric_array_layout(metrics: Sequence[str]) -> dict[str, list[str]]:
    """Map each situation's array column to the wide-format column names of its elements."""
    return {
        f"metrics_{name}": [f"{name}_{metric}" for metric in metrics]
        for name in SITUATIONS
    }


def wide_metric_names(metrics: Sequence[str]) -> list[str]:
    """Return the wide-format column names for every situation and metric."""
    return [name for names in metric_array_layout(metrics).values() for name in names]


METRIC_ARRAYS = metric_array_layout(METRICS)
WIDE_METRICS = wide_metric_names(METRICS)

# Metrics required for linking and scoring.
_KEY_METRICS = (
    "i_f_shotsongoal",
    "i_f_primaryassists",
    "i_f_secondaryassists",
    *METRIC_CATEGORIES.values(),
)


def _situation_value_expr(situation: str, column: str) -> str:
    return f"IF(situation = '{situation}', {column}, NULL)"


def _metric_array_exprs() -> dict[str, str]:
    return {
        f"metrics_{name}": _situation_value_expr(name, "metrics") for name in SITUATIONS
    }


def _first_non_null_aggs(exprs: Mapping[str, str]) -> list[Column]:
    return [
        F.expr(f"first({expr}) IGNORE NULLS").alias(name)
        for name, expr in exprs.items()
    ]


def _with_variant(df: DataFrame) -> DataFrame:
    filtered = df.filter(col("situation").isin(*SITUATIONS))
    return filtered.withColumn("variant", struct(*PLAYER_SEASON_COLUMNS))


def _get_scoring_columns(settings: Settings) -> dict[str, tuple[str, str]]:
    """Map each wide-format column used for linking or scoring to its situation and metric."""
    return {
        f"{situation}_{metric}": (situation, metric)
        for situation in SITUATIONS
        for metric in settings.metrics
        if f"{situation}_{metric}" in settings.weights
        or (situation == ALL_SITUATIONS and metric in _KEY_METRICS)
    }


def _pivot(df: DataFrame, exprs: Mapping[str, str]) -> Checked:
    digests = {name: _situation_value_expr(name, "digest") for name in SITUATIONS}
    conflict_reason = case_when(
        (f"min({digest}) != max({digest})", f"conflicting_rows:{name}")
        for name, digest in digests.items()
    )
    pivoted = (
        _with_variant(df)
        .groupBy("variant")
        .agg(conflict_reason.alias("reason"), *_first_non_null_aggs(exprs))
    )
    return Checked(
        pivoted, ["variant", "variant.*", *map(quoted, exprs)], ["variant.*"]
    )


def select_metrics(stats: DataFrame, metrics: Collection[str]) -> DataFrame:
    """Select the given ``metrics`` and all non-metric columns."""
    columns = [name for name in stats.columns if name in metrics or name not in METRICS]
    return stats.selectExpr(*columns)


def slim_stats(stats: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add a ``digest`` of the metrics, then drop those not needed for linking or scoring."""
    required = {
        *settings.weights,
        *(metric for _, metric in _get_scoring_columns(settings).values()),
    }
    with_digest = stats.withColumn("digest", metric_digest(settings.metrics))
    return with_digest.drop(
        *(metric for metric in settings.metrics if metric not in required)
    )


def pivot_totals(stats: DataFrame, settings: Settings = DEFAULTS) -> Checked:
    """Pivot ``slim_stats`` to the ``<situation>_<metric>`` columns used for linking and scoring."""
    scoring_columns = _get_scoring_columns(settings)
    return _pivot(
        stats,
        {
            name: _situation_value_expr(*source)
            for name, source in scoring_columns.items()
        },
    )


def pivot_metrics(stats: DataFrame, metrics: Sequence[str] = METRICS) -> Checked:
    """Pivot statistics to the ``metric_array_layout`` columns, with null for missing situations."""
    with_arrays = stats.withColumns(
        {"digest": metric_digest(metrics), "metrics": metric_array(metrics)}
    )
    return _pivot(with_arrays, _metric_array_exprs())


def totals_from_arrays(pivoted: DataFrame, settings: Settings) -> DataFrame:
    """Extract the ``pivot_totals`` columns from the accepted rows of ``pivot_metrics``."""
    metric_exprs = [
        f"metrics_{situation}[{settings.metrics.index(metric)}] AS {quoted(name)}"
        for name, (situation, metric) in _get_scoring_columns(settings).items()
    ]
    return pivoted.selectExpr("variant", *PLAYER_SEASON_COLUMNS, *metric_exprs)


def attach_metrics(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Replace each row's accepted ``variant`` with its ``METRIC_ARRAYS`` columns.

    Linking shuffles only a few columns. This join reuses the pivot's partitioning, so the bulk of
    the data is shuffled just once. Spark underestimates the size of array columns, so the merge
    hint is needed to prevent a broadcast.
    """
    arrays = pivot_metrics(stats).rows.selectExpr("variant", *METRIC_ARRAYS)
    return df.join(arrays.hint("merge"), "variant", "left").drop("variant")


def attach_metrics_by_player(
    df: DataFrame, stats: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Attach metric arrays like ``attach_metrics``, using a single shuffle on ``player_id``.

    Downstream per-player windows reuse this partitioning.
    """
    metric_rows = _with_variant(stats).withColumn("metrics", metric_array(metrics))
    metric_rows = metric_rows.select("player_id", "variant", "situation", "metrics")
    row_counts = stats.groupBy("player_id").count()
    hot_keys = broadcast_if_small(row_counts.filter(col("count") > MAX_ROWS_PER_PLAYER))
    if not hot_keys.isEmpty():
        hot_rows = metric_rows.join(hot_keys, "player_id", "left_semi")
        hot_rows = hot_rows.dropDuplicates(["variant", "situation"])
        hot_rows = hot_rows.join(df, "variant", "left_semi")
        metric_rows = metric_rows.join(hot_keys, "player_id", "left_anti").unionByName(
            hot_rows
        )
    payload_columns = [
        name for name in df.columns if name not in ("player_id", "variant")
    ]
    target_rows = df.select(
        "player_id", "variant", struct(*payload_columns).alias("wanted")
    )
    return (
        union_by_name([metric_rows, target_rows])
        .repartition("player_id")
        .groupBy("player_id", "variant")
        .agg(*_first_non_null_aggs({"wanted": "wanted", **_metric_array_exprs()}))
        .filter("wanted IS NOT NULL")
        .select("player_id", "wanted.*", *METRIC_ARRAYS)
    )


def fill_missing_situations(
    df: DataFrame, fill_value: float | None = None, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Fill missing situations with an array of ``fill_value``, so all arrays have equal length."""
    default_array = array_repeat(lit(fill_value).cast("double"), len(metrics))
    return df.withColumns(
        {name: coalesce(name, default_array) for name in METRIC_ARRAYS}
    )
