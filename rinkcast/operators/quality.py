"""Data quality checks and profiling for the providers' raw data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    get,
    greatest,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from rinkcast.functions.metrics import metric_array, metric_digest, metric_name
from rinkcast.functions.sql_text import collection_literal
from rinkcast.functions.text import COUNT_OR_BLANK, is_blank, remap
from rinkcast.operators.arrays import explode_with_position
from rinkcast.operators.rows import union_by_name
from rinkcast.schemas import (
    ALL_SITUATIONS,
    BOX_COUNTS,
    BOX_LABELS,
    GAME_SITUATIONS,
    METRICS,
    SITUATIONS,
)

# Maximum combined rounding error of five values that are each rounded to two decimals.
ROUNDING_TOLERANCE = 0.025

_KLL_SIZE = 4096
_TASKS_PER_MERGE = 256

_NON_ADDITIVE_INDICES = [
    i
    for i, name in enumerate(METRICS)
    if name == "icetimerank" or name.endswith("percentage")
]


def find_invalid_player_seasons(stats: DataFrame) -> DataFrame:
    """Return player-seasons with duplicate, conflicting, missing or mislabelled rows."""
    labels = struct("player_name", "team", "pos", "games_played").alias("labels")
    distinct_rows = stats.groupBy(
        "player_id", "season", "situation", labels, metric_digest()
    ).count()
    situation_counts = [
        count_if(col("situation") == situation) for situation in SITUATIONS
    ]
    unknown_count = when(col("situation").isin(*SITUATIONS), 0).otherwise(col("count"))
    summary = distinct_rows.groupBy("player_id", "season").agg(
        F.sum("count").alias("n_rows"),
        (F.sum("count") - F.count("*")).alias("n_repeats"),
        sum((count > 1).cast("long") for count in situation_counts).alias(
            "n_conflicts"
        ),
        sum((count == 0).cast("long") for count in situation_counts).alias("n_missing"),
        F.sum(unknown_count).alias("n_unknown"),
        count_distinct("labels").alias("n_variants"),
    )
    max_error_count = greatest("n_repeats", "n_conflicts", "n_missing", "n_unknown")
    return summary.filter((max_error_count > 0) | (col("n_variants") > 1))


def find_mismatched_totals(pivoted: DataFrame) -> DataFrame:
    """Return additive metrics whose reported total isn't the sum of the four game situations."""
    totals = posexplode(f"metrics_{ALL_SITUATIONS}").alias("position", "reported")
    situation_sum = sum(
        get(f"metrics_{situation}", "position") for situation in GAME_SITUATIONS
    )
    return (
        pivoted.select("*", totals)
        .filter(~col("position").isin(_NON_ADDITIVE_INDICES))
        .withColumns({"metric": metric_name(col("position")), "summed": situation_sum})
        .filter(F.abs(col("reported") - col("summed")) > ROUNDING_TOLERANCE)
        .select("player_id", "season", "metric", "reported", "summed")
    )


def find_invalid_cells(cells: DataFrame) -> DataFrame:
    """Return box-score cells that are blank or hold a non-integer value in a count column."""
    column_names = [*BOX_LABELS, *BOX_COUNTS]
    position, cell = col("position"), col("cell")
    problem = when(is_blank(cell), "missing").when(
        (position >= len(BOX_LABELS)) & ~cell.rlike(COUNT_OR_BLANK), "not_integer"
    )
    return (
        cells.select("*", posexplode(array(*column_names)).alias("position", "cell"))
        .select(
            "file_name",
            "line_no",
            (position + 1).alias("column_no"),
            get(lit(column_names), position).alias("column_name"),
            cell,
            problem.alias("problem"),
        )
        .dropna(subset="problem")
    )


def profile_metrics(stats: DataFrame) -> DataFrame:
    """Compute row, null and zero counts, min, max and mean per metric, season and situation."""
    value = col("value")
    return (
        explode_with_position(
            stats, metric_array(), "metric", "value", "season", "situation"
        )
        .groupBy("season", "situation", "metric")
        .agg(
            F.count("*").alias("n_rows"),
            count_if(value.isNull()).alias("n_null"),
            count_if(value == 0).alias("n_zero"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
            avg(value).alias("mean"),
        )
        .withColumn("metric", metric_name(col("metric")))
    )


def estimate_metric_quantiles(stats: DataFrame, n_bins: int) -> DataFrame:
    """Estimate equal-frequency bin boundaries per metric, typically within 0.1% rank error.

    Each task builds one KLL sketch per metric. Sketches are merged per batch of tasks and then
    per metric, so no single task has to hold the raw values or all of the sketches.
    """
    sketch_exprs = ", ".join(
        f"kll_sketch_agg_double({name}, {_KLL_SIZE})" for name in METRICS
    )
    merged_sketches = (
        stats.withColumn("part", expr(f"spark_partition_id() div {_TASKS_PER_MERGE}"))
        .groupBy("part")
        .agg(expr(f"array({sketch_exprs})").alias("sketches"))
        .select(posexplode("sketches").alias("metric", "sketch"))
        .groupBy("metric")
        .agg(kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"))
    )
    probabilities = collection_literal(
        [i / n_bins for i in range(1, n_bins)], "array<double>"
    )
    n_values = kll_sketch_get_n_double("sketch")
    quantiles = when(
        n_values > 0, kll_sketch_get_quantile_double("sketch", probabilities)
    )
    return (
        merged_sketches.select(
            "metric", n_values.alias("n_values"), quantiles.alias("cuts")
        )
        .select("*", posexplode("cuts").alias("position", "cut_value"))
        .select(
            metric_name(col("metric")).alias("metric"),
            (col("position") + 1).alias("cut_no"),
            "n_values",
            "cut_value",
        )
    )


def estimate_distinct_players(
    stats: DataFrame, team_aliases: Mapping[str, str]
) -> DataFrame:
    """Estimate distinct player id and name counts per franchise and overall, typically within 1%.

    A theta sketch keeps the smallest hashes, so duplicates and row order don't affect it.
    """
    # Sketches skip empty strings, so hash the names to count every non-null value.
    name_hash = when(isnotnull("player_name"), xxhash64("player_name"))
    sketch_inputs = {"n_players": col("player_id"), "n_names": name_hash}
    lg_nom_entries = 14
    team_sketches = stats.groupBy(remap(col("team"), team_aliases).alias("team")).agg(
        F.count("*").alias("n_rows"),
        *(
            theta_sketch_agg(value, lg_nom_entries).alias(name)
            for name, value in sketch_inputs.items()
        ),
    )
    overall_sketches = team_sketches.select(
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        *(theta_union_agg(name, lg_nom_entries).alias(name) for name in sketch_inputs),
    )
    scopes = {"team": team_sketches, "total": overall_sketches}
    sketches = union_by_name(
        df.withColumn("scope", lit(scope)) for scope, df in scopes.items()
    )
    estimates = [theta_sketch_estimate(name).alias(name) for name in sketch_inputs]
    return sketches.select("scope", "team", "n_rows", *estimates)
