"""Score the season table using each league's scoring rules.

Rules are stored as rows, aggregated to one weight per league and category, and joined to the
unpivoted category values. As long as Spark broadcasts the rules, the season table keeps its
partitioning throughout.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    when,
)

from rinkcast.functions.scoring import weighted_sum
from rinkcast.operators.rows import Checked, first_null_reason
from rinkcast.schemas import CATEGORIES

_SCORE_KEY = ("league_id", "player_id", "season")


def _invalid_rule_reason() -> Column:
    return when(~col("category").isin(*CATEGORIES), "unknown_category").when(
        isnull("weight"), "missing_weight"
    )


def _apply_rules(seasons: DataFrame, rules: DataFrame, value: Column) -> DataFrame:
    """Compute ``n_rules`` and ``points`` per league and player-season.

    ``points`` is null if any weighted category has a null value.
    """
    weights = rules.groupBy("league_id", "category").agg(
        count("weight").alias("n_rules"), F.sum("weight").alias("weight")
    )
    # Unlike ``unpivot``, ``stack`` preserves the partitioning that the final aggregation needs.
    stack_args = ", ".join(f"'{name}', double({name})" for name in CATEGORIES)
    unpivoted = seasons.selectExpr(
        "player_id",
        "season",
        f"stack({len(CATEGORIES)}, {stack_args}) AS (category, value)",
    )
    total = F.round(coalesce(F.sum(col("weight") * value), lit(0.0)), 6)
    is_complete = bool_and(isnull("weight") | isnotnull("value"))
    return (
        unpivoted.join(weights, "category")
        .groupBy(*_SCORE_KEY)
        .agg(
            F.sum("n_rules").alias("n_rules"), when(is_complete, total).alias("points")
        )
    )


def find_invalid_rules(rules: DataFrame) -> DataFrame:
    """Return the invalid rules, each with a ``reason``."""
    return rules.withColumn("reason", _invalid_rule_reason()).dropna(subset="reason")


def score_strictly(seasons: DataFrame, rules: DataFrame) -> DataFrame:
    """Score each row for every league with no invalid rules. Duplicate rules are summed."""
    valid_rules = rules.join(
        find_invalid_rules(rules).select("league_id"), "league_id", "left_anti"
    )
    return _apply_rules(seasons, valid_rules, col("value")).drop("n_rules")


def score_leniently(seasons: DataFrame, rules: DataFrame) -> Checked:
    """Score each row for every league, skipping invalid and zero-weight rules.

    Values are truncated to integers. A row is rejected for a league if it has a null in a category
    used by one of that league's remaining rules.
    """
    is_applicable = _invalid_rule_reason().isNull() & (col("weight") != 0)
    # Keep skipped rules with a null weight, so a league with no applicable rules still scores 0.
    cleaned_rules = rules.select(
        "league_id",
        when(is_applicable, col("category")).otherwise(CATEGORIES[0]).alias("category"),
        when(is_applicable, col("weight")).alias("weight"),
    )
    scored = _apply_rules(seasons, cleaned_rules, col("value").try_cast("long"))
    reason = when(isnull("points"), "missing_value")
    return Checked(scored.withColumn("reason", reason), scored.columns, _SCORE_KEY)


def score_box_lines(box: DataFrame, terms: Sequence[tuple[str, float]]) -> Checked:
    """Compute points from box scores alone, rejecting rows with a null in any weighted column."""
    scored = box.withColumns(
        {
            "points": weighted_sum(box, terms),
            "reason": first_null_reason(name for name, _ in terms),
        }
    )
    id_columns = ["file_name", "line_no", "season", "player_name"]
    return Checked(scored, [*id_columns, "points"], box.columns)
