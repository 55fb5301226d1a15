"""Upsert updates from the statistics provider."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from rinkcast.operators.joins import broadcast_if_small, join_null_safe
from rinkcast.operators.rows import latest_per_key

UPDATE_KEY = ("player_id", "season", "situation")

# These columns determine the latest update for a key, regardless of arrival order.
UPDATE_ORDER = ("issued_at", "update_id")


def with_null_update_columns(stats: DataFrame) -> DataFrame:
    """Add null ``UPDATE_ORDER`` columns so archived statistics match the stored table's schema."""
    return stats.selectExpr(
        "*",
        "CAST(NULL AS timestamp_ntz) AS issued_at",
        "CAST(NULL AS bigint) AS update_id",
    )


def apply_updates(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest update for each key, replacing all existing rows with that key.

    Previously applied updates are compared with the new ones, so the operation is idempotent and
    independent of how updates are batched.
    """
    was_updated = isnotnull("update_id")
    all_updates = target.filter(was_updated).unionByName(updates.drop("received_at"))
    updated_keys = broadcast_if_small(updates.select(*UPDATE_KEY).distinct())
    unchanged_rows = join_null_safe(
        target.filter(~was_updated), updated_keys, UPDATE_KEY, "left_anti"
    )
    return unchanged_rows.unionByName(
        latest_per_key(all_updates, UPDATE_KEY, UPDATE_ORDER)
    )
