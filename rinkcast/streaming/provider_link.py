"""Incremental record linkage between providers, regardless of which side's files arrive first.

A stream-stream join keeps all rows for a fingerprint in one state partition indefinitely, and hot
fingerprints can't be known in advance. Instead, the stream only deduplicates. New rows are stored
once, partitioned by season and batch, and each micro-batch is joined with the stored rows for its
seasons. That join counts rows per key and salts hot keys on whichever side is larger.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when
from pyspark.sql.types import StructType

from rinkcast.functions.metrics import in_seasons, is_season_total
from rinkcast.functions.paths import file_season
from rinkcast.operators.joins import join_salted
from rinkcast.operators.linking import (
    FINGERPRINT_COLUMNS,
    fingerprint_box,
    fingerprint_stats,
)
from rinkcast.operators.pivot import select_metrics
from rinkcast.operators.rows import union_by_name
from rinkcast.schemas import LINE_KEY
from rinkcast.session import resolve_output_dir
from rinkcast.settings import DEFAULTS, Settings
from rinkcast.sources.box_scores import cast_box_cells
from rinkcast.sources.store import current_partitions, read_folders, replace_partitions
from rinkcast.sources.tables import read_table
from rinkcast.streaming.inbox import (
    NUM_DELIVERIES,
    run_available_now,
    replay,
    read_inbox_stream,
)

_LINK_METRICS = ("i_f_shotsongoal", "i_f_hits")
_LINE_COLUMNS = (*LINE_KEY, "assists", "plus_minus")
_MATCH_COLUMNS = (
    "player_id",
    *LINE_KEY,
    "season",
    "player_name",
    "assists",
    "plus_minus",
)


def find_new_matches(arrivals_df: DataFrame, batch_id: int) -> DataFrame:
    """Return the cross-provider matches in which at least one row arrived in ``batch_id``.

    New player rows join to all box score lines; earlier player rows join only to new lines.
    """
    is_new = col("batch") == batch_id
    players = arrivals_df.dropna(subset="player_id")
    players = players.select(*FINGERPRINT_COLUMNS, "player_id", is_new.alias("new"))
    match_flags = when(is_new, lit([True, False])).otherwise(lit([True]))
    lines = arrivals_df.dropna(subset="line_no").select(
        *FINGERPRINT_COLUMNS, *_LINE_COLUMNS, explode(match_flags).alias("new")
    )
    join_keys = [*FINGERPRINT_COLUMNS, "new"]
    joined_df = join_salted(
        lines, players, keys=join_keys, spread=LINE_KEY, multiplying=True
    )
    return joined_df.select(*_MATCH_COLUMNS)


def stream_links(
    spark: SparkSession,
    stats_inbox: str,
    box_inbox: str,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append each player-to-box-score match once. A retried batch replaces its own partition."""
    totals = (
        read_inbox_stream(spark, stats_inbox, "situation_stats")
        .filter(is_season_total() & in_seasons(settings.seasons))
        .withColumnsRenamed({name: f"all_{name}" for name in _LINK_METRICS})
    )
    box_scores = cast_box_cells(
        read_inbox_stream(spark, box_inbox, "box_scores"), settings.seasons
    ).accepted
    players = fingerprint_stats(totals).select(*FINGERPRINT_COLUMNS, "player_id")
    union_df = union_by_name(
        [
            players,
            fingerprint_box(box_scores).select(*FINGERPRINT_COLUMNS, *_LINE_COLUMNS),
        ]
    )
    # Normalize -0.0 to 0.0, because the state store compares keys as bytes.
    normalized = {
        name: col(name) + 0.0 for name, dtype in union_df.dtypes if dtype == "double"
    }
    deduped_df = union_df.withColumns(normalized).dropDuplicates()
    path = f"{output_dir}/provider_links"
    partition_cols = ["season", "batch"]
    arrivals_path = f"{path}_arrivals"
    schema = StructType(list(deduped_df.schema)).add("batch", "long")

    def link_batch(batch_df: DataFrame, batch_id: int) -> None:
        replace_partitions(
            batch_df.withColumn("batch", lit(batch_id)), arrivals_path, partition_cols
        )
        partitions = current_partitions(spark, arrivals_path, partition_cols)
        affected_dirs = [
            part_dir
            for (season, _), part_dir in partitions.items()
            if (season, str(batch_id)) in partitions
        ]
        matches = find_new_matches(
            read_folders(spark, arrivals_path, affected_dirs, schema), batch_id
        )
        replace_partitions(matches.withColumn("batch", lit(batch_id)), path, ["batch"])

    run_available_now(spark, deduped_df.writeStream.foreachBatch(link_batch), path)
    link_dirs = current_partitions(spark, path, ["batch"]).values()
    return read_folders(
        spark, path, link_dirs, deduped_df.select(*_MATCH_COLUMNS).schema
    )


def stream_provider_link(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    num_deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Replay both archives into the link table: stats oldest first, box scores newest first."""
    output_dir = resolve_output_dir(spark)
    stats_df = select_metrics(
        read_table(spark, data_dir, "situation_stats"), _LINK_METRICS
    )
    stats_replay = replay(stats_df, col("season"), num_deliveries)
    newest_first = -file_season(col("file_name"))
    box_replay = replay(
        read_table(spark, data_dir, "box_scores"), newest_first, num_deliveries
    )
    for stats_inbox, box_inbox in zip(stats_replay, box_replay):
        links = stream_links(spark, stats_inbox, box_inbox, output_dir, settings)
    return links
