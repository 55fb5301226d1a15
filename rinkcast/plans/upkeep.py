"""Maintenance jobs for stored tables: provider corrections and the yearly season rollover."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.types import StructType

from rinkcast.functions.metrics import in_seasons
from rinkcast.operators import features, histories
from rinkcast.operators.arrays import columns_to_arrays
from rinkcast.operators.joins import broadcast_if_small
from rinkcast.operators.one_hot import ONE_HOT_COLUMNS, Vocabulary
from rinkcast.operators.pivot import (
    METRIC_ARRAYS,
    metric_array_layout,
    pivot_totals,
    slim_stats,
)
from rinkcast.operators.seasons import (
    build_directory,
    find_changed_points,
    display_name,
    score_seasons,
)
from rinkcast.operators.updates import (
    UPDATE_KEY,
    apply_updates,
    with_null_update_columns,
)
from rinkcast.plans.archive import Archive
from rinkcast.plans.datasets import PlayerPanel
from rinkcast.plans.seasons import read_season_table, store_season_table
from rinkcast.schemas import TABLE_SCHEMAS
from rinkcast.session import resolve_output_dir, materialize
from rinkcast.settings import DEFAULTS, Settings
from rinkcast.sources.store import (
    UpsertTable,
    current_partitions,
    read_seasons,
    replace_seasons,
)
from rinkcast.sources.tables import read_table

_STATISTICS_SCHEMA = (
    f"{TABLE_SCHEMAS['situation_stats']}, issued_at timestamp_ntz, update_id bigint"
)
_DIRECTORY_SCHEMA = "player_id bigint, last_season int, display_name string"
_EXAMPLE_COLUMNS = (*histories.SUMMARY_COLUMNS, *ONE_HOT_COLUMNS, *METRIC_ARRAYS)


def read_statistics(spark: SparkSession, path: str) -> DataFrame:
    """Read the season-partitioned statistics at ``path``, including each row's update metadata."""
    return read_seasons(spark, path, StructType.fromDDL(_STATISTICS_SCHEMA))


def merge_into(path: str, updates: DataFrame) -> None:
    """Upsert a batch of updates into the stored statistics, rewriting only the affected seasons."""
    affected_seasons = [
        row.season for row in updates.select("season").distinct().collect()
    ]
    existing = read_statistics(updates.sparkSession, path).filter(
        col("season").isin(affected_seasons)
    )
    replace_seasons(apply_updates(existing, updates), path)


def merge_stat_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the provider's corrections into the stored statistics and return the merged rows.

    The first run loads the archive, partitioned by season. The merge is idempotent.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/situation_stats"
    if not current_partitions(spark, path, ["season"]):
        replace_seasons(
            with_null_update_columns(read_table(spark, data_dir, "situation_stats")),
            path,
        )
    merge_into(path, read_table(spark, data_dir, "situation_updates"))
    attribute_columns = ["player_name", "team", "pos", "games_played"]
    metric_columns = [
        "icetime",
        "i_f_goals",
        "i_f_hits",
        "faceoffswon",
        "shotsblockedbyplayer",
    ]
    return read_statistics(spark, path).select(
        *UPDATE_KEY, *attribute_columns, *metric_columns, "update_id"
    )


def restate_season_points(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the scored player-seasons added, removed or changed by the provider's corrections.

    A player-season's score does not depend on other players' statistics, so only the corrected
    player-seasons are recomputed.
    """
    join_keys = ["player_id", "season"]
    archive = Archive.read(spark, data_dir, settings)
    updates = read_table(spark, data_dir, "situation_updates", settings.extra_metrics)
    updates = updates.filter(in_seasons(settings.seasons))
    corrected_keys = broadcast_if_small(updates.select(*join_keys).distinct())
    affected = slim_stats(archive.stats, settings).join(corrected_keys, join_keys)
    affected = materialize(affected.distinct())
    corrected = apply_updates(
        with_null_update_columns(affected), slim_stats(updates, settings)
    )
    old_scores, new_scores = (
        score_seasons(
            pivot_totals(stats, settings).accepted, archive.box, settings
        ).accepted
        for stats in (affected, corrected)
    )
    return find_changed_points(old_scores, new_scores)


@dataclass(frozen=True)
class SeasonStore:
    """Storage for the season table, player directory and training examples under one path.

    Each example is stored once for all of its lookbacks, with team and position as strings. A new
    team therefore adds a one-hot feature at encoding time without changing any stored file.
    """

    spark: SparkSession
    folder: str
    settings: Settings = DEFAULTS

    def add(self, archive: Archive) -> None:
        """Append the archive's seasons to the store.

        Each step overwrites only its own earlier output, so an interrupted run is safe to retry.
        """
        new_seasons = archive.settings.seasons
        store_season_table(archive, self.folder)
        labelled_seasons = range(new_seasons.start - 1, new_seasons.stop - 1)
        required_seasons = range(
            labelled_seasons.start - histories.MAX_LOOKBACK + 1, new_seasons.stop
        )
        season_table = self.seasons_with_metrics()
        examples = self._examples(
            season_table.filter(in_seasons(required_seasons))
        ).filter(in_seasons(labelled_seasons))
        # The examples are already evenly partitioned by player, and another shuffle would move
        # each season's data three times.
        replace_seasons(
            examples, f"{self.folder}/examples", labelled_seasons, rebalance=False
        )
        # Update the player directory last, so any season it references is complete in all tables.
        directory_entries = build_directory(
            self.seasons().filter(in_seasons(new_seasons))
        )
        self._directory.upsert(directory_entries)

    def last_added(self) -> int | None:
        """Return the latest season committed to all three tables."""
        return self.directory().select(F.max("last_season")).first()[0]

    def seasons(self) -> DataFrame:
        """Read the season table without its metrics."""
        return read_season_table(self.spark, self.folder)

    def seasons_with_metrics(self) -> DataFrame:
        """Read the season table with one array of metrics per situation."""
        wide_df = read_season_table(self.spark, self.folder, self.settings.metrics)
        return columns_to_arrays(wide_df, metric_array_layout(self.settings.metrics))

    def directory(self) -> DataFrame:
        """Read the player directory."""
        return self._directory.read()

    def examples(self) -> DataFrame:
        """Read the training examples. ``span`` is the number of lookbacks each one supports."""
        null_array = lit(None).cast("array<double>")
        template_df = self._examples(
            self.seasons().withColumns(dict.fromkeys(METRIC_ARRAYS, null_array))
        )
        return read_seasons(self.spark, f"{self.folder}/examples", template_df.schema)

    def training_sets(self) -> DataFrame:
        """Return the stored examples per lookback, with games and scoring categories."""
        return histories.summarize_examples(self.examples())

    def panel(self) -> PlayerPanel:
        """Return training examples and latest histories for forecasting, with all features."""
        lags = range(histories.MAX_LOOKBACK)
        vectors = {
            histories.lag_column_name("vector", lag): features.stored_vector(lag)
            for lag in lags
        }
        seasons = self.seasons_with_metrics().select("*", display_name())
        columns = _EXAMPLE_COLUMNS
        last_season = self.settings.last_season
        is_training = in_seasons(self.settings.training_seasons)
        latest_histories = histories.build_latest_histories(
            seasons, [*columns, "display_name"], last_season
        )
        return PlayerPanel(
            self.examples().filter(is_training).withColumns(vectors),
            latest_histories.withColumns(vectors),
            Vocabulary.fit(self.seasons().filter(is_training)),
            self.settings,
        )

    @property
    def _directory(self) -> UpsertTable:
        schema = StructType.fromDDL(_DIRECTORY_SCHEMA)
        return UpsertTable(
            self.spark, f"{self.folder}/directory", schema, ["player_id"]
        )

    @staticmethod
    def _examples(seasons: DataFrame) -> DataFrame:
        return histories.build_labelled_histories(seasons, _EXAMPLE_COLUMNS)


def season_rollover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add the latest completed season to the store and return each player's counts and status.

    Missing earlier seasons are backfilled first; those already stored are not rewritten.
    """
    store = SeasonStore(spark, resolve_output_dir(spark, output_dir), settings)
    last_season = settings.last_season
    last_added = store.last_added()
    backfill_settings = (
        settings if last_added is None else settings.since(last_added + 1)
    )
    if backfill_settings.first_season < last_season:
        store.add(
            Archive.read(
                spark, data_dir, replace(backfill_settings, current_year=last_season)
            )
        )
    store.add(Archive.read(spark, data_dir, settings.since(last_season)))

    season_counts = (
        store.seasons().groupBy("player_id").agg(count("*").alias("n_seasons"))
    )
    example_counts = (
        store.examples().groupBy("player_id").agg(F.sum("span").alias("n_examples"))
    )
    status = (
        when(col("last_season") != last_season, "kept")
        .when(col("n_seasons") == 1, "new")
        .otherwise("updated")
    )
    players = (
        store.directory()
        .join(season_counts, "player_id")
        .join(example_counts, "player_id", "left")
    )
    return players.fillna(0, "n_examples").select(
        "player_id", "display_name", "n_seasons", "n_examples", status.alias("status")
    )
