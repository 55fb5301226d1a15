"""Model inputs for each lookback: labelled training examples and latest histories for inference."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat

from rinkcast.functions.metrics import in_seasons
from rinkcast.functions.splits import example_id
from rinkcast.learning.dataset import Dataset
from rinkcast.operators import features, histories, name_keys
from rinkcast.operators.arrays import arrays_to_columns
from rinkcast.operators.histories import SUMMARY_COLUMNS, lag_column_name
from rinkcast.operators.one_hot import ONE_HOT_COLUMNS, Vocabulary
from rinkcast.operators.ordinal import CodeBook
from rinkcast.operators.seasons import display_name
from rinkcast.plans.archive import Archive
from rinkcast.schemas import BOX_COUNTS
from rinkcast.session import (
    WIDE_ROW_WRITE_OPTIONS,
    eager_shuffle_cleanup,
    materialize,
    run_concurrently,
    materialize_as_parquet,
)
from rinkcast.settings import LOOKBACKS, Settings

_KEYS = ("player_id", "season")


def _build_player_dataset(
    history_rows: DataFrame,
    latest_rows: DataFrame,
    feature_names: list[str],
    feature_vector: Column,
) -> Dataset:
    """Build training and inference rows from histories, using the latest season's display name."""
    feature_vector = feature_vector.alias("features")
    current_name = col(lag_column_name("display_name", 0)).alias("display_name")
    return Dataset(
        feature_names,
        history_rows.filter("label IS NOT NULL").select(
            *_KEYS, "span", example_id(*_KEYS), feature_vector, "label"
        ),
        latest_rows.select("player_id", current_name, feature_vector),
    )


def build_wide_careers(seasons: DataFrame, max_lookback: int) -> DataFrame:
    """Build labelled careers from scored seasons that have a feature ``vector``."""
    labelled = histories.with_label(seasons).select("*", display_name())
    columns = [*SUMMARY_COLUMNS, *ONE_HOT_COLUMNS, "display_name"]
    return histories.build_careers(labelled, columns, max_lookback)


def _fit_vocabulary(history_rows: DataFrame, seasons: range) -> Vocabulary:
    column_renames = {lag_column_name(name, 0): name for name in ONE_HOT_COLUMNS}
    return Vocabulary.fit(
        history_rows.filter(in_seasons(seasons)).withColumnsRenamed(column_renames)
    )


@dataclass(frozen=True)
class PlayerPanel:
    """Player histories with all features, their last-season subset and a one-hot vocabulary."""

    histories: DataFrame
    latest: DataFrame
    vocabulary: Vocabulary
    settings: Settings

    @classmethod
    def build(
        cls,
        archive: Archive,
        max_lookback: int = histories.MAX_LOOKBACK,
        latest_only: bool = False,
    ) -> "PlayerPanel":
        """Build player histories and fit the one-hot vocabulary on the training seasons.

        ``latest_only`` omits training examples and avoids shuffling older seasons' metrics.
        """
        settings = archive.settings
        required_seasons = (
            settings.seasons[-max_lookback:] if latest_only else settings.seasons
        )
        panel = cls.of_seasons(
            archive.with_vectors(required_seasons), settings, max_lookback
        )
        return replace(panel, histories=panel.latest) if latest_only else panel

    @classmethod
    def of_seasons(
        cls,
        seasons: DataFrame,
        settings: Settings,
        max_lookback: int = histories.MAX_LOOKBACK,
    ) -> "PlayerPanel":
        """Build a panel from scored seasons that have a feature ``vector``."""
        with eager_shuffle_cleanup(seasons.sparkSession):
            careers = materialize_as_parquet(
                build_wide_careers(seasons, max_lookback), WIDE_ROW_WRITE_OPTIONS
            )
        history_rows = histories.explode_careers(careers, max_lookback)
        latest_rows = history_rows.filter(f"season = {settings.last_season}")
        return cls(
            history_rows,
            latest_rows,
            _fit_vocabulary(history_rows, settings.training_seasons),
            settings,
        )

    def with_flags_of(self, seasons: range) -> "PlayerPanel":
        """Return a copy with the one-hot vocabulary of teams and positions refit on ``seasons``."""
        return replace(self, vocabulary=_fit_vocabulary(self.histories, seasons))

    def with_keys_as_features(
        self, season: bool = True, player_id: bool = True
    ) -> "PlayerPanel":
        """Return a copy that includes or excludes the season and player id as features."""
        settings = replace(
            self.settings, season_as_feature=season, id_as_feature=player_id
        )
        return replace(self, settings=settings)

    def example_counts(self) -> dict[int, int]:
        """Count the labelled examples for each lookback."""
        count_exprs = [
            f"count_if(label IS NOT NULL AND span >= {lookback})"
            for lookback in LOOKBACKS
        ]
        return dict(zip(LOOKBACKS, self.histories.selectExpr(*count_exprs).first()))

    def dataset(self, lookback: int) -> Dataset:
        """Build examples keyed by ``player_id`` and ``season``, and latest rows by ``player_id``."""
        season_feature_names = [
            *features.vector_names(self.settings.metrics),
            *self.vocabulary.names,
        ]
        feature_arrays = []
        for lag in range(lookback):
            feature_arrays += [
                lag_column_name("vector", lag),
                self.vocabulary.flags(suffix=lag_column_name("", lag)),
            ]
        feature_names = features.feature_names(season_feature_names, lookback)
        if self.settings.season_as_feature:
            feature_arrays.append(
                features.filled_array([f"season - {lag}" for lag in range(lookback)])
            )
            feature_names += features.feature_names(["season"], lookback)
        if self.settings.id_as_feature:
            feature_arrays.append(features.filled_array(["player_id"]))
            feature_names.append("player_id")
        history_rows, latest_rows = (
            df.filter(f"span >= {lookback}") for df in (self.histories, self.latest)
        )
        return _build_player_dataset(
            history_rows, latest_rows, feature_names, concat(*feature_arrays)
        )

    def datasets(self) -> Mapping[int, Dataset]:
        """Build a dataset per lookback, materializing the latest rows for repeated inference."""
        panel = replace(self, latest=materialize(self.latest))
        return {lookback: panel.dataset(lookback) for lookback in LOOKBACKS}


def build_summary_dataset(archive: Archive) -> Dataset:
    """Build a dataset of one-season histories, using only games and scoring categories."""
    vector = features.filled_array(SUMMARY_COLUMNS).alias("vector")
    seasons = histories.with_label(archive.seasons).select("*", vector, display_name())
    history_rows = materialize(
        histories.build_player_histories(seasons, ["vector", "display_name"], 1)
    )
    feature_names = features.feature_names(SUMMARY_COLUMNS, 1)
    latest_rows = history_rows.filter(f"season = {archive.settings.last_season}")
    return _build_player_dataset(
        history_rows, latest_rows, feature_names, col(lag_column_name("vector", 0))
    )


def _encode_seasons(archive: Archive, output_dir: str) -> tuple[DataFrame, list[str]]:
    """Return the name-keyed seasons with an ordinal-encoded ``vector``, and its column names."""
    metrics = archive.settings.metrics
    seasons = arrays_to_columns(archive.name_table, {"metrics": metrics})
    training_rows = seasons.filter(in_seasons(archive.settings.training_seasons))
    encoder = CodeBook.fit(
        training_rows, name_keys.TEXT_COLUMNS, (*BOX_COUNTS, *metrics)
    ).save(output_dir)
    passthrough_columns = ["name_key", "season", "points", "row_id"]
    encoded = encoder.encode(seasons, passthrough_columns).selectExpr(
        *passthrough_columns, "CAST(codes AS array<double>) AS vector"
    )
    return materialize_as_parquet(encoded), encoder.columns


def build_name_key_datasets(archive: Archive, output_dir: str) -> Mapping[int, Dataset]:
    """Build a dataset per lookback, keyed by ``name_key``, with ordinal-encoded features.

    A single encoder is fit on the training seasons and saved in ``output_dir``. Each season row is
    encoded once, before rows are joined into histories. The histories are materialized so that
    the joins' shuffle files are cleaned up before training needs the disk space.
    """
    spark = archive.stats.sparkSession
    last_season = archive.settings.last_season
    with eager_shuffle_cleanup(spark):
        encoded, columns = _encode_seasons(archive, output_dir)

    def build_dataset(lookback: int) -> Dataset:
        lags = range(lookback)
        feature_vector = concat(
            *(lag_column_name("vector", lag) for lag in lags)
        ).alias("features")
        id_column = example_id(
            "row_id", *(lag_column_name("row_id", lag) for lag in lags)
        )
        labelled_rows = histories.labelled_name_histories(
            encoded, ["vector", "row_id"], lookback
        )
        latest_rows = histories.latest_name_histories(
            encoded, ["vector"], lookback, last_season
        )
        return Dataset(
            features.feature_names(columns, lookback),
            materialize(labelled_rows.select(id_column, feature_vector, "label")),
            materialize(latest_rows.select("name_key", feature_vector)),
        )

    with eager_shuffle_cleanup(spark):
        datasets = run_concurrently(
            spark, [partial(build_dataset, lookback) for lookback in LOOKBACKS]
        )
    return dict(zip(LOOKBACKS, datasets))
