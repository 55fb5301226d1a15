"""Base tables shared by most jobs."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rinkcast.functions.metrics import in_seasons, metric_array
from rinkcast.operators.features import with_season_vector
from rinkcast.operators.histories import with_row_id
from rinkcast.operators.name_keys import score_seasons_by_name
from rinkcast.operators.pivot import pivot_totals, slim_stats
from rinkcast.operators.rows import Checked
from rinkcast.operators.seasons import build_directory, score_seasons
from rinkcast.session import materialize_as_parquet
from rinkcast.settings import DEFAULTS, Settings
from rinkcast.sources.box_scores import cast_box_cells
from rinkcast.sources.tables import read_table


@dataclass(frozen=True)
class Archive:
    """Typed data from both providers, and the tables derived from it for completed seasons.

    Each table is planned on first access, and Catalyst reads only the data a job uses.
    """

    all_stats: DataFrame
    all_box: DataFrame
    settings: Settings = DEFAULTS

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> "Archive":
        """Load the ``situation_stats`` and ``box_scores`` tables from ``data_dir``."""
        box_scores = cast_box_cells(
            read_table(spark, data_dir, "box_scores"), settings.seasons
        )
        stats = read_table(spark, data_dir, "situation_stats", settings.extra_metrics)
        return cls(stats, box_scores.accepted, settings)

    @cached_property
    def stats(self) -> DataFrame:
        """The statistics provider's rows, one per game situation."""
        return self.all_stats.filter(in_seasons(self.settings.seasons))

    @cached_property
    def box(self) -> DataFrame:
        """The box-score provider's valid rows."""
        return self.all_box.filter(in_seasons(self.settings.seasons))

    @cached_property
    def pivoted(self) -> Checked:
        """One row of totals per player-season, rejecting those with conflicting rows."""
        return pivot_totals(slim_stats(self.stats, self.settings), self.settings)

    @cached_property
    def scored(self) -> Checked:
        """Player-seasons matched across providers and scored, rejecting ambiguous matches."""
        return score_seasons(self.pivoted.accepted, self.box, self.settings)

    @cached_property
    def seasons(self) -> DataFrame:
        """The season table: player attributes, scoring categories and points."""
        return self.scored.accepted.drop("variant")

    def with_vectors(self, seasons: range) -> DataFrame:
        """Return the season table with the feature ``vector`` populated for ``seasons``."""
        return with_season_vector(
            self.scored.accepted, self.stats, seasons, self.settings.metrics
        )

    @cached_property
    def directory(self) -> DataFrame:
        """A lookup table of each player's current display name."""
        return build_directory(self.seasons)

    @cached_property
    def scored_by_name(self) -> Checked:
        """The name-keyed season table with a ``metrics`` array, rejecting unscored matches."""
        stats = self.stats.withColumn("metrics", metric_array(self.settings.metrics))
        pruned_stats = slim_stats(stats, self.settings)
        return score_seasons_by_name(
            pruned_stats, self.box, self.settings.weights, "metrics"
        )

    @cached_property
    def name_table(self) -> DataFrame:
        """The name-keyed season table materialized as Parquet, with a ``row_id`` per match."""
        return materialize_as_parquet(with_row_id(self.scored_by_name.accepted))
