"""Jobs that build and encode feature tables for training and inference."""

from collections import Counter
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, posexplode, when

from rinkcast.functions.metrics import in_seasons, is_season_total
from rinkcast.functions.splits import (
    RandomSplit,
    derive_seed,
    example_id,
    held_out_flags,
)
from rinkcast.functions.sql_text import quoted
from rinkcast.operators import histories, name_keys
from rinkcast.operators.arrays import columns_to_arrays, arrays_to_columns
from rinkcast.operators.evaluation import metric_correlations
from rinkcast.operators.features import reorder_features
from rinkcast.operators.histories import lag_column_name
from rinkcast.operators.one_hot import ONE_HOT_COLUMNS, Vocabulary
from rinkcast.operators.ordinal import CodeBook
from rinkcast.operators.pivot import attach_metrics, wide_metric_names
from rinkcast.operators.rows import union_by_name
from rinkcast.plans.archive import Archive
from rinkcast.plans.datasets import PlayerPanel
from rinkcast.plans.seasons import (
    HISTORY_TABLES,
    read_downloads,
    read_season_table,
    restore_downloads,
    store_season_table,
)
from rinkcast.schemas import METRICS
from rinkcast.session import resolve_output_dir, materialize, run_concurrently
from rinkcast.settings import DEFAULTS, LATER_METRICS, LOOKBACKS, Settings
from rinkcast.sources.store import read_stored_table, replace_matrix, replace_table
from rinkcast.sources.tables import read_table

_NAME_SUMMARY_COLUMNS = ("games", "goals", "assists", "faceoffs_won")


def _make_unique_column_names(feature_names: Sequence[str]) -> list[str]:
    """Convert feature names to column names, adding a numeric suffix to duplicates.

    Names are compared case-insensitively because Spark can't write columns that differ only in
    case, such as the one-hot flags for ``KRV`` and ``Krv``.
    """
    name_counts = Counter()
    column_names = []
    for name in feature_names:
        name_counts[name.lower()] += 1
        column_names.append(
            name
            if name_counts[name.lower()] == 1
            else f"{name}_{name_counts[name.lower()]}"
        )
    return column_names


def write_lookbacks(panel: PlayerPanel, folder: str, labelled: bool) -> None:
    """Write ``<folder>/lookback_K`` for every lookback, with feature columns sorted by name."""

    def write_lookback(lookback: int) -> None:
        dataset = panel.dataset(lookback)
        df = dataset.examples if labelled else dataset.latest
        df = df.drop("span", "example_id", "display_name")
        index_by_name = {
            name: i
            for i, name in enumerate(_make_unique_column_names(dataset.feature_names))
        }
        feature_exprs = [
            f"features[{index_by_name[name]}] AS {quoted(name)}"
            for name in sorted(index_by_name)
        ]
        wide_df = df.selectExpr("* EXCEPT (features)", *feature_exprs)
        replace_matrix(
            wide_df, f"{folder}/lookback_{lookback}", df.drop("features").columns
        )

    run_concurrently(
        panel.histories.sparkSession,
        [partial(write_lookback, lookback) for lookback in LOOKBACKS],
    )


def training_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build player histories of one to three consecutive seasons, labelled with next-season points.

    Writes a table with all features for each lookback and returns games and scoring categories.
    """
    panel = PlayerPanel.build(Archive.read(spark, data_dir, settings))
    write_lookbacks(
        panel, f"{resolve_output_dir(spark, output_dir)}/training_sets", labelled=True
    )
    return histories.summarize_examples(panel.histories.filter("label IS NOT NULL"))


def inference_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build inference sets from the unlabelled histories ending at the last completed season.

    Writes each lookback's table with the columns of its training table, and returns games and
    scoring categories.
    """
    panel = PlayerPanel.build(Archive.read(spark, data_dir, settings), latest_only=True)
    write_lookbacks(
        panel, f"{resolve_output_dir(spark, output_dir)}/inference_sets", labelled=False
    )
    return histories.explode_lookbacks(panel.latest).selectExpr(
        "lookback", "player_id", *histories.summary_feature_exprs()
    )


def add_provider_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    metrics: Sequence[str] = LATER_METRICS,
) -> DataFrame:
    """Backfill additional ``metrics`` from a full download into the season and feature tables.

    Writes the season table and every lookback's training and inference set. Returns each new
    metric as an array over the five situations, null for seasons before it was introduced.
    """
    folder = resolve_output_dir(spark, output_dir)
    settings = settings.with_metrics(metrics)
    download_dirs = restore_downloads(spark, data_dir, HISTORY_TABLES)
    archive = read_downloads(spark, *download_dirs, folder, settings)

    def write_datasets() -> None:
        panel = PlayerPanel.build(archive)
        write_lookbacks(panel, f"{folder}/training_sets", labelled=True)
        write_lookbacks(panel, f"{folder}/inference_sets", labelled=False)

    run_concurrently(
        spark, [partial(store_season_table, archive, folder), write_datasets]
    )
    seasons = read_season_table(spark, folder, metrics)
    metric_arrays = columns_to_arrays(
        seasons, {metric: wide_metric_names([metric]) for metric in metrics}
    )
    return metric_arrays.select("player_id", "season", "points", *metrics)


def store_name_histories(
    archive: Archive, folder: str, combine: Callable[..., DataFrame]
) -> DataFrame:
    """Write name-keyed histories per lookback and return their union without the metric columns."""
    spark = archive.stats.sparkSession
    name_table = archive.name_table
    metrics = archive.settings.metrics
    columns = [*name_keys.TEXT_COLUMNS, *name_keys.COUNT_COLUMNS, "metrics"]

    def write_lookback(lookback: int) -> DataFrame:
        lags = range(lookback)
        path = f"{folder}/lookback_{lookback}"
        df = combine(name_table, columns, lookback).drop("row_id")
        array_layout = {
            lag_column_name("metrics", lag): [
                lag_column_name(name, lag) for name in metrics
            ]
            for lag in lags
        }
        replace_table(arrays_to_columns(df, array_layout), path)
        stored_df = read_stored_table(spark, path, df.drop(*array_layout).schema)
        return stored_df.withColumn("lookback", lit(lookback))

    return union_by_name(
        run_concurrently(
            spark, [partial(write_lookback, lookback) for lookback in LOOKBACKS]
        )
    )


def _name_summary_exprs() -> list[str]:
    lags = range(histories.MAX_LOOKBACK)
    column_names = [
        lag_column_name(column, lag) for lag in lags for column in _NAME_SUMMARY_COLUMNS
    ]
    return [f"bigint({name}) AS {name}" for name in column_names]


def training_sets_by_name(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build labelled histories by name-team key; duplicate keys fan out to every combination.

    Writes each lookback's table with all box-score columns and metrics per season.
    """
    name_histories = store_name_histories(
        Archive.read(spark, data_dir, settings),
        f"{resolve_output_dir(spark, output_dir)}/training_sets_by_name",
        histories.labelled_name_histories,
    )
    return name_histories.selectExpr(
        "lookback", "name_key", "season", *_name_summary_exprs(), "label"
    )


def inference_sets_by_name(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build inference sets from the latest name-keyed histories.

    Longer lookbacks also require the key to exist one season earlier. Writes each lookback's
    table with the features of its training table.
    """
    recent_settings = settings.since(settings.last_season - histories.MAX_LOOKBACK)
    name_histories = store_name_histories(
        Archive.read(spark, data_dir, recent_settings),
        f"{resolve_output_dir(spark, output_dir)}/inference_sets_by_name",
        partial(histories.latest_name_histories, last_season=settings.last_season),
    )
    return name_histories.selectExpr("lookback", "name_key", *_name_summary_exprs())


def one_hot_flags(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit and save a vocabulary on the training seasons, then one-hot encode team and position."""
    folder = resolve_output_dir(spark, output_dir)
    keys = ["player_id", "season"]
    seasons = Archive.read(spark, data_dir, settings).seasons
    df = materialize(seasons.select(*keys, *ONE_HOT_COLUMNS))
    Vocabulary.fit(df.filter(in_seasons(settings.training_seasons))).save(spark, folder)
    vocabulary = Vocabulary.load(spark, folder)
    active_flags = [
        vocabulary.set_flag(name).alias(f"{name}_flag") for name in ONE_HOT_COLUMNS
    ]
    return df.select(*keys, *active_flags, vocabulary.flags().alias("flags"))


def feature_vectors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the three-season feature matrix, with a feature array and a label per example.

    Features are sorted by name. The names are stored under ``feature_names`` in the metadata of
    the ``features`` column.
    """
    panel = PlayerPanel.build(Archive.read(spark, data_dir, settings))
    feature_names, examples, _ = panel.dataset(histories.MAX_LOOKBACK)
    return reorder_features(examples, feature_names, sorted(feature_names)).select(
        "player_id",
        "season",
        lit(len(feature_names)).alias("n_features"),
        col("features").alias(
            "features", metadata={"feature_names": sorted(feature_names)}
        ),
        "label",
    )


def _encode_totals(
    stats: DataFrame, fit_seasons: range, transform_seasons: range, folder: str
) -> DataFrame:
    """Fit and save a codebook on ``fit_seasons`` and encode the totals of ``transform_seasons``."""
    totals = stats.filter(is_season_total())
    column_groups = ONE_HOT_COLUMNS, ("games_played", *METRICS)
    codebook = CodeBook.fit(
        totals.filter(in_seasons(fit_seasons)), *column_groups
    ).save(folder)
    non_metric_columns = codebook.columns[: -len(METRICS)]
    encoded = codebook.encode(
        totals.filter(in_seasons(transform_seasons)),
        ["player_id", "season", "player_name"],
    )
    return encoded.select(
        "player_id",
        "season",
        when(isnotnull("player_name"), 0).cast("long").alias("player_name_code"),
        *(
            col("codes")[i].alias(f"{name}_code")
            for i, name in enumerate(non_metric_columns)
        ),
        F.slice("codes", len(non_metric_columns) + 1, len(METRICS)).alias(
            "metric_codes"
        ),
    )


def ordinal_codes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ordinal-encode each column of the season totals, mapping all non-null player names to 0."""
    stats = read_table(spark, data_dir, "situation_stats")
    return _encode_totals(
        stats, settings.seasons, settings.seasons, resolve_output_dir(spark, output_dir)
    )


def ordinal_codes_for_inference(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ordinal-encode the last season's totals with a codebook fitted on the earlier seasons."""
    stats = read_table(spark, data_dir, "situation_stats")
    folder = resolve_output_dir(spark, output_dir)
    return _encode_totals(
        stats, settings.training_seasons, settings.seasons[-1:], folder
    )


def holdout_splits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, replicas: int = 3
) -> DataFrame:
    """Hold out a different random 25% of the examples for each model replica."""
    seasons = Archive.read(spark, data_dir, settings).seasons
    keys = ["lookback", "player_id", "season"]
    examples = histories.explode_lookbacks(
        histories.build_labelled_histories(seasons, ["points"])
    )
    splits = [
        RandomSplit(derive_seed(settings.seed, replica)) for replica in range(replicas)
    ]
    return examples.select(*keys, example_id(*keys)).select(
        *keys, posexplode(held_out_flags(splits)).alias("replica", "held_out")
    )


def feature_label_correlation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the correlation of each of the 735 situation metrics with next-season points."""
    archive = Archive.read(spark, data_dir, settings)
    labels = histories.with_label(archive.scored.accepted).dropna(subset="label")
    return metric_correlations(attach_metrics(labels, archive.stats))


def history_attrition(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count players dropped per lookback and season, comparing performance with those retained."""
    seasons = Archive.read(spark, data_dir, settings).seasons
    return histories.summarize_attrition(seasons, settings.last_season)
