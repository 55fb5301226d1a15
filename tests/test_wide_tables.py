"""Tests that wide tables are stored in a way that limits per-task memory use and I/O."""

from urllib.parse import urlparse

import pyarrow.parquet as pq

from rinkcast.operators.histories import SUMMARY_COLUMNS
from rinkcast.plans.archive import Archive
from rinkcast.plans.datasets import PlayerPanel
from rinkcast.plans.features import training_sets
from rinkcast.plans.upkeep import SeasonStore
from rinkcast.settings import DEFAULTS
from rinkcast.sources import store
from tests.support import newest


def test_player_histories_are_written_in_small_row_groups(spark):
    seasons_df = spark.range(4000, numPartitions=1).selectExpr(
        "id AS player_id",
        "2020 AS season",
        "'name' AS player_name",
        "'team' AS team",
        "'C' AS pos",
        *(f"1D AS {name}" for name in ("points", *SUMMARY_COLUMNS)),
        "transform(sequence(1, 750), at -> double(xxhash64(id, at))) AS vector",
    )
    (file_uri,) = PlayerPanel.of_seasons(
        seasons_df.coalesce(1), DEFAULTS
    ).histories.inputFiles()
    metadata = pq.read_metadata(urlparse(file_uri).path)
    row_group_sizes = [
        metadata.row_group(i).total_byte_size for i in range(metadata.num_row_groups)
    ]
    assert metadata.num_rows == 4000 and max(row_group_sizes) < 12 << 20


def test_examples_write_shuffles_once_before_feature_expansion(
    spark, rough_dir, tmp_path, monkeypatch
):
    plans_by_path = {}
    original_write_version = store.write_version

    def write_version_spy(spark, writer, path, *args):
        plans_by_path[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        return original_write_version(spark, writer, path, *args)

    monkeypatch.setattr(store, "write_version", write_version_spy)
    SeasonStore(spark, str(tmp_path)).add(Archive.read(spark, rough_dir))
    plan = plans_by_path[f"{tmp_path}/examples"]
    assert plan.count("Exchange") == 1 and "Exchange hashpartitioning(player_id" in plan


def test_training_sets_omit_dictionary_encoding_and_feature_column_statistics(
    spark, rough_dir, tmp_path
):
    training_sets(spark, rough_dir, str(tmp_path))
    footers = map(
        pq.read_metadata,
        newest(tmp_path / "training_sets/lookback_1").glob("*.parquet"),
    )
    row_group = next(footer for footer in footers if footer.num_rows).row_group(0)
    columns = [row_group.column(i) for i in range(row_group.num_columns)]
    assert len(columns) > 735 and not any(
        column.has_dictionary_page for column in columns
    )
    columns_with_stats = [
        column.path_in_schema
        for column in columns
        if column.statistics and column.statistics.min
    ]
    assert (
        {"player_id", "season"}
        <= set(columns_with_stats)
        <= {"player_id", "season", "label"}
    )
