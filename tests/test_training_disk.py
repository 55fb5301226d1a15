"""Tests for shuffle file and cache usage and cleanup during model training."""

from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from rinkcast.functions.splits import RandomSplit
from rinkcast.learning.dataset import Dataset
from rinkcast.learning.forest import RandomForest
from rinkcast.learning.grid import Member, ModelGrid
from rinkcast.learning.shards import TrainingData
from rinkcast.plans.archive import Archive
from rinkcast.plans.datasets import build_name_key_datasets
from rinkcast.session import run_concurrently
from tests.disk import list_shuffle_ids, find_leaked_shuffles

# The examples exceed the per-task size limit, forcing distributed training of the top tree levels.
LARGE_TREES = RandomForest(n_trees=2, max_task_bytes=200 * 24)


@pytest.fixture
def examples(spark):
    columns = (
        "id AS example_id",
        "array(sin(id), cos(id)) AS features",
        "sin(id) AS label",
    )
    return spark.range(0, 400, 1, 2).selectExpr(*columns)


def test_training_data_cleans_up_shuffle_files_on_exit(spark, examples):
    with TrainingData(examples, 2) as data:
        initial_shuffle_ids = list_shuffle_ids(spark)
        data.feature_summary()
        assert list_shuffle_ids(spark) - initial_shuffle_ids
    assert not find_leaked_shuffles(spark, initial_shuffle_ids)


def test_concurrent_large_forest_fits_run_one_shuffle_at_a_time(
    spark, examples, monkeypatch
):
    original_parquet = DataFrameWriter.parquet
    active_writers = []
    active_counts = []

    def parquet_spy(writer, *args, **kwargs):
        tracked_writers = (
            [writer] if {"gains", "threshold"} & set(writer._df.columns) else []
        )
        active_writers.extend(tracked_writers)
        active_counts.append(len(active_writers))
        original_parquet(writer, *args, **kwargs)
        if tracked_writers:
            active_writers.remove(writer)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    with TrainingData(examples, 2) as data:
        run_concurrently(
            spark,
            [partial(LARGE_TREES.fit, data, [RandomSplit(seed)]) for seed in range(2)],
        )
    assert max(active_counts) == 1


def test_name_key_datasets_do_not_leak_shuffle_files(spark, rough_dir, tmp_path):
    initial_shuffle_ids = list_shuffle_ids(spark)
    datasets = build_name_key_datasets(Archive.read(spark, rough_dir), str(tmp_path))
    assert datasets[1].examples.collect()
    assert not find_leaked_shuffles(spark, initial_shuffle_ids)


def test_large_forest_fit_leaves_no_additional_cached_rdds(spark, examples):
    with TrainingData(examples, 2) as data:
        data.feature_cuts()
        cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
        LARGE_TREES.fit(data, [RandomSplit(0)])
        assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_feature_cuts_cleans_up_partial_aggregate_shuffle_files(spark, examples):
    with TrainingData(examples, 2) as data:
        data.feature_summary()
        initial_shuffle_ids = list_shuffle_ids(spark)
        data.feature_cuts()
        assert not find_leaked_shuffles(spark, initial_shuffle_ids)


def test_overlapping_fits_share_cached_data_until_last_fit_completes(
    spark, examples, monkeypatch
):
    grid = ModelGrid(spark, "unused", {1: Dataset(["a", "b"], examples, examples)})
    calls = []

    def fake_fit_type(_, members, data, *args):
        if members[0].family == "random_forests":
            grid.fit([Member(1, "neural_nets", 0)])
        calls.append((data, data.shards.storageLevel.useMemory))
        return []

    monkeypatch.setattr(ModelGrid, "fit_type", fake_fit_type)
    grid.fit([Member(1, "random_forests", 0)])
    data = calls[0][0]
    assert calls == [(data, True)] * 2 and not data.shards.storageLevel.useMemory
