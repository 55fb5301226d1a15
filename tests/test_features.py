import bisect
import math
import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col

from rinkcast.functions.splits import RandomSplit, example_id
from rinkcast.operators.features import reorder_features
from rinkcast.operators.one_hot import Vocabulary
from rinkcast.plans import features
from tests.support import assert_rows, newest, sample_dir

_ENCODING_SCHEMA = "n int, word string, x double, y int"


def test_one_hot_encodes_unseen_and_null_values_as_zeros(spark, tmp_path):
    schema = "team string, pos string"
    train_df = spark.createDataFrame([("b", "C"), ("B", None)], schema)
    Vocabulary.fit(train_df).save(spark, str(tmp_path))
    vocabulary = Vocabulary.load(spark, str(tmp_path))
    assert vocabulary.names == ("pos_C", "team_B", "team_b")
    test_df = spark.createDataFrame([("B", "C"), ("new", None)], schema)
    encoded_df = test_df.select(vocabulary.set_flag("team"), vocabulary.flags())
    assert_rows(encoded_df, [("team_B", [1, 1, 0]), (None, [0, 0, 0])])


def test_features_are_reordered_by_name(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0],)], "features array<double>")
    assert_rows(reorder_features(df, "abc", "cxa"), [([3.0, 0.0, 1.0],)])


def test_stored_datasets_contain_feature_vectors_as_named_columns(spark, tmp_path):
    data_dir = sample_dir("sf0.001")
    features.training_sets(spark, data_dir, str(tmp_path))
    features.inference_sets(spark, data_dir, str(tmp_path))
    vectors_df = features.feature_vectors(spark, data_dir)
    feature_names = vectors_df.schema["features"].metadata["feature_names"]

    for lookback in (1, 2, 3):
        expected_features = [name for name in feature_names if int(name[-1]) < lookback]
        training = pq.read_table(
            newest(tmp_path / f"training_sets/lookback_{lookback}")
        )
        inference = pq.read_table(
            newest(tmp_path / f"inference_sets/lookback_{lookback}")
        )
        assert training.column_names == [
            "player_id",
            "season",
            "label",
            *expected_features,
        ]
        assert inference.column_names == ["player_id", *expected_features]
    stored_rows = [
        (*row[:3], list(row[3:])) for row in zip(*training.to_pydict().values())
    ]
    assert_rows(
        vectors_df.select("player_id", "season", "label", "features"), stored_rows
    )


def test_name_keyed_training_and_inference_sets_have_same_features(spark, tmp_path):
    features.training_sets_by_name(spark, sample_dir("sf0.001"), str(tmp_path))
    features.inference_sets_by_name(spark, sample_dir("sf0.001"), str(tmp_path))
    training_columns, inference_columns = (
        pq.read_table(newest(tmp_path / f"{kind}_sets_by_name/lookback_3")).column_names
        for kind in ("training", "inference")
    )
    assert [name for name in training_columns if name != "label"] == inference_columns
    assert {"gwg_lag2", "icetime_lag1", "pos_lag0"} <= set(inference_columns)
    assert not any(name.startswith("points") for name in inference_columns)


def test_replicas_use_independent_25_percent_holdouts(spark):
    splits = features.holdout_splits(spark, sample_dir("sf0.01")).toPandas()
    held_out = splits.pivot(
        index=["lookback", "season", "player_id"], columns="replica"
    )["held_out"]

    def assert_fraction(mask, fraction):
        assert abs(mask.sum() - len(mask) * fraction) <= 1 + 2 * math.sqrt(len(mask))

    for group_keys in (["lookback"], ["lookback", "season"]):
        for _, group in held_out.groupby(group_keys):
            for first, second in combinations(range(3), 2):
                assert_fraction(group[first], 1 / 4)
                assert_fraction(group[second], 1 / 4)
                assert_fraction(group[first] & group[second], 1 / 16)


def test_spark_and_numpy_hold_out_the_same_examples(spark):
    splits = [RandomSplit(seed) for seed in range(20)]
    held_out = array(*(split.holds_out(col("example_id")) for split in splits))
    rows = (
        spark.range(20_000)
        .select(example_id("id"))
        .select("example_id", held_out)
        .collect()
    )
    ids, spark_masks = (np.array(column) for column in zip(*rows))
    assert (
        spark_masks == np.column_stack([split.holds_out(ids) for split in splits])
    ).all()
    assert np.abs(np.corrcoef(spark_masks.T) - np.eye(len(splits))).max() < 0.04
