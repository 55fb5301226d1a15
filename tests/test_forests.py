"""Tests for trees with no depth limit: compare splits with brute force and validate the leaves."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from rinkcast.functions.splits import RandomSplit
from rinkcast.learning import branches, crown, cuts, groves
from rinkcast.learning.forest import RandomForest
from rinkcast.learning.shards import N_QUANTILES, TrainingData, serialize_arrays, unpack
from rinkcast.learning.waves import Wave, bootstrap_count
from tests.support import assert_rows, connect

DRAW = RandomSplit(3, held_out_share=0.0)


def split_squared_error(left_mask, weights, labels):
    children = [labels[mask].repeat(weights[mask]) for mask in (left_mask, ~left_mask)]
    return sum(child.var() * len(child) if len(child) else np.inf for child in children)


def test_histogram_split_matches_brute_force():
    rng = np.random.default_rng(7)
    edges = np.arange(N_QUANTILES - 1.0)[:, None].repeat(5, axis=1)
    for n_rows in (13, 40, 400) * 5:
        values = rng.integers(0, N_QUANTILES, (n_rows, 5)).astype(np.float32)
        weights, labels = rng.integers(1, 5, n_rows), rng.integers(
            0, cuts.LABEL_STEPS, n_rows
        )
        cells = cuts.to_cells(cuts.to_bins(values, edges))
        histogram = cuts.build_histogram(
            cells, np.arange(n_rows), weights * (labels + cuts.WEIGHT_UNIT)
        )
        cumulative = histogram.cumsum(axis=1)
        *left_sums, totals = zip(*cumulative[:, :, None])
        best_features = cuts.best_features_at_edges(left_sums, totals, np.array([1]))
        ((feature,), (threshold,)), _ = cuts.find_histogram_splits(
            best_features, cumulative[:, :, best_features], edges
        )
        min_error = min(
            split_squared_error(x <= edge, weights, labels)
            for x in values.T
            for edge in range(31)
        )
        assert split_squared_error(
            values[:, feature] <= threshold, weights, labels
        ) == pytest.approx(min_error)


@pytest.mark.parametrize("size", range(2, cuts.MAX_EXACT_SPLIT_ROWS + 1))
def test_exact_split_matches_brute_force(size):
    rng = np.random.default_rng(size)
    values = rng.integers(0, 6, (size, 20, 4)).astype(np.float32)
    weights = rng.integers(1, 5, (20, size))
    labels = np.sort(rng.normal(1e6, 1, (20, size)))
    values[:, 0] = 1
    splits = cuts.find_exact_splits(values, weights, labels, np.arange(20))
    assert splits.features[0] == -1
    for node in range(1, 20):
        columns, weights_and_labels = values[:, node].T, (weights[node], labels[node])
        min_error = min(
            split_squared_error(column <= value, *weights_and_labels)
            for column in columns
            for value in column
        )
        left_mask = columns[splits.features[node]] <= splits.thresholds[node]
        assert split_squared_error(left_mask, *weights_and_labels) == pytest.approx(
            min_error, rel=1e-3, abs=1e-9
        )


def test_ties_do_not_favour_the_first_features():
    values = np.float32([np.zeros((900, 9)), np.ones((900, 9))])
    ones = np.ones((900, 2))
    splits = cuts.find_exact_splits(values, ones, ones.cumsum(axis=1), np.arange(900))
    assert np.bincount(splits.features, minlength=9).max() < 250 and set(
        splits.thresholds
    ) == {0.5}


@pytest.fixture(scope="module")
def awkward(spark):
    """Yield random rows plus three clusters that can't be split at bin edges or need no split."""
    rng = np.random.default_rng(8)
    features = rng.normal(0, 1000, (1500, 2))
    labels = rng.normal(size=1500)
    features[:300] = 5000 + rng.permutation(300)[:, None] / 512
    features[300:600] = -5000
    features[600:900, 0], labels[600:900] = 9000, 0.3
    labels[:900] += np.repeat([20, -20, 60], 300)
    columns = {
        "example_id": rng.choice(2**31 - 1, 1500, replace=False),
        "label": labels,
    }
    table = pa.table(
        {**columns, "features": features.tolist(), "heap": np.arange(1500) // 300}
    )
    with TrainingData(spark.createDataFrame(table), 2, n_shards=3) as data:
        yield data


def test_nodes_split_until_labels_or_features_are_constant(awkward, monkeypatch):
    def collect_leaves(model):
        leaves_df = model.leaves(awkward.examples).withColumn(
            "n", bootstrap_count(DRAW, 3)
        )
        return leaves_df.toPandas().sort_values(
            ["tree", "example_id"], ignore_index=True
        )

    baseline = collect_leaves(*RandomForest(n_trees=3).fit(awkward, [DRAW]))
    in_bag = (
        baseline[baseline.n > 0]
        .assign(total=baseline.n * baseline.label)
        .groupby(["tree", "leaf"])
    )
    assert in_bag.ngroups == baseline.groupby(["tree", "leaf"]).ngroups
    assert in_bag.estimate.first().values == pytest.approx(
        in_bag.total.sum() / in_bag.n.sum()
    )
    assert in_bag.heap.mean()[in_bag.label.nunique() > 1].tolist() == [1] * 3

    # Force the large-data path: distributed top levels, multi-stage sums and partition replicas.
    for name, value in {"DENSE_ROWS": 100, "PART_WEIGHT": 600, "FAN_IN": 2}.items():
        monkeypatch.setattr(crown, name, value)
    monkeypatch.setattr("rinkcast.learning.groves.VALUES_PER_COPY", 300)
    distributed = collect_leaves(
        *RandomForest(n_trees=3, max_task_bytes=200 * 24).fit(awkward, [DRAW])
    )
    assert distributed.depth.equals(baseline.depth)
    in_pure_leaf = (baseline.heap != 1) & (baseline.n > 0)
    assert distributed.estimate[in_pure_leaf].equals(baseline.label[in_pure_leaf])
    assert distributed.estimate.values == pytest.approx(
        baseline.estimate.values, abs=1e-3
    )


def test_histograms_are_built_only_for_smaller_sibling_without_shuffling_rows(
    awkward, monkeypatch
):
    nodes_by_level = []
    count_level = crown.count_level

    def count_level_spy(groups, tree_batch, partial_trees, nodes):
        nodes_by_level.append(nodes)
        return count_level(groups, tree_batch, partial_trees, nodes)

    monkeypatch.setattr(crown, "count_level", count_level_spy)
    tree_batch = Wave.of(
        range(2), 2, [DRAW], awkward.label_summaries([DRAW]), awkward.feature_cuts()
    )
    top_levels, groups = crown.grow_crown(awkward, tree_batch, limit=1000)
    nodes = np.concatenate(nodes_by_level[1:])
    assert (top_levels.weights[nodes] <= top_levels.weights[nodes ^ 1]).all()
    assert not set(nodes) & set(nodes ^ 1)
    plan = groups._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("InMemoryTableScan")]


def test_multi_batch_forest_too_large_to_broadcast_gives_same_predictions(
    awkward, monkeypatch
):
    forest = RandomForest(n_trees=2)

    def fit_and_predict():
        models = forest.fit(awkward, [DRAW, RandomSplit(4)])
        scored_df = forest.predict(models, awkward.examples).select(
            "example_id", "predictions"
        )
        return [len(model.groves) for model in models], scored_df.collect()

    broadcast_batch_counts, broadcast_rows = fit_and_predict()
    monkeypatch.setattr("rinkcast.learning.forest.MAX_PLACES", 1)
    monkeypatch.setattr("rinkcast.learning.forest.MAX_BATCH_BYTES", 0)
    shuffle_batch_counts, shuffle_rows = fit_and_predict()
    assert (broadcast_batch_counts, shuffle_batch_counts) == ([1, 1], [2, 2])
    assert_rows(shuffle_rows, broadcast_rows)


def test_100_forests_train_in_one_batch(awkward):
    forest = RandomForest(n_trees=2)
    models = forest.fit(awkward, list(map(RandomSplit, range(100))))
    assert (
        len({tree_batch.path for model in models for tree_batch in model.groves}) == 1
    )
    predictions = np.stack(
        forest.predict(models, awkward.examples).toPandas().predictions
    )
    assert np.unique(predictions, axis=1).shape == (awkward.n_rows, 100)


def collect_predictions(forest, data):
    scored_df = forest.predict(forest.fit(data, [DRAW]), data.examples)
    return np.stack(scored_df.toPandas().sort_values("example_id").predictions)


def test_large_trees_shuffle_training_rows_in_multiple_rounds(
    spark, awkward, monkeypatch
):
    df_class, shuffles = type(awkward.shards), []
    repartition = df_class.repartitionById
    expected = collect_predictions(RandomForest(n_trees=8), awkward)

    def repartition_spy(df, n_partitions, partition_id_col):
        cleanup = spark.conf.get(
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
        )
        if df.dtypes == [("key", "bigint"), ("payload", "binary")]:
            shuffles.append((n_partitions, cleanup))
        return repartition(df, n_partitions, partition_id_col)

    monkeypatch.setattr(df_class, "repartitionById", repartition_spy)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    actual = collect_predictions(
        RandomForest(n_trees=8, max_task_bytes=1400 * 24), awkward
    )
    assert len(shuffles) > 1 and all(
        n_partitions <= 4 and cleanup == "true" for n_partitions, cleanup in shuffles
    )
    assert actual == pytest.approx(expected)


def test_large_tree_batch_caps_histogram_input_at_about_twice_the_data_size(
    spark, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)
    examples = spark.range(400_000).selectExpr(
        "id AS example_id", "array(0) features", "0D label"
    )
    with TrainingData(examples, 777) as data:
        n_trees = RandomForest()._wave_trees(data, 1)
    # A tree's bootstrap sample covers 63% of the rows; the smaller siblings hold up to half of it.
    assert n_trees * 0.63 / 2 * data.width <= 2 * data.row_bytes and 100 % n_trees == 0


def test_rows_are_shuffled_once_per_tree_group_and_groups_run_in_rounds(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    (model,) = RandomForest(n_trees=4).fit(awkward, [DRAW])
    df_class = type(awkward.shards)
    replication_factors = []
    repartition = df_class.repartitionById

    def repartition_spy(df, n_partitions, partition_id_col):
        blocks = df.where("part IS NULL").collect()
        replication_factors.append(
            sum(len(unpack(block.payload)[0]) for block in blocks) / awkward.n_rows
        )
        return repartition(df, n_partitions, partition_id_col)

    monkeypatch.setattr(df_class, "repartitionById", repartition_spy)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    single_group_rows = model.leaves(awkward.examples).collect()
    assert replication_factors == [1] and len(single_group_rows) == 4 * awkward.n_rows
    monkeypatch.setattr(groves, "BUNDLE_BYTES", 1)
    assert_rows(model.leaves(awkward.examples), single_group_rows)
    assert replication_factors == [1, 2, 2]


def test_subtree_reuses_histogram_slots_of_finished_nodes(monkeypatch):
    rng = np.random.default_rng(9)
    n_rows = 6000
    used_slots = []
    matrix = rng.random((n_rows, 6), np.float32)
    labels = np.sort(rng.random(n_rows))
    edges = np.float32(np.arange(1, N_QUANTILES) / N_QUANTILES)[:, None].repeat(
        6, axis=1
    )
    packed_stats = np.rint(labels * cuts.LABEL_STEPS) + cuts.WEIGHT_UNIT
    sample = branches._SampledRows(
        np.arange(n_rows), np.ones(n_rows), labels, packed_stats
    )
    grower = branches._BranchGrower(
        matrix, cuts.to_cells(cuts.to_bins(matrix, edges)), edges, sample
    )
    find_splits = grower._cuts_by_histogram

    def find_splits_spy(level, slots):
        used_slots.append(slots)
        return find_splits(level, slots)

    monkeypatch.setattr(grower, "_cuts_by_histogram", find_splits_spy)
    trees, _ = grower.grow(np.array([n_rows]), np.array([1]), 0.0)
    leaves, _ = trees.walk(matrix, sample.rows, np.zeros(n_rows, np.int32))
    assert (trees.values[leaves] == labels).all()
    assert np.concatenate(used_slots).max() < max(map(len, used_slots))


def test_keyed_shards_has_one_shard_per_partition(awkward):
    with TrainingData(awkward.examples, 2, n_shards=12) as data:
        partition_ids = data.keyed_shards().selectExpr("spark_partition_id()")
        assert_rows(partition_ids, [(partition_id,) for partition_id in range(12)])


def test_partition_assembly_peak_memory_is_below_twice_the_feature_size():
    matrix = np.random.default_rng(9).random((100, 500), np.float32)
    rows = np.arange(100)
    payloads = [serialize_arrays([matrix, rows / 2, rows, rows, rows])] * 50
    tracemalloc.start()
    features, _, _, row_indices, *_ = branches._assemble_partition(
        payloads, np.sort(matrix[:31], axis=0)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.array_equal(features[row_indices], np.tile(matrix, (50, 1)))
    assert row_indices.max() == 4999 and peak_bytes < 2 * features.nbytes
