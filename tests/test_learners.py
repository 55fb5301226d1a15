import subprocess
import sys
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, lit

from rinkcast.functions.splits import RandomSplit
from rinkcast.learning import grid, neural_net, shards
from rinkcast.learning.dataset import Dataset
from rinkcast.learning.descent import minimise
from rinkcast.learning.forest import RandomForest
from rinkcast.learning.neural_net import NeuralNet
from rinkcast.learning.shards import TrainingData, sum_by_key
from rinkcast.learning.spark_ml import Ridge, SparkRegressor
from rinkcast.plans.archive import Archive
from rinkcast.plans.datasets import PlayerPanel
from tests.support import sample_dir

_rng = np.random.default_rng(6)
N_ROWS, WIDTH = 4000, 8
IDS = _rng.choice(2**31 - 1, N_ROWS, replace=False)

# The label depends on the first two features only. The third has a much larger scale,
# and the last is constant.
FEATURES = _rng.normal(size=(N_ROWS, WIDTH)).round(2) * [1, 1, 1e5, 1, 1, 1, 1, 0] + 0.1
LABELS = (
    100 + 30 * FEATURES[:, 0] + 40 * np.abs(FEATURES[:, 1]) + _rng.normal(0, 5, N_ROWS)
)

PARAMETRIZE_LEARNERS = pytest.mark.parametrize(
    "learner", [NeuralNet(), RandomForest(n_trees=20)], ids=["net", "forest"]
)


def _examples(spark, labels=LABELS):
    n_rows = len(labels)
    features = pa.array(FEATURES[:n_rows].tolist(), pa.list_(pa.float64()))
    return spark.createDataFrame(
        pa.table({"example_id": IDS[:n_rows], "features": features, "label": labels})
    )


def _fit(learner, examples_df, *splits, **options):
    with TrainingData(examples_df, WIDTH, **options) as data:
        return learner.fit(data, splits)


def _predict(spark, learner, *models):
    """Return predictions for ``FEATURES`` as an array of shape (n_models, N_ROWS)."""
    scored_pdf = (
        learner.predict(models, _examples(spark)).toPandas().set_index("example_id")
    )
    return np.stack(scored_pdf.predictions[IDS].values).T


@PARAMETRIZE_LEARNERS
def test_learner_fits_nonlinear_signal_across_shards(spark, learner):
    splits = RandomSplit(1), RandomSplit(2)
    models = _fit(learner, _examples(spark), *splits, n_shards=8)
    predictions = _predict(spark, learner, *models)
    for split, predicted in zip(splits, predictions):
        held_out = split.holds_out(IDS)
        mae = np.abs(predicted - LABELS)[held_out].mean()
        assert mae < 0.35 * np.abs(LABELS[~held_out].mean() - LABELS[held_out]).mean()
    assert not np.allclose(*predictions)


@PARAMETRIZE_LEARNERS
def test_fit_is_independent_of_held_out_labels_and_partitioning(spark, learner):
    split = RandomSplit(3)
    corrupted_labels = np.where(split.holds_out(IDS), -1e6, LABELS)
    (baseline_model,) = _fit(learner, _examples(spark), split)
    (perturbed_model,) = _fit(
        learner, _examples(spark, corrupted_labels).repartition(3), split
    )
    expected, actual = _predict(spark, learner, baseline_model, perturbed_model)
    assert actual == pytest.approx(expected, abs=1e-6)


@PARAMETRIZE_LEARNERS
@pytest.mark.parametrize(
    "labels", [[], [0.1], [0.1] * 50], ids=["none", "one", "equal"]
)
def test_predicts_mean_label_without_signal(spark, learner, labels):
    (model,) = _fit(
        learner, _examples(spark, np.array(labels)), RandomSplit(0, held_out_share=0.0)
    )
    assert set(*_predict(spark, learner, model)) == {0.1 if labels else 0.0}


@pytest.mark.parametrize(
    "make_learner",
    [
        NeuralNet,
        RandomForest,
        lambda: SparkRegressor(RandomForestRegressor(numTrees=3)),
    ],
    ids=["net", "forest", "spark_ml"],
)
def test_save_load_round_trip_preserves_predictions(spark, tmp_path, make_learner):
    learner = make_learner()
    examples_df = _examples(spark, LABELS[:500])
    (model,) = _fit(learner, examples_df, RandomSplit(4))
    reloaded_model = learner.load(learner.save(model, str(tmp_path)), str(tmp_path))
    scored_pdf = learner.predict([model, reloaded_model], examples_df).toPandas()
    original_predictions, reloaded_predictions = np.stack(scored_pdf.predictions).T
    assert original_predictions == pytest.approx(reloaded_predictions, abs=1e-9)
    assert np.corrcoef(original_predictions, scored_pdf.label)[0, 1] > 0.6


@PARAMETRIZE_LEARNERS
def test_learner_unpickles_without_package_installed(learner):
    script = "import pickle, sys; sys.modules['rinkcast'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(learner), check=True
    )


@pytest.fixture(scope="module")
def full_width(spark):
    """Return the sample league's one-season dataset, which has hundreds of correlated features."""
    return PlayerPanel.build(
        Archive.read(spark, sample_dir("sf0.01")), max_lookback=1
    ).dataset(1)


def _fit_full_width(learner, dataset, n_shards):
    with TrainingData(dataset.examples, len(dataset.feature_names), n_shards) as data:
        return learner.fit(data, [RandomSplit(5)])[0]


def test_forest_is_independent_of_shard_count_and_task_memory_limit(spark, full_width):
    def fit_and_summarise(forest, n_shards):
        model = _fit_full_width(forest, full_width, n_shards)
        leaves_df = model.leaves(full_width.examples)
        leaves_df = leaves_df.select("tree", "example_id", "depth", "estimate")
        return sorted(leaves_df.collect()), model.importances(spark)

    expected_leaves, importances = fit_and_summarise(RandomForest(n_trees=20), 1)
    assert max(row.depth for row in expected_leaves) > 15
    for n_shards in (1, 2, 5):
        actual = fit_and_summarise(RandomForest(n_trees=20, max_task_bytes=1), n_shards)
        assert actual[0] == expected_leaves and actual[1] == pytest.approx(
            importances, abs=1e-4
        )


def test_net_is_independent_of_shard_count(full_width):
    features = np.stack(full_width.examples.toPandas().features)
    expected, actual = (
        _fit_full_width(NeuralNet(), full_width, n).predict(features) for n in (2, 8)
    )
    assert expected == pytest.approx(actual, abs=1e-6)


@pytest.fixture
def passes(monkeypatch):
    """Record the number of weight vectors evaluated in each neural net training pass."""
    trial_counts = []

    def sum_by_key_spy(table, n_shards, task, trials, *args):
        trial_counts.append(len(trials))
        return sum_by_key(table, n_shards, task, trials, *args)

    monkeypatch.setattr("rinkcast.learning.neural_net.sum_by_key", sum_by_key_spy)
    return trial_counts


def test_net_stops_early_when_loss_plateaus(spark, passes):
    _fit(NeuralNet(), _examples(spark), RandomSplit(6))
    assert 2 < len(passes) < 30


def test_multiple_trials_per_pass_reach_same_solution_in_fewer_passes():
    def run_optimiser(n_trials):
        optimiser = minimise(np.array([0.01, 0.02]), 99, 0.01, 2, n_trials)
        n_passes = 0
        trials = next(optimiser)
        try:
            while n_passes := n_passes + 1:
                trials = optimiser.send([(1 + 1e4 * x @ x, 2e4 * x) for x in trials])
        except StopIteration as stop:
            return stop.value.tolist(), n_passes

    (expected, serial_passes), (actual, batched_passes) = run_optimiser(
        1
    ), run_optimiser(3)
    assert actual == expected and batched_passes < serial_passes


def test_batches_share_training_passes_within_driver_memory_limit(
    spark, tmp_path, monkeypatch, passes
):
    examples_df = _examples(spark, LABELS[:400])
    net = NeuralNet(max_passes=3, n_trials=1)
    dataset = Dataset(list("abcdefgh"), examples_df, examples_df.drop("label"))
    members = grid.list_members({(1, "nets"): 6})
    # Limit each batch to two saved nets.
    monkeypatch.setattr(grid, "MAX_BATCH_BYTES", 20_000)

    def fit(room):
        monkeypatch.setattr(grid, "DRIVER_BYTES", room * net.state_bytes(WIDTH))
        model_grid = grid.ModelGrid(
            spark, f"{tmp_path}/{room}", {1: dataset}, {"nets": net}
        )
        batches = []
        model_grid.fit(members, then=batches.append)
        assert list(map(len, batches)) == [2, 2, 2]
        return sorted(model_grid.models(members).collect())

    assert fit(room=6) == fit(room=2)
    assert passes == [6] * 3 + [2] * 9


@pytest.mark.parametrize("finish", [None, np.negative])
@pytest.mark.parametrize("per_task", [1, 16])
def test_sum_by_key_when_shard_count_exceeds_per_task_limit(
    spark, monkeypatch, finish, per_task
):
    monkeypatch.setattr(shards, "_SHARDS_PER_TASK", per_task)
    with TrainingData(_examples(spark), WIDTH, n_shards=37) as data:
        assert data.n_shards > 32
        totals = sum_by_key(
            data.shards,
            data.n_shards,
            lambda shard, factor: [
                (0, shard.labels.sum() * factor),
                (7, np.full(2, len(shard.ids))),
            ],
            shared=2,
            finish=finish,
        )
    sign = -1 if finish else 1
    assert totals[0] == pytest.approx(sign * 2 * LABELS.sum())
    assert totals[7].tolist() == [sign * N_ROWS] * 2


@pytest.mark.parametrize("count", [1, 3, 300])
def test_ridge_matches_closed_form_solution(spark, count):
    learner = SparkRegressor(Ridge(0.01))
    inputs = FEATURES[:count, :-1]
    labels = LABELS[:count]
    std = inputs.std(axis=0) if count > 1 else 1
    scaled = (FEATURES[:500, :-1] - inputs.mean(axis=0)) / std
    train = scaled[:count]
    coefs = np.linalg.solve(
        train.T @ train + 0.01 * count * np.eye(WIDTH - 1), train.T @ labels
    )

    models = _fit(learner, _examples(spark, labels), RandomSplit(0, held_out_share=0.0))
    with_shifted_constant = concat(F.slice("features", 1, WIDTH - 1), array(lit(50.0)))
    scoring_df = _examples(spark, LABELS[:500]).withColumn(
        "features", with_shifted_constant
    )
    scored_pdf = (
        learner.predict(models, scoring_df)
        .toPandas()
        .set_index("example_id")
        .loc[IDS[:500]]
    )
    expected = scaled @ coefs + labels.mean()
    assert np.concatenate(scored_pdf.predictions.values) == pytest.approx(expected)


def test_chunked_gradient_uses_less_memory_than_shard_and_matches_unchunked(
    monkeypatch,
):
    rng = np.random.default_rng(9)
    width = 800
    split = RandomSplit(1)
    features = rng.random((20_000, width), np.float32)
    shard = shards.Shard(np.arange(len(features)), features, rng.random(len(features)))
    feature_stats = shards.FeatureSummary(np.full(width, 0.5), np.full(width, 0.3))
    label_stats = shards.LabelSummary(len(features), 0.5, 0.3, 0.0, 1.0)
    args = (
        100,
        feature_stats,
        [split],
        [label_stats],
        shard,
        [(0, NeuralNet()._initial(width, split))],
    )
    tracemalloc.start()
    chunked_total = sum(
        sums for _, sums in neural_net._compute_loss_and_gradients(*args)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < features.nbytes
    monkeypatch.setattr(neural_net, "CHUNK_VALUES", features.size)
    ((_, unchunked_total),) = neural_net._compute_loss_and_gradients(*args)
    np.testing.assert_allclose(chunked_total, unchunked_total, rtol=1e-9, atol=1e-9)
