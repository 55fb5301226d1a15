"""Regression neural networks with one hidden layer, which Spark ML lacks.

Each pass sums the loss and its gradient over all shards, and a quasi-Newton method takes one step
on that sum. Sharding therefore only affects the data layout: the steps are the same for any number
of shards, up to double-precision rounding.

All networks that fit in the driver memory budget share each pass. When one ends, the next starts.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from rinkcast.functions.splits import RandomSplit
from rinkcast.learning.descent import VECTORS_HELD, LossAndGradient, inner, minimise
from rinkcast.learning.learner import Learner, with_predictions
from rinkcast.learning.shards import (
    FeatureSummary,
    KeyedArrays,
    LabelSummary,
    Shard,
    TrainingData,
    serialize_arrays,
    sum_by_key,
    unpack,
)

_INITIAL_SCALE = 0.1

# Number of feature values that a task holds in double precision at a time.
CHUNK_VALUES = 1 << 20


class NetModel(NamedTuple):
    """A network with one ReLU hidden layer and a linear output."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    intercept: np.ndarray

    def activations(self, features: np.ndarray) -> np.ndarray:
        """Return the hidden layer activations for each row."""
        return np.maximum(features @ self.hidden_weights + self.hidden_bias, 0)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return one prediction per row."""
        return self.activations(features) @ self.output_weights + self.intercept


def _predict(arrays: tuple, features: np.ndarray) -> np.ndarray:
    return NetModel(*arrays).predict(features)


def _unflatten_weights(weights: np.ndarray, n_units: int) -> NetModel:
    """Return a network whose arrays are views into a flat weight vector."""
    hidden, bias, output, intercept = np.split(
        weights, [-2 * n_units - 1, -n_units - 1, -1]
    )
    return NetModel(hidden.reshape(-1, n_units), bias, output, intercept)


def _compute_loss_and_gradients(
    n_units: int,
    summary: FeatureSummary,
    draws: Sequence[RandomSplit],
    labels: Sequence[LabelSummary],
    shard: Shard,
    trials: Sequence[tuple[int, np.ndarray]],
) -> KeyedArrays:
    """Yield half the squared training error, followed by its gradient, per trial and chunk."""
    for chunk in shard.chunks(CHUNK_VALUES):
        standardized = summary.standardize(chunk.features)
        for trial_idx, (split_idx, weights) in enumerate(trials):
            train_mask = ~draws[split_idx].holds_out(chunk.ids)
            net = _unflatten_weights(weights, n_units)
            inputs = standardized[train_mask]
            hidden = net.activations(inputs)
            errors = hidden @ net.output_weights + net.intercept
            errors -= labels[split_idx].standardize(chunk.labels[train_mask])
            deltas = np.outer(errors, net.output_weights) * (hidden > 0)
            grads = NetModel(
                inputs.T @ deltas, deltas.sum(axis=0), errors @ hidden, errors.sum()
            )
            yield trial_idx, np.concatenate([errors @ errors / 2, *grads], axis=None)


@dataclass(frozen=True)
class NeuralNet(Learner):
    """Minimises squared error on standardised inputs and labels, plus an L2 weight penalty.

    The ``penalty`` scales with the square root of the number of non-constant features and inversely
    with the number of examples; 0 disables it. Training stops once ``patience`` steps together give
    a relative loss improvement below ``tolerance``. Standardisation is folded into the fitted
    weights, so they apply to raw features. ``n_trials`` and ``driver_bytes`` affect the number of
    passes, but not the fitted models.
    """

    hidden_units: int = 100
    max_passes: int = 1000
    penalty: float = 5.0
    tolerance: float = 0.04
    patience: int = 4
    n_trials: int = 3
    driver_bytes: int = 320 << 20

    def within(self, folder: str, driver_bytes: int) -> "NeuralNet":
        return replace(self, driver_bytes=min(driver_bytes, self.driver_bytes))

    def state_bytes(self, width: int) -> int:
        return VECTORS_HELD * self._n_weights(width) * np.float64().itemsize

    def fit_each(
        self, data: TrainingData, draws: Sequence[RandomSplit]
    ) -> Iterator[tuple[int, NetModel]]:
        summary = data.feature_summary()
        labels = data.label_summaries(draws)
        task = partial(
            _compute_loss_and_gradients, self.hidden_units, summary, draws, labels
        )
        l2_strength = self.penalty * math.sqrt(np.count_nonzero(summary.spread))
        optimizer_args = self.max_passes, self.tolerance, self.patience, self.n_trials
        max_concurrent = max(self.driver_bytes // self.state_bytes(data.width), 1)
        for idx in (idx for idx, stats in enumerate(labels) if not stats.spread):
            yield idx, self._unscaled(
                self._initial(data.width, draws[idx]), summary, labels[idx]
            )
        pending = (idx for idx, stats in enumerate(labels) if stats.spread)
        optimizers = {}
        candidates = {}
        while True:
            for idx in islice(pending, max_concurrent - len(optimizers)):
                optimizers[idx] = minimise(
                    self._initial(data.width, draws[idx]), *optimizer_args
                )
                candidates[idx] = next(optimizers[idx])
            if not optimizers:
                return
            for idx, trial_sums in self._measure(data, task, candidates).items():
                trials = zip(candidates.pop(idx), trial_sums)
                results = [
                    self._penalised(*trial, l2_strength, labels[idx].n_train)
                    for trial in trials
                ]
                try:
                    candidates[idx] = optimizers[idx].send(results)
                except StopIteration as stop:
                    del optimizers[idx]
                    yield idx, self._unscaled(stop.value, summary, labels[idx])

    def predict(self, models: Sequence[NetModel], rows: DataFrame) -> DataFrame:
        return with_predictions(rows, models, _predict)

    def save(self, model: NetModel, folder: str) -> bytes:
        return serialize_arrays(model)

    def load(self, payload: bytes, folder: str) -> NetModel:
        return NetModel(*unpack(payload))

    @staticmethod
    def _measure(
        data: TrainingData, task: partial, candidates: dict
    ) -> dict[int, list[np.ndarray]]:
        """Sum the loss and gradient for each network's candidate weights in a single pass."""
        trials = [
            (idx, weights) for idx, vectors in candidates.items() for weights in vectors
        ]
        n_bytes = sum(weights.nbytes for _, weights in trials)
        totals = sum_by_key(data.shards, data.n_shards, task, trials, None, n_bytes)
        sums = (totals[trial_idx] for trial_idx in range(len(trials)))
        return {
            idx: list(islice(sums, len(vectors))) for idx, vectors in candidates.items()
        }

    def _n_weights(self, width: int) -> int:
        return (width + 2) * self.hidden_units + 1

    def _initial(self, width: int, split: RandomSplit) -> np.ndarray:
        rng = np.random.default_rng(split.seed)
        weights = np.zeros(self._n_weights(width))
        net = _unflatten_weights(weights, self.hidden_units)
        for layer in (net.hidden_weights, net.output_weights):
            layer[:] = rng.normal(
                0, _INITIAL_SCALE / math.sqrt(len(layer)), layer.shape
            )
        return weights

    def _penalised(
        self, weights: np.ndarray, sums: np.ndarray, l2_strength: float, n_train: int
    ) -> LossAndGradient:
        """Return the regularised mean loss and gradient. Biases and intercept are not penalised."""
        l2_weights = weights.copy()
        net = _unflatten_weights(l2_weights, self.hidden_units)
        net.hidden_bias[:] = net.intercept[:] = 0
        loss = sums[0] + l2_strength * inner(l2_weights, l2_weights) / 2
        return loss / n_train, (sums[1:] + l2_strength * l2_weights) / n_train

    def _unscaled(
        self, weights: np.ndarray, summary: FeatureSummary, labels: LabelSummary
    ) -> NetModel:
        net = _unflatten_weights(weights, self.hidden_units)
        hidden_weights = net.hidden_weights * summary.scale[:, None]
        return NetModel(
            hidden_weights,
            net.hidden_bias - summary.mean @ hidden_weights,
            net.output_weights * labels.spread,
            net.intercept * labels.spread + labels.mean,
        )
