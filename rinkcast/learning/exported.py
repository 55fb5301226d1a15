"""Import and score models exported as table rows, which reference their features by name.

Unknown features and null numbers are treated as 0, and null lists as empty.
"""

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, floor, get, length, lit

from rinkcast.functions.paths import model_tags
from rinkcast.functions.sql_text import collection_literal
from rinkcast.learning.dataset import Dataset
from rinkcast.learning.learner import explode_predictions, with_predictions
from rinkcast.learning.neural_net import NetModel
from rinkcast.learning.shards import serialize_arrays, unpack
from rinkcast.operators.joins import MAX_BROADCAST_BYTES
from rinkcast.session import materialize
from rinkcast.settings import NEURAL_NETS

_MODEL_KEY_COLUMNS = ["model_path", "lookback", "family"]


class ExportedForest(NamedTuple):
    """A forest stored as flat node arrays, with the root index of each tree.

    A row goes to the first child if its feature is at most the threshold, otherwise to the second.
    Traversal stops at a node that points to itself.
    """

    roots: np.ndarray
    children: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the mean tree prediction for each row, or 0 if the forest is empty."""
        if not self.roots.size:
            return np.zeros(len(features))
        rows = np.arange(len(features))[:, None]
        nodes = np.tile(self.roots, (len(features), 1))
        while True:
            goes_right = features[rows, self.features[nodes]] > self.thresholds[nodes]
            next_nodes = self.children.ravel()[2 * nodes + goes_right]
            if (next_nodes == nodes).all():
                return (
                    self.values[nodes]
                    .mean(axis=1)
                    .clip(self.values.min(), self.values.max())
                )
            nodes = next_nodes


def _parse_net(exported: dict, slots: Mapping[str, int]) -> NetModel:
    units = [unit for unit in exported["units"] or [] if unit]
    weights = np.zeros((len(slots), len(units)))
    for i, unit in enumerate(units):
        for term in unit["terms"] or []:
            if term and term["feature"] in slots:
                weights[slots[term["feature"]], i] += term["weight"] or 0.0
    bias = np.array([unit["bias"] or 0.0 for unit in units])
    output_weights = np.array([unit["out_weight"] or 0.0 for unit in units])
    return NetModel(
        weights, bias, output_weights, np.array([exported["intercept"] or 0.0])
    )


def _parse_node(exported: dict, slots: Mapping[str, int]) -> tuple[int, float, float]:
    name = exported.get("feature")
    threshold = exported.get("threshold") or 0.0
    estimate = exported.get("estimate") or 0.0
    if name is None or name in slots:
        return slots.get(name, -1), threshold, estimate
    # An unknown feature is always 0, so every row takes the same branch.
    return 0, np.inf if threshold >= 0 else -np.inf, estimate


def _parse_forest(exported: dict, slots: Mapping[str, int]) -> ExportedForest:
    trees = [tree for tree in exported["trees"] or [] if tree]
    nodes = [_parse_node(node or {}, slots) for tree in trees for node in tree]
    features, thresholds, values = np.reshape(nodes, (-1, 3)).T
    sizes = np.array([len(tree) for tree in trees], np.int64)
    roots = sizes.cumsum() - sizes
    node_ids = np.arange(len(nodes))[:, None]
    # 1-based heap layout: node n has children 2n and 2n + 1. A missing child ends the traversal.
    children = 2 * node_ids - roots.repeat(sizes)[:, None] + [1, 2]
    has_child = (children < sizes.cumsum().repeat(sizes)[:, None]) & (features >= 0)[
        :, None
    ]
    children = np.where(has_child, children, node_ids)
    return ExportedForest(
        roots, children, features.astype(np.int32), thresholds, values
    )


def filter_valid_models(exported: DataFrame) -> DataFrame:
    """Add ``lookback`` and ``family`` from each model's path, dropping paths that don't match."""
    return exported.withColumns(model_tags(col("model_path"))).dropna(subset="family")


def import_models(exported: DataFrame, datasets: Mapping[int, Dataset]) -> DataFrame:
    """Convert valid models to serialized arrays aligned with their lookback's features."""
    feature_names = {
        lookback: dataset.feature_names for lookback, dataset in datasets.items()
    }

    def serialize_models(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_indices = {
            key: {name: i for i, name in enumerate(names)}
            for key, names in feature_names.items()
        }
        for row in (
            batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)
        ):
            (model,) = row.to_pylist()
            parse_model = (
                _parse_net if model["family"] == NEURAL_NETS else _parse_forest
            )
            payload = serialize_arrays(
                parse_model(model, feature_indices[model["lookback"]])
            )
            yield row.select(_MODEL_KEY_COLUMNS).append_column(
                "payload", pa.array([payload])
            )

    schema = "model_path string, lookback int, family string, payload binary"
    return materialize(
        filter_valid_models(exported).mapInArrow(serialize_models, schema)
    )


def split_into_broadcast_groups(
    models_df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> list[DataFrame]:
    """Split imported models by lookback and family into groups small enough to broadcast."""
    type_cols = ["lookback", "family"]
    sizes_df = models_df.select(
        *type_cols, "model_path", length("payload").alias("size")
    )
    running_bytes = F.sum("size").over(
        Window.partitionBy(*type_cols).orderBy("model_path")
    )
    grouped = sizes_df.withColumn("group", floor(running_bytes / max_bytes)).groupBy(
        *type_cols, "group"
    )
    groups = grouped.agg(collect_list("model_path").alias("paths")).collect()
    return [models_df.filter(col("model_path").isin(group.paths)) for group in groups]


def score_group(group_df: DataFrame, datasets: Mapping[int, Dataset]) -> DataFrame:
    """Return one ``prediction`` per model in a broadcast group and latest row of its lookback."""
    models = group_df.collect()
    lookback = models[0].lookback
    family = models[0].family
    model_cls = NetModel if family == NEURAL_NETS else ExportedForest
    model_arrays = [unpack(model.payload) for model in models]
    latest_df = datasets[lookback].latest
    scored_df = explode_predictions(
        with_predictions(
            latest_df,
            model_arrays,
            lambda arrays, matrix: model_cls(*arrays).predict(matrix),
        )
    )
    path = get(
        collection_literal([model.model_path for model in models], "array<string>"),
        "model",
    )
    metadata_cols = {
        "model_path": path,
        "lookback": lit(lookback),
        "family": lit(family),
    }
    return scored_df.withColumns(metadata_cols).drop("model")
