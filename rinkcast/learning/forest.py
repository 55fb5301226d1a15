"""Batched training of random forests with no limit on depth or leaf size.

Spark ML caps depth at 30, fits one forest per job and keeps it on the driver. Here, trees from
several forests are trained together in a batch (a ``Wave``). Nodes too large for one task are split
using histograms (``crown``), the remaining subtrees are built from their rows (``branches``), and
the tasks write the nodes directly to a table (``groves``).

Both methods choose the same splits, so the trees don't depend on the size or number of tasks.
"""

import json
import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
    zip_with,
)

from rinkcast.functions.splits import RandomSplit
from rinkcast.functions.sql_text import collection_literal
from rinkcast.learning import groves
from rinkcast.learning.branches import partition_branches, grow_branches
from rinkcast.learning.crown import Crown, grow_crown
from rinkcast.learning.cuts import MAX_TALLIES
from rinkcast.learning.groves import CROWN, TreeGroup, sum_tree_predictions
from rinkcast.learning.learner import MAX_BATCH_BYTES, Learner, with_predictions
from rinkcast.learning.shards import TrainingData, iter_rows, positions_by_key
from rinkcast.learning.waves import Wave
from rinkcast.operators.rows import union_by_name
from rinkcast.session import (
    WIDE_ROW_WRITE_OPTIONS,
    eager_shuffle_cleanup,
    resolve_output_dir,
    new_run_id,
    scratch_tables,
    large_shuffle_lock,
    materialize_as_parquet,
)

# Limits on the trees in a wave: (tree, row) pairs per row group, and total crown nodes.
MAX_PLACES = 1 << 22
MAX_CROWN_NODES = 1 << 21

# Shuffle budget: the larger of this many copies of the training data or this many parts per core.
# Concurrently trained forests with crowns shuffle one at a time to stay within it.
SHUFFLED_COPIES = 3
PARTS_PER_CORE = 2

# Each crown level shuffles one byte per feature for less than half of a tree's sampled rows, so
# this many trees shuffle less than one copy of the training data.
_CROWNS_PER_COPY = 9

# Below this weight, a node may have so few rows that it isn't split using its histogram.
_MIN_BRANCH_WEIGHT = 150


class Forest(NamedTuple):
    """A trained forest: the storage locations of its trees and the range of its training labels."""

    groves: Sequence[TreeGroup]
    n_trees: int
    lowest: float
    highest: float

    def leaves(self, df: DataFrame) -> DataFrame:
        """Return each row once per ``tree``, with leaf, depth and estimate replacing ``features``."""
        indexed_df = _store_with_row_ids(df)
        leaves_df = union_by_name(
            groves.find_leaves(group, indexed_df) for group in self.groves
        )
        return indexed_df.drop("features").join(leaves_df, "row").drop("row")

    def importances(self, spark: SparkSession) -> np.ndarray:
        """Return each feature's share of the squared error reduction, or zeros if there is none."""
        parts_df = union_by_name(group.parts(spark) for group in self.groves)
        gain_sums = (
            parts_df.select(posexplode("gains")).groupBy("pos").sum("col").toArrow()
        )
        gains = gain_sums.sort_by("pos")[1].to_numpy()
        return gains / (gains.sum() or 1.0)


def _store_with_row_ids(df: DataFrame) -> DataFrame:
    df = df.withColumn("features", col("features").cast("array<float>"))
    return materialize_as_parquet(
        df.withColumn("row", monotonically_increasing_id()), WIDE_ROW_WRITE_OPTIONS
    )


def _mean_prediction(fetched: tuple, matrix: np.ndarray) -> np.ndarray:
    (group_payloads, n_trees, min_label, max_label), matrix = fetched, matrix.astype(
        np.float32
    )
    total = sum(sum_tree_predictions(payloads, matrix) for payloads in group_payloads)
    return (total / n_trees).clip(min_label, max_label)


def _collect_forests(spark: SparkSession, forests: Sequence[Forest]) -> list[tuple]:
    """Collect forests to the driver, replacing each tree group with its serialized parts."""
    members_by_path = defaultdict(list)
    payloads = defaultdict(dict)
    for group in (group for forest in forests for group in forest.groves):
        members_by_path[group.path].append(group.member)
    for path, members in members_by_path.items():
        parts_table = groves.read_parts(spark, path, members).drop("gains").toArrow()
        for member, part, payload in iter_rows(parts_table.to_batches()):
            payloads[path, member][part] = payload
    return [
        ([payloads[group[:2]] for group in forest.groves], *forest[1:])
        for forest in forests
    ]


def _predict_by_routing(forests: Sequence[Forest], df: DataFrame) -> DataFrame:
    indexed_df = _store_with_row_ids(df)
    leaves_df = union_by_name(
        groves.find_leaves(group, indexed_df).withColumn("model", lit(i))
        for i, forest in enumerate(forests)
        for group in forest.groves
    )
    means = [avg(when(col("model") == i, col("estimate"))) for i in range(len(forests))]
    predictions = zip_with(
        array(*means),
        collection_literal(
            [[forest.lowest, forest.highest] for forest in forests],
            "array<array<double>>",
        ),
        lambda mean, bounds: least(greatest(mean, bounds[0]), bounds[1]),
    )
    scored_df = leaves_df.groupBy("row").agg(predictions.alias("predictions"))
    return indexed_df.drop("features").join(scored_df, "row").drop("row")


def _serialize_crowns(
    wave: Wave, crown: Crown, part_ids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for member, roots in positions_by_key(wave.members):
        nodes = crown.trees.by_level(roots)
        payload = groves.serialize_crown(
            crown.trees, nodes, part_ids, wave.numbers[roots]
        )
        gains = np.bincount(
            crown.trees.features[nodes], crown.gains[nodes], wave.edges.shape[1]
        )
        yield groves.build_part_row(member, CROWN, payload, gains)


@dataclass(frozen=True)
class RandomForest(Learner):
    """Regression trees fitted on bootstrap samples, considering every feature at every split.

    A node is split unless its examples have identical labels or identical features, and a leaf
    predicts their mean label. A forest with no training data predicts 0. Trees are written under
    ``folder`` (default: the shared folder). ``max_task_bytes`` limits the feature data per subtree.
    """

    n_trees: int = 100
    max_task_bytes: int = 64 << 20
    folder: str | None = None

    def within(self, folder: str, driver_bytes: int) -> "RandomForest":
        return replace(self, folder=folder)

    def fit_each(
        self, data: TrainingData, splits: Sequence[RandomSplit]
    ) -> Iterator[tuple[int, Forest]]:
        edges = data.feature_cuts()
        label_stats = data.label_summaries(splits)
        total_trees = len(splits) * self.n_trees
        tree_groups = defaultdict(list)
        wave_size = self._wave_trees(data, max(len(splits), 1))
        for start in range(0, total_trees, wave_size):
            trees = range(start, min(start + wave_size, total_trees))
            with scratch_tables(), eager_shuffle_cleanup(data.shards.sparkSession):
                for group in self._grow(
                    data, Wave.of(trees, self.n_trees, splits, label_stats, edges)
                ):
                    tree_groups[group.member].append(group)
            for i in range(start // self.n_trees, trees.stop // self.n_trees):
                yield i, Forest(
                    tree_groups.pop(i),
                    self.n_trees,
                    label_stats[i].lowest,
                    label_stats[i].highest,
                )

    def predict(self, models: Sequence[Forest], df: DataFrame) -> DataFrame:
        if sum(map(self.model_bytes, models)) > MAX_BATCH_BYTES:
            with scratch_tables() as retain, eager_shuffle_cleanup(df.sparkSession):
                return retain(materialize_as_parquet(_predict_by_routing(models, df)))
        return with_predictions(
            df, _collect_forests(df.sparkSession, models), _mean_prediction
        )

    def model_bytes(self, model: Forest) -> int:
        return sum(group.n_bytes for group in model.groves)

    def save(self, model: Forest, folder: str) -> bytes:
        def save_tree_group(group: TreeGroup) -> TreeGroup:
            if not group.path.startswith(f"{folder}/"):
                path = f"{folder}/forests/{new_run_id()}"
                group.parts(SparkSession.active()).write.parquet(path)
                group = group._replace(path=path)
            return group._replace(path=group.path.removeprefix(f"{folder}/"))

        return json.dumps(
            model._replace(groves=list(map(save_tree_group, model.groves)))
        ).encode()

    def load(self, payload: bytes, folder: str) -> Forest:
        groups, *metadata = json.loads(payload)
        return Forest(
            [TreeGroup(f"{folder}/{path}", *rest) for path, *rest in groups], *metadata
        )

    def _task_rows(self, data: TrainingData) -> int:
        return max(self.max_task_bytes // data.row_bytes, _MIN_BRANCH_WEIGHT)

    def _branch_weight(self, data: TrainingData) -> int:
        return min(self._task_rows(data), MAX_TALLIES)

    def _shuffled_rows(self, data: TrainingData) -> int:
        n_cores = data.shards.sparkSession.sparkContext.defaultParallelism
        return max(
            SHUFFLED_COPIES * data.n_rows,
            PARTS_PER_CORE * n_cores * self._task_rows(data),
        )

    def _wave_trees(self, data: TrainingData, n_forests: int) -> int:
        """Return a balanced tree count per wave within the limits, in whole forests if one fits."""
        n_rows = data.n_rows + 1
        crown_limit = MAX_CROWN_NODES * self._branch_weight(data) // (4 * n_rows)
        if data.n_rows > self._branch_weight(data):
            crown_limit = min(
                crown_limit, _CROWNS_PER_COPY * self._shuffled_rows(data) // data.n_rows
            )
        max_trees = max(min(MAX_PLACES * data.n_shards // n_rows, crown_limit), 1)
        if max_trees < self.n_trees:
            return math.ceil(self.n_trees / math.ceil(self.n_trees / max_trees))
        n_waves = math.ceil(n_forests / (max_trees // self.n_trees))
        return math.ceil(n_forests / n_waves) * self.n_trees

    def _grow(self, data: TrainingData, wave: Wave) -> list[TreeGroup]:
        spark = data.shards.sparkSession
        with scratch_tables():
            crown, row_groups = grow_crown(data, wave, self._branch_weight(data))
        # A part never needs more rows than the dataset has, regardless of its subtree count.
        part_weight = (
            self._task_rows(data) if data.n_rows > self._task_rows(data) else MAX_PLACES
        )
        n_cores = spark.sparkContext.defaultParallelism
        part_ids = partition_branches(crown, min(part_weight, MAX_PLACES), n_cores)
        rows_per_part = max(min(self._task_rows(data), data.n_rows), 1)
        parts_per_batch = n_cores * round(
            self._shuffled_rows(data) / rows_per_part / n_cores
        )
        batches = grow_branches(row_groups, wave, crown, part_ids, parts_per_batch)
        first_df = spark.createDataFrame(
            pa.Table.from_batches(_serialize_crowns(wave, crown, part_ids))
        )
        first_df = first_df.coalesce(1)
        if crown.is_branch.any():
            first_df = first_df.union(next(batches))

        path = f"{resolve_output_dir(spark, self.folder)}/forests/{new_run_id()}"
        members = np.unique(wave.members).tolist()
        bytes_by_member = Counter()
        size_metrics = [
            expr(f"sum(if(member = {i}, length(payload), 0)) AS `{i}`") for i in members
        ]
        shuffle_lock = (
            large_shuffle_lock(spark) if crown.trees.is_split.any() else nullcontext()
        )
        for batch_df in chain([first_df], batches):
            with shuffle_lock:
                batch_df.observe(
                    observation := Observation(), *size_metrics
                ).write.parquet(path, mode="append")
            bytes_by_member.update(observation.get)
        return [
            TreeGroup(path, int(member), n_bytes)
            for member, n_bytes in bytes_by_member.items()
        ]
