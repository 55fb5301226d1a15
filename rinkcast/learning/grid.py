"""Train, store and score a grid of models indexed by lookback, family and replica.

The store has two kinds of table, both partitioned by member:

* ``models`` holds each model with its holdout split and feature order, including flag features.
* ``runs/<run>/predictions`` holds a run's predictions. They are written after the model, so
  committing them marks the member as finished.

A forest's row in ``models`` references its trees, which are stored in tables under ``forests``.
"""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby
from typing import Any, NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, get, lit
from pyspark.sql.types import StructType

from rinkcast.functions.splits import (
    HELD_OUT_SHARE,
    RandomSplit,
    derive_seed,
    held_out_flags,
)
from rinkcast.functions.sql_text import collection_literal
from rinkcast.learning.dataset import Dataset
from rinkcast.learning.forest import RandomForest
from rinkcast.learning.learner import MAX_BATCH_BYTES, Learner, explode_predictions
from rinkcast.learning.neural_net import NeuralNet
from rinkcast.learning.shards import TrainingData
from rinkcast.operators.features import reorder_features
from rinkcast.operators.rows import union_by_name
from rinkcast.session import materialize, run_concurrently
from rinkcast.settings import NEURAL_NETS, RANDOM_FORESTS
from rinkcast.sources.store import current_partitions, read_folders, replace_partitions
from rinkcast.sources.tables import small_table

LEARNERS = {NEURAL_NETS: NeuralNet(), RANDOM_FORESTS: RandomForest()}

# Maximum members stored and scored per batch, size permitting. Limits the work redone on restart.
BATCH_MEMBERS = 50

# Driver memory budget for the state of all models being fitted.
DRIVER_BYTES = 320 << 20

_MEMBER_SCHEMA = "lookback int, family string, replica int"
_SCORED_SCHEMA = f"{_MEMBER_SCHEMA}, label double, held_out boolean, prediction double"
_MODEL_SCHEMA = (
    f"{_MEMBER_SCHEMA}, attempt int, seed bigint, held_out_share double, "
    "feature_names array<string>, payload binary, n_bytes bigint"
)

T = TypeVar("T")
MemberCounts = Mapping[tuple[int, str], int]


class Member(NamedTuple):
    """Key identifying one model in the grid."""

    lookback: int
    family: str
    replica: int


def list_members(counts: MemberCounts) -> list[Member]:
    """Expand replica counts per (lookback, family) into a sorted list of members."""
    return [
        Member(*key, replica)
        for key in sorted(counts)
        for replica in range(counts[key])
    ]


def _group_by_type(members: Iterable[Member]) -> list[list[Member]]:
    return [
        list(group)
        for _, group in groupby(sorted(members), key=lambda member: member[:2])
    ]


def _batch_by_size(sized_items: Iterable[tuple[T, int]]) -> Iterator[list[T]]:
    """Batch items by count and byte size. Only a single-item batch may exceed the byte limit."""
    batch, batch_bytes = [], 0
    for item, n_bytes in sized_items:
        if batch and batch_bytes + n_bytes > MAX_BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
        batch = [*batch, item]
        batch_bytes = batch_bytes + n_bytes
        if len(batch) == BATCH_MEMBERS or batch_bytes >= MAX_BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


class _SharedTrainingData:
    """Reference-counted ``TrainingData`` shared by concurrent fits and released after the last."""

    def __init__(self, dataset: Dataset) -> None:
        self._dataset = dataset
        self._data = None
        self._n_users = 0
        self._lock = threading.Lock()
        self._cleanup = ExitStack()

    @contextmanager
    def use(self) -> Iterator[TrainingData]:
        with self._lock:
            if not self._n_users:
                feature_names, examples_df, _ = self._dataset
                self._data = self._cleanup.enter_context(
                    TrainingData(examples_df, len(feature_names))
                )
            self._n_users += 1
        try:
            yield self._data
        finally:
            with self._lock:
                self._n_users -= 1
                if not self._n_users:
                    self._cleanup.close()


@dataclass(frozen=True)
class ModelGrid:
    """Fits members on their lookback's dataset, stores them, and scores with the stored models."""

    spark: SparkSession
    folder: str
    datasets: Mapping[int, Dataset]
    learners: Mapping[str, Learner] = field(default_factory=LEARNERS.copy)
    seed: int = 0
    held_out_share: float = HELD_OUT_SHARE
    _shared: dict[int, _SharedTrainingData] = field(
        default_factory=dict, init=False, compare=False
    )

    def fit(
        self,
        members: Sequence[Member],
        attempt: int = 1,
        then: Callable[[list[Member]], None] = lambda batch: None,
    ) -> None:
        """Fit and store ``members``, each on its own split, calling ``then`` after each batch.

        Members with the same lookback and family are fitted together to share passes over the data.
        The driver memory budget is divided among these groups in proportion to their state size.
        """
        groups = _group_by_type(members)
        lookbacks = sorted({member.lookback for member in members})
        n_features = {
            lookback: len(self.datasets[lookback].feature_names)
            for lookback in lookbacks
        }
        state_sizes = [
            len(group)
            * self.learners[group[0].family].state_bytes(n_features[group[0].lookback])
            for group in groups
        ]
        with ExitStack() as stack:

            def prepare_data(lookback: int) -> TrainingData:
                shared = self._shared.setdefault(
                    lookback, _SharedTrainingData(self.datasets[lookback])
                )
                return stack.enter_context(shared.use())

            def fit_group(group: list[Member], state_size: int) -> None:
                memory_budget = DRIVER_BYTES * state_size // max(sum(state_sizes), 1)
                for batch in self.fit_type(
                    group, data[group[0].lookback], attempt, memory_budget
                ):
                    then(sorted(batch))

            prepare_tasks = [partial(prepare_data, lookback) for lookback in lookbacks]
            data = dict(zip(lookbacks, run_concurrently(self.spark, prepare_tasks)))
            run_concurrently(
                self.spark,
                [partial(fit_group, *args) for args in zip(groups, state_sizes)],
            )

    def run(
        self, members: Sequence[Member], run_id: str, retrain: bool = True
    ) -> DataFrame:
        """Start or resume a run and return the predictions of ``members``, without duplicates.

        Members finished by a previous attempt are skipped, and any partial output for the others is
        overwritten. If ``retrain`` is false, the stored models are scored without refitting.
        """
        finished = self.finished(members, run_id)
        pending = sorted(set(members) - set(finished))
        if retrain:
            last_attempt = (
                self.models(finished).select(F.max("attempt")).first()[0]
                if finished
                else 0
            )
            self.fit(pending, last_attempt + 1, then=partial(self._score_batch, run_id))
        else:
            self.score(pending, run_id)
        return self.predictions(members, run_id)

    def score(self, members: Sequence[Member], run_id: str) -> None:
        """Write or overwrite each stored member's predictions for a run, in descending order."""
        tasks = [
            partial(self._score_batch, run_id, batch)
            for batch in self._batches(members)
        ]
        run_concurrently(self.spark, tasks)

    def predictions(self, members: Sequence[Member], run_id: str) -> DataFrame:
        """Read the latest predictions that a run has written for each of ``members``."""
        key_fields = next(iter(self.datasets.values())).latest.drop("features").schema
        schema = StructType(
            [*key_fields, *StructType.fromDDL(f"prediction double, {_MEMBER_SCHEMA}")]
        )
        return self._read(self._predictions_path(run_id), schema, members)

    def stored(self, members: Sequence[Member] | None = None) -> list[Member]:
        """Return the members that have a stored model, optionally restricted to ``members``."""
        if members is not None:
            return sorted(self._folders(self._models_path, members))
        partitions = current_partitions(self.spark, self._models_path, Member._fields)
        if unknown_families := {family for _, family, _ in partitions} - set(
            self.learners
        ):
            raise ValueError(
                f"stored models of {sorted(unknown_families)} need their learners"
            )
        return sorted(
            Member(int(lookback), family, int(replica))
            for lookback, family, replica in partitions
        )

    def finished(self, members: Sequence[Member], run_id: str) -> list[Member]:
        """Return the ``members`` whose model and predictions are fully committed for a run."""
        return sorted(self._folders(self._predictions_path(run_id), members))

    def models(self, members: Sequence[Member]) -> DataFrame:
        """Read the rows for ``members`` from the models table."""
        return self._read(self._models_path, StructType.fromDDL(_MODEL_SCHEMA), members)

    def score_examples(self, members: Sequence[Member]) -> DataFrame:
        """Return ``prediction``, ``label`` and ``held_out`` for each stored member and example."""
        empty_df = small_table(self.spark, [], _SCORED_SCHEMA)

        def score_batch(batch: list[Member]) -> DataFrame:
            scored_df = self.predict(batch, self.datasets[batch[0].lookback].examples)
            return materialize(scored_df.select(*empty_df.columns))

        tasks = [partial(score_batch, batch) for batch in self._batches(members)]
        return union_by_name([empty_df, *run_concurrently(self.spark, tasks)])

    def fit_type(
        self,
        members: list[Member],
        data: TrainingData,
        attempt: int = 1,
        room: int = DRIVER_BYTES,
    ) -> Iterator[dict[Member, Any]]:
        """Fit members of one lookback and family, and yield each batch's models once stored."""
        lookback, family, _ = members[0]
        learner = self.learners[family].within(self.folder, room)
        feature_names = list(self.datasets[lookback].feature_names)
        splits = [
            RandomSplit(derive_seed(self.seed, *member), self.held_out_share)
            for member in members
        ]

        def fit_and_serialize() -> Iterator[tuple[tuple, int]]:
            for i, model in learner.fit_each(data, splits):
                payload = learner.save(model, self.folder)
                n_bytes = len(payload) + learner.model_bytes(model)
                yield (
                    model,
                    (*members[i], attempt, *splits[i], feature_names, payload, n_bytes),
                ), n_bytes

        for batch in _batch_by_size(fit_and_serialize()):
            models_df = small_table(
                self.spark, [row for _, row in batch], _MODEL_SCHEMA
            )
            replace_partitions(models_df, self._models_path, Member._fields)
            yield {Member(*row[:3]): model for model, row in batch}

    def predict(self, batch: list[Member], rows: DataFrame) -> DataFrame:
        """Score ``rows`` with the stored models, aligning features to each one's training order."""
        lookback, family, _ = batch[0]
        learner = self.learners[family]
        current_names = self.datasets[lookback].feature_names
        scored_dfs = []
        for trained_names, model_rows in groupby(
            self.models(batch).collect(), lambda row: row.feature_names
        ):
            model_rows = list(model_rows)
            models = [learner.load(row.payload, self.folder) for row in model_rows]
            aligned_df = reorder_features(rows, current_names, trained_names)
            scored_df = explode_predictions(learner.predict(models, aligned_df))
            metadata_cols = {
                "lookback": lit(lookback),
                "family": lit(family),
                "replica": get(
                    collection_literal(
                        [row.replica for row in model_rows], "array<int>"
                    ),
                    "model",
                ),
            }
            if "example_id" in rows.columns:
                splits = [
                    RandomSplit(row.seed, row.held_out_share) for row in model_rows
                ]
                metadata_cols["held_out"] = get(held_out_flags(splits), "model")
            scored_dfs.append(scored_df.withColumns(metadata_cols).drop("model"))
        return union_by_name(scored_dfs)

    def _batches(self, members: Sequence[Member]) -> list[list[Member]]:
        """Group stored members by lookback and family, then batch each group by model size."""
        size_rows = self.models(members).select(*Member._fields, "n_bytes").collect()
        sizes = {Member(*member): n_bytes for *member, n_bytes in size_rows}
        sized_groups = (
            [(member, sizes[member]) for member in group]
            for group in _group_by_type(sizes)
        )
        return [batch for group in sized_groups for batch in _batch_by_size(group)]

    def _score_batch(self, run_id: str, batch: list[Member]) -> None:
        scored_df = self.predict(batch, self.datasets[batch[0].lookback].latest)
        path = self._predictions_path(run_id)
        sort_cols = [desc("prediction"), scored_df.columns[0]]
        replace_partitions(
            materialize(scored_df), path, Member._fields, batch, sort_cols
        )

    def _folders(self, path: str, members: Sequence[Member]) -> dict[Member, str]:
        partitions = current_partitions(self.spark, path, Member._fields, members)
        members_by_partition = {tuple(map(str, member)): member for member in members}
        return {
            members_by_partition[values]: folder
            for values, folder in partitions.items()
        }

    def _read(
        self, path: str, schema: StructType, members: Sequence[Member]
    ) -> DataFrame:
        return read_folders(
            self.spark, path, self._folders(path, members).values(), schema
        )

    def _predictions_path(self, run_id: str) -> str:
        return f"{self.folder}/runs/{run_id}/predictions"

    @property
    def _models_path(self) -> str:
        return f"{self.folder}/models"
