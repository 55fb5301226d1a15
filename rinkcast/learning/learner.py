"""The interface that a model family implements for the model grid."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, posexplode_outer

from rinkcast.functions.splits import RandomSplit
from rinkcast.learning.shards import TrainingData, to_matrix

# Size limit for a batch of models stored and broadcast together. A single model may exceed it.
MAX_BATCH_BYTES = 64 << 20


def explode_predictions(scored_df: DataFrame) -> DataFrame:
    """Explode ``predictions`` into ``prediction`` rows, with the model's index as ``model``."""
    # A plain explode would add a filter on the array's size, and so run the models twice.
    exploded = posexplode_outer("predictions").alias("model", "prediction")
    return scored_df.select("*", exploded).drop("predictions")


def with_predictions(
    df: DataFrame,
    models: Sequence[tuple],
    predict_fn: Callable[[tuple, np.ndarray], np.ndarray],
) -> DataFrame:
    """Implement ``Learner.predict`` for models broadcast as tuples and applied to matrices."""
    broadcast = df.sparkSession.sparkContext.broadcast(
        [tuple(model) for model in models]
    )

    @arrow_udf("array<double>")
    def predictions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for matrix in map(to_matrix, batches):
            values = np.column_stack(
                [predict_fn(model, matrix) for model in broadcast.value]
            )
            offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
            yield pa.ListArray.from_arrays(offsets, values.ravel())

    return df.withColumn("predictions", predictions("features")).drop("features")


class Learner(ABC):
    """Fits, stores and applies several models at a time, sharing passes over the data."""

    @abstractmethod
    def fit_each(
        self, data: TrainingData, draws: Sequence[RandomSplit]
    ) -> Iterator[tuple[int, Any]]:
        """Fit a model on each split's training rows, yielding (index, model) as each finishes."""

    def fit(self, data: TrainingData, draws: Sequence[RandomSplit]) -> list[Any]:
        """Return the models from ``fit_each`` in the order of ``draws``."""
        models = dict(self.fit_each(data, draws))
        return [models[split_idx] for split_idx in range(len(draws))]

    @abstractmethod
    def predict(self, models: Sequence[Any], rows: DataFrame) -> DataFrame:
        """Replace ``features`` with ``predictions``, an array with one value per model."""

    @abstractmethod
    def save(self, model: Any, folder: str) -> bytes:
        """Serialize a model to bytes, writing any additional artifacts under ``folder``."""

    @abstractmethod
    def load(self, payload: bytes, folder: str) -> Any:
        """Load a model from the payload and artifacts produced by ``save``."""

    def model_bytes(self, model: Any) -> int:
        """Return the model's size in bytes, or 0 if the ``save`` payload is the whole model."""
        return 0

    def state_bytes(self, width: int) -> int:
        """Return the driver memory, in bytes, needed to fit one model with ``width`` features."""
        return 0

    def within(self, folder: str, driver_bytes: int) -> "Learner":
        """Return this learner configured with a storage folder and a driver memory budget."""
        return self
