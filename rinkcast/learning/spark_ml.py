"""Adapter for using any Spark ML regressor as a model family in the model grid."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_append, col, stddev_pop

from rinkcast.functions.splits import RandomSplit
from rinkcast.learning.learner import Learner
from rinkcast.learning.shards import TrainingData
from rinkcast.session import new_run_id


@dataclass(frozen=True)
class SparkRegressor(Learner):
    """Wraps an estimator that reads ``features`` and ``label`` and writes ``prediction``."""

    estimator: Estimator

    def fit_each(
        self, data: TrainingData, draws: Sequence[RandomSplit]
    ) -> Iterator[tuple[int, PipelineModel]]:
        examples_df = data.examples.withColumn("features", array_to_vector("features"))
        for split_idx, split in enumerate(draws):
            estimator = self.estimator
            if estimator.hasParam("seed"):
                estimator = estimator.copy({estimator.getParam("seed"): split.seed})
            train_df = examples_df.filter(~split.holds_out(col("example_id")))
            yield split_idx, Pipeline(stages=[estimator]).fit(train_df)

    def predict(self, models: Sequence[PipelineModel], rows: DataFrame) -> DataFrame:
        empty_array = array().cast("array<double>")
        rows = rows.withColumns(
            {"features": array_to_vector("features"), "predictions": empty_array}
        )
        for model in models:
            appended = array_append("predictions", col("prediction"))
            rows = (
                model.transform(rows)
                .withColumn("predictions", appended)
                .select(*rows.columns)
            )
        return rows.drop("features")

    def save(self, model: PipelineModel, folder: str) -> bytes:
        relative_path = f"spark_ml_models/{new_run_id()}"
        model.save(f"{folder}/{relative_path}")
        return relative_path.encode()

    def load(self, payload: bytes, folder: str) -> PipelineModel:
        return PipelineModel.load(f"{folder}/{payload.decode()}")


class Ridge(Estimator):
    """Minimises mean squared error plus ``penalty`` times the sum of squared coefficients, weighted
    by feature variance. The intercept is not penalised, and constant features have no effect.
    """

    def __init__(self, penalty: float = 0.01) -> None:
        super().__init__()
        self.penalty = penalty

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        ranges, label_stddev = dataset.select(
            Summarizer.metrics("min", "max").summary(col("features")),
            stddev_pop("label"),
        ).first()
        is_varying = (ranges["min"].toArray() < ranges["max"].toArray()).astype(float)
        mask = ElementwiseProduct(
            scalingVec=is_varying, inputCol="features", outputCol="varying"
        )
        # Spark divides its penalty by the label's standard deviation.
        regression = LinearRegression(
            featuresCol="varying", regParam=self.penalty * label_stddev, solver="normal"
        )
        return Pipeline(stages=[mask, regression]).fit(dataset)
