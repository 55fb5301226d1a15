"""Fit blend weights for the model types that minimize forecast error on past runs."""

from itertools import combinations, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, expr, forall, isnotnull

from rinkcast.operators.evaluation import with_outcome
from rinkcast.settings import MODEL_TYPES
from rinkcast.sources.tables import small_table

_BLEND_SCHEMA = "lookback int, family string, n_cases bigint, own_rmse double, weight double, blend_rmse double"


def solve_blend_weights(moments: np.ndarray) -> np.ndarray:
    """Return the non-negative weights w, summing to 1, that minimize ``w @ moments @ w``.

    The non-negativity constraints are inactive on the optimum's non-zero weights, so an exhaustive
    search over subsets of the few model types finds the exact solution.
    """
    n_types = len(moments)
    candidates = list(np.eye(n_types))
    for subset_size in range(2, n_types + 1):
        for subset in map(list, combinations(range(n_types), subset_size)):
            submatrix = moments[np.ix_(subset, subset)]
            system = np.pad(
                submatrix / (submatrix.max() or 1.0), (0, 1), constant_values=1.0
            )
            system[-1, -1] = 0.0
            solution = np.linalg.lstsq(system, np.eye(subset_size + 1)[-1])[0][
                :-1
            ].clip(min=0.0)
            weights = np.zeros(n_types)
            weights[subset] = solution / solution.sum()
            candidates.append(weights)
    return min(candidates, key=lambda weights: weights @ moments @ weights)


def fit_blend(members: DataFrame, seasons: DataFrame) -> DataFrame:
    """Compute each model type's RMSE and blend weight over the players forecast by every type.

    A blend's mean squared error depends only on the second moments of the types' errors, so Spark
    aggregates all samples into that one small matrix.
    """
    forecasts = [
        expr(
            f"avg(prediction) FILTER (WHERE lookback = {lookback} AND family = '{family}')"
        )
        for lookback, family in MODEL_TYPES
    ]
    by_type = members.groupBy("run_season", "player_id").agg(
        array(*forecasts).alias("forecasts")
    )
    samples = with_outcome(by_type.filter(forall("forecasts", isnotnull)), seasons)
    errors = [col("forecasts")[i] - col("points") for i in range(len(MODEL_TYPES))]
    n_samples, *mean_products = samples.select(
        count("*"), *(avg(left * right) for left, right in product(errors, errors))
    ).first()

    rows = []
    if n_samples:
        moments = np.reshape(mean_products, (len(errors), len(errors)))
        weights = solve_blend_weights(moments)
        blend_rmse = max(weights @ moments @ weights, 0.0) ** 0.5
        rows = [
            (*model_type, n_samples, moments[i, i] ** 0.5, weights[i], blend_rmse)
            for i, model_type in enumerate(MODEL_TYPES)
        ]
    return small_table(members.sparkSession, rows, _BLEND_SCHEMA)
