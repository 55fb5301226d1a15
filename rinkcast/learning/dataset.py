"""Training and scoring inputs for the models of one lookback."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame


class Dataset(NamedTuple):
    """DataFrames whose ``features`` array is ordered by ``feature_names`` and has no nulls.

    ``examples`` also has ``example_id`` and ``label`` columns. ``latest`` holds the rows to
    forecast, and its other columns are passed through to the predictions.
    """

    feature_names: Sequence[str]
    examples: DataFrame
    latest: DataFrame
