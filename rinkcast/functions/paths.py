"""Expressions that extract metadata from file paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    md5,
    regexp_extract,
    regexp_replace,
    right,
)

from rinkcast.functions.text import empty_to_null
from rinkcast.settings import FAMILIES, LOOKBACKS

_MODEL_TYPE_PATTERN = f"({'|'.join(map(str, LOOKBACKS))})_year/({'|'.join(FAMILIES)})"
_MODEL_PATH_PATTERN = f"models/{_MODEL_TYPE_PATTERN}"
_PREDICTION_PATH_PATTERN = (
    rf"\Apredictions/{_MODEL_TYPE_PATTERN}/prediction_([0-9]{{1,9}})\.parquet\z"
)


def _extract_group(path: Column, pattern: str, group: int) -> Column:
    return empty_to_null(regexp_extract(path, pattern, group))


def file_season(file_name: Column) -> Column:
    """Extract the year from a file name ending in ``YYYY.csv``, otherwise null."""
    return regexp_extract(right(file_name, lit(8)), r"([0-9]{4})\.csv", 1).try_cast(
        "int"
    )


def model_tags(path: Column) -> dict[str, Column]:
    """Extract ``lookback`` and ``family`` from ``models/K_year/FAMILY``; nulls if unmatched."""
    return {
        "lookback": _extract_group(path, _MODEL_PATH_PATTERN, 1).cast("int"),
        "family": _extract_group(path, _MODEL_PATH_PATTERN, 2),
    }


def prediction_tags(path: Column) -> dict[str, Column]:
    """The member behind ``predictions/K_year/FAMILY/prediction_N.parquet``; else nulls."""
    return {
        "lookback": _extract_group(path, _PREDICTION_PATH_PATTERN, 1).cast("int"),
        "family": _extract_group(path, _PREDICTION_PATH_PATTERN, 2),
        "replica": _extract_group(path, _PREDICTION_PATH_PATTERN, 3).cast("int"),
    }


def safe_folder_name(path: Column) -> Column:
    """Build a filesystem-safe name that is unique to ``path`` and keeps its suffix."""
    sanitized_suffix = right(regexp_replace(path, "[^A-Za-z0-9._-]", "_"), lit(100))
    return concat_ws("_", md5(path), sanitized_suffix)
