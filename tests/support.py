"""Test helpers for locating sample tables and comparing results."""

import math
import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "BIGINT[]": "array<bigint>",
    "DOUBLE[]": "array<double>",
    "INTEGER[]": "array<int>",
}


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection


def _sort_key(value):
    if isinstance(value, list | tuple):
        non_floats = [item for item in value if not isinstance(item, float)]
        floats = [item for item in value if isinstance(item, float)]
        return "sequence", [_sort_key(item) for item in non_floats + floats]
    if isinstance(value, float):
        return "number", round(value, 5)
    return type(value).__name__, value if value is not None else 0


def _values_match(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicates, in any order and within float tolerance."""
    actual_rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual_rows, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert _values_match(left, right), f"{str(left)[:600]} != {str(right)[:600]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that the schema and rows match the DuckDB query result, and return the row count."""
    with connect(data_dir) as connection:
        result = connection.sql(sql)
        expected_dtypes = [
            (name, _SPARK_TYPES[str(dtype)])
            for name, dtype in zip(result.columns, result.types)
        ]
        assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
        expected = result.fetchall()
    assert_rows(actual, expected)
    return len(expected)


def newest(table_dir: Path) -> Path:
    """Return the directory of a stored table's latest version."""
    return max(
        table_dir.glob("version=*"), key=lambda path: int(path.name.partition("=")[2])
    )


def file_contents(folder: Path) -> dict[Path, bytes]:
    """Snapshot every Parquet file under ``folder``, to check that a step didn't modify them."""
    return {path: path.read_bytes() for path in folder.rglob("*.parquet")}
