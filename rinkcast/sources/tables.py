"""Readers for the input tables."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rinkcast.schemas import TABLE_SCHEMAS


def read_table(
    spark: SparkSession, data_dir: str, name: str, extra_metrics: Sequence[str] = ()
) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet`` with its declared schema.

    ``extra_metrics`` are additional numeric columns, read as null from files that lack them.
    """
    schema = ", ".join(
        [TABLE_SCHEMAS[name], *(f"{metric} double" for metric in extra_metrics)]
    )
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def read_run(spark: SparkSession, data_dir: str, season: int) -> DataFrame:
    """Read the stored predictions from the forecast run for ``season``."""
    return read_table(spark, data_dir, "member_predictions").where(
        f"run_season = {season:d}"
    )


def small_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
