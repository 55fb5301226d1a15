"""Versioned, append-only table storage. Files are never overwritten or deleted.

Each write goes to a new ``version=N`` directory under the table path and becomes visible only after
Spark commits it. A failed job therefore leaves the table unchanged, and concurrent readers are
unaffected. Only one application may write to a table at a time. Partitioned tables also maintain
``manifests``, so reads and writes avoid listing the version directories as they accumulate.
"""

import threading
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from rinkcast.functions.sql_text import quoted
from rinkcast.operators.ranking import Order, top_per_group
from rinkcast.sources import folders, manifests

_VERSION_LOCK = threading.Lock()

# Marker for an ``UpsertTable`` version that contains a full snapshot.
_WHOLE = "_WHOLE"

# With hundreds of numeric columns, per-column dictionary encoding and statistics cost more than
# compressing plain-encoded pages, which take about the same space.
_MATRIX_WRITE_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
    "parquet.size.statistics.enabled": False,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}


def _list_versions(spark: SparkSession, path: str, holding: str = "") -> list[int]:
    """Return sorted version numbers, optionally only those containing the entry ``holding``."""
    paths = folders.matches(spark, f"{path}/version=*/{holding}")
    return sorted(
        int(match.rpartition("/version=")[2].partition("/")[0]) for match in paths
    )


def _list_committed_versions(spark: SparkSession, path: str) -> list[int]:
    return _list_versions(spark, path, "_SUCCESS")


def _next_version_dir(spark: SparkSession, path: str) -> str:
    """Return the next version directory, skipping manifest versions and incomplete writes."""
    if (last_version := manifests.highest_version(spark, path)) is None:
        last_version = max(_list_versions(spark, path), default=-1)
    candidates = (f"{path}/version={version}" for version in count(last_version + 1))
    return next(
        candidate for candidate in candidates if not folders.exists(spark, candidate)
    )


def _partition_path(by: Sequence[str], values: Iterable) -> str:
    return "/".join(f"{column}={value}" for column, value in zip(by, values))


def write_version(
    spark: SparkSession, writer: DataFrameWriter, path: str, marks: Iterable[str] = ()
) -> str:
    """Write the next version, with empty marker subdirectories ``marks``, and return its path."""
    with _VERSION_LOCK:
        version_dir = _next_version_dir(spark, path)
        folders.create(spark, version_dir)
    for marker in marks:
        folders.create(spark, f"{version_dir}/{marker}")
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.save(version_dir, mode="append")
    return version_dir


def latest_version_dir(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest committed version."""
    committed = _list_committed_versions(spark, path)
    if not committed:
        raise FileNotFoundError(f"nothing is stored at {path}")
    return f"{path}/version={committed[-1]}"


def replace_table(rows: DataFrame, path: str) -> None:
    """Replace the table's contents with ``rows``."""
    write_version(rows.sparkSession, rows.write.format("parquet"), path)


def replace_matrix(rows: DataFrame, path: str, keys: Iterable[str]) -> None:
    """Replace a wide table of hundreds of numeric columns that is filtered only by ``keys``.

    Column statistics for page skipping are written only for the key columns.
    """
    stats_options = {f"parquet.column.statistics.enabled#{key}": True for key in keys}
    writer = rows.write.format("parquet").options(
        **_MATRIX_WRITE_OPTIONS, **stats_options
    )
    write_version(rows.sparkSession, writer, path)


def read_stored_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the latest version of a table written by ``replace_table``."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(latest_version_dir(spark, path))


def replace_partitions(
    rows: DataFrame,
    path: str,
    by: Sequence[str],
    covered: Iterable[Sequence] = (),
    order: Order = (),
    rebalance: bool = True,
) -> str:
    """Replace the partitions present in ``rows``, plus those in ``covered`` even if now empty.

    Rebalancing coalesces small partitions into one task and splits large ones across tasks. If
    ``order`` is given, each partition is written in that order. Returns the new version directory.
    Disable ``rebalance`` if an upstream shuffle already produced well-sized tasks.
    """
    balanced_df = rows.hint("rebalance", *by) if rebalance else rows
    output_df = rows.orderBy(*by, *order) if order else balanced_df
    writer = output_df.write.format("parquet").partitionBy(*by)
    markers = [_partition_path(by, values) for values in covered]
    version_dir = write_version(rows.sparkSession, writer, path, markers)
    _update_manifest(rows.sparkSession, path, by, int(version_dir.rpartition("=")[2]))
    return version_dir


def _list_partitions(
    spark: SparkSession, path: str, by: Sequence[str], version: int
) -> manifests.Manifest:
    dirs = folders.matches(
        spark, f"{path}/version={version}/{_partition_path(by, '*' * len(by))}"
    )
    return {
        "/".join(partition_dir.split("/")[-len(by) :]): version
        for partition_dir in dirs
    }


def _load_manifest(
    spark: SparkSession, path: str, by: Sequence[str]
) -> manifests.Manifest:
    """Load the latest manifest, falling back to listing committed versions if none exists."""
    if (manifest := manifests.newest(spark, path)) is not None:
        return manifest
    listings = (
        _list_partitions(spark, path, by, version)
        for version in _list_committed_versions(spark, path)
    )
    return {
        partition: version
        for listing in listings
        for partition, version in listing.items()
    }


def _update_manifest(
    spark: SparkSession, path: str, by: Sequence[str], version: int
) -> None:
    written = _list_partitions(spark, path, by, version)
    with _VERSION_LOCK:
        manifest = _load_manifest(spark, path, by)
        manifest |= {
            partition: max(version, manifest.get(partition, 0)) for partition in written
        }
        manifests.append(spark, path, version, manifest)


def current_partitions(
    spark: SparkSession,
    path: str,
    by: Sequence[str],
    only: Sequence[Sequence] | None = None,
) -> dict[tuple[str, ...], str]:
    """Map partition values to their latest committed directory, optionally limited to ``only``."""
    partition_dirs = {}
    for partition, version in _load_manifest(spark, path, by).items():
        values = tuple(segment.partition("=")[2] for segment in partition.split("/"))
        partition_dirs[values] = f"{path}/version={version}/{partition}"
    requested = (
        partition_dirs if only is None else (tuple(map(str, values)) for values in only)
    )
    return {
        values: partition_dirs[values]
        for values in requested
        if values in partition_dirs
    }


def current_folders(spark: SparkSession, path: str, by: Sequence[str]) -> list[str]:
    """Return the current data directories of a partitioned or unpartitioned table."""
    if by:
        return list(current_partitions(spark, path, by).values())
    return [
        f"{path}/version={version}"
        for version in _list_committed_versions(spark, path)[-1:]
    ]


def read_folders(
    spark: SparkSession,
    path: str,
    chosen: Iterable[str],
    schema: StructType | None = None,
) -> DataFrame:
    """Read the ``chosen`` directories of a table, including partition columns."""
    reader, chosen = spark.read, list(chosen)
    if chosen:
        reader = reader.option("basePath", path)
    if schema is None:
        return reader.parquet(*chosen).drop("version")
    return reader.schema(schema).parquet(*chosen).selectExpr(*map(quoted, schema.names))


def replace_seasons(
    rows: DataFrame, path: str, seasons: Iterable[int] = (), rebalance: bool = True
) -> None:
    """Replace the season partitions in ``rows`` and ``seasons``, leaving the others unchanged."""
    existing = current_partitions(
        rows.sparkSession, path, ["season"], list(zip(seasons))
    )
    replace_partitions(rows, path, ["season"], covered=existing, rebalance=rebalance)


def read_seasons(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table written by ``replace_seasons``. No shuffle is required."""
    return read_folders(
        spark, path, current_partitions(spark, path, ["season"]).values(), schema
    )


def quarantine(
    rejected_df: DataFrame, output_dir: str, name: str, seasons: range | None = None
) -> None:
    """Write rejected rows to the table ``<output_dir>/quarantine/<name>``.

    If ``seasons`` is given, partition by season and preserve earlier rejects from other seasons.
    """
    path = f"{output_dir}/quarantine/{name}"
    if seasons is None:
        replace_table(rejected_df, path)
    else:
        replace_seasons(rejected_df, path, seasons)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key. Each upsert writes only the incoming rows."""

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]

    def upsert(self, rows: DataFrame) -> None:
        """Upsert ``rows``, which must be unique by key. Retrying the last upsert is idempotent."""
        write_version(self.spark, rows.write.format("parquet"), self.path)

    def live_versions(self) -> list[int]:
        """Return the committed versions a reader must merge, from the last compaction onward."""
        committed = _list_committed_versions(self.spark, self.path)
        base = max(
            set(_list_versions(self.spark, self.path, _WHOLE)) & set(committed),
            default=0,
        )
        return [version for version in committed if version >= base]

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        version_dirs = [
            f"{self.path}/version={version}" for version in self.live_versions()
        ]
        versioned_schema = StructType(list(self.schema)).add("version", "long")
        df = read_folders(self.spark, self.path, version_dirs, versioned_schema)
        # Each key has at most one row per version, and a window function allows column pruning.
        latest_df = top_per_group(df, [desc("version")], self.keys, 1)
        return latest_df.selectExpr(*self.schema.names)

    def compact(self) -> None:
        """Write a full snapshot as a new version so readers can skip earlier versions."""
        write_version(
            self.spark, self.read().write.format("parquet"), self.path, [_WHOLE]
        )
