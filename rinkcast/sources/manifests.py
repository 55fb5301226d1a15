"""Manifests that map each partition of a stored table to its current version.

Every commit adds a small file with the full mapping to the table's ``_manifests`` directory. The
files are numbered consecutively, so readers can find the latest with a few existence checks
instead of a directory listing.
"""

import json

from pyspark.sql import SparkSession

from rinkcast.sources import folders

# Maps a relative partition path, such as ``season=2024``, to the version that contains it.
Manifest = dict[str, int]


def _manifest_path(table_path: str, index: int) -> str:
    return f"{table_path}/_manifests/{index}.json"


def _read(spark: SparkSession, table_path: str, index: int) -> dict:
    return json.loads(folders.read_file(spark, _manifest_path(table_path, index)))


def _count_manifests(spark: SparkSession, table_path: str) -> int:
    """Count the manifests using an exponential search followed by a binary search."""
    low, high = 0, 1
    while folders.exists(spark, _manifest_path(table_path, high - 1)):
        low, high = high, 2 * high
    while high - low > 1:
        mid = (low + high) // 2
        found = folders.exists(spark, _manifest_path(table_path, mid - 1))
        low, high = (mid, high) if found else (low, mid)
    return low


def newest(spark: SparkSession, table_path: str) -> Manifest | None:
    """Return the latest manifest whose version still has a ``_SUCCESS`` marker, or None."""
    for index in reversed(range(_count_manifests(spark, table_path))):
        manifest = _read(spark, table_path, index)
        if folders.exists(
            spark, f"{table_path}/version={manifest['version']}/_SUCCESS"
        ):
            return manifest["partitions"]
    return None


def highest_version(spark: SparkSession, table_path: str) -> int | None:
    """Return the highest version in the latest manifest, even if its directory no longer exists."""
    if not (count := _count_manifests(spark, table_path)):
        return None
    manifest = _read(spark, table_path, count - 1)
    return max([manifest["version"], *manifest["partitions"].values()])


def append(
    spark: SparkSession, table_path: str, version: int, partitions: Manifest
) -> None:
    """Record the table's state after a write. Must not be called concurrently for one table."""
    content = json.dumps({"version": version, "partitions": partitions})
    folders.write_file(
        spark,
        _manifest_path(table_path, _count_manifests(spark, table_path)),
        content.encode(),
    )
