"""Helpers for inspecting a local Spark session's scratch tables and shuffle files."""

import time
from pathlib import Path
from urllib.parse import urlparse

from rinkcast.session import scratch_tables, materialize_as_parquet


def list_working_tables(spark):
    """Return the directories of all scratch tables."""
    with scratch_tables():
        probe_df = materialize_as_parquet(spark.range(1))
        scratch_dir = Path(urlparse(probe_df.inputFiles()[0]).path).parents[1]
    return set(map(str, scratch_dir.glob("rinkcast-*")))


def list_shuffle_ids(spark):
    """Return the IDs of shuffles that have data files on disk."""
    local_dirs = spark.sparkContext._jsc.sc().env().blockManager().getLocalDiskDirs()
    files = (
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    )
    return {int(file.name.split("_")[1]) for file in files}


def find_leaked_shuffles(spark, baseline_ids):
    """Wait for Spark's cleanup, then return the remaining shuffle IDs not in ``baseline_ids``."""
    deadline = time.monotonic() + 10
    while (
        leaked_ids := list_shuffle_ids(spark) - baseline_ids
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    return leaked_ids
