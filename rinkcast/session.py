"""Helpers for Spark sessions, the shared checkpoint directory and concurrent actions."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Intermediate tables created in each thread's innermost ``scratch_tables`` block, stored as
# {thread id: {table path: id of the DataFrame that reads it}}.
_SCRATCH: dict[int, dict[str, int]] = {}

# Write options for ``materialize_as_parquet``. Readers decode thousands of rows per batch
# regardless of row width, but never more than one row group, so small row groups cap batch size.
WIDE_ROW_WRITE_OPTIONS = {"parquet.block.size": str(8 << 20)}

_SESSION_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed join partitions aggressively, even if a downstream aggregation then needs an
    # extra shuffle.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state never expires, so the state store must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a call site for each expression is slow with thousands of columns.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs share many wide projections, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The jobs also run in any other session."""
    builder = SparkSession.builder.appName("rinkcast").config(
        map={**_SESSION_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_default(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Apply a default for an unset config key until the last thread using it exits the block."""
    # Store the lock and reference counts on the session, because a module-level lock could not be
    # pickled with the module's code.
    lock, ref_counts = vars(spark).setdefault(
        "_rinkcast_defaults", (threading.Lock(), Counter())
    )
    with lock:
        if uses_default := ref_counts[key] > 0 or spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
            ref_counts[key] += 1
    try:
        yield
    finally:
        with lock:
            ref_counts[key] -= uses_default
            if uses_default and not ref_counts[key]:
                spark.conf.unset(key)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which shuffle files are deleted when a query ends instead of on GC."""
    return session_default(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def large_shuffle_lock(spark: SparkSession) -> AbstractContextManager:
    """Return the lock that makes jobs with an input-sized shuffle run one at a time."""
    return vars(spark).setdefault("_rinkcast_shuffle_room", threading.Lock())


def drop_cache(df: DataFrame) -> None:
    """Unpersist a cached, already computed DataFrame and clean up its upstream shuffle files.

    Spark otherwise keeps a cached plan's shuffle files until garbage collection on the driver.
    """
    rdd = df.rdd
    # Traverse the full lineage first, because only dependencies already resolved are cleaned up.
    rdd.toDebugString()
    df.unpersist(blocking=True)
    rdd.cleanShuffleDependencies(blocking=True)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory for checkpoints and intermediate tables, shared by all executors.

    It is configured by ``spark.checkpoint.dir``, which is optional only in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="rinkcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_run_id() -> str:
    """Generate a unique run id."""
    return uuid.uuid4().hex


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the checkpoint directory."""
    if output_dir:
        return output_dir.rstrip("/")
    return f"{get_checkpoint_dir(spark)}/rinkcast-{new_run_id()}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, so it is computed once and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(
    df: DataFrame, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize ``df`` as Parquet, so downstream reads of wide rows can prune columns."""
    spark = df.sparkSession
    path = resolve_output_dir(spark)
    df.write.options(**options or {}).parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _SCRATCH.get(threading.get_ident(), {})[path] = id(table)
    return table


@contextmanager
def scratch_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On normal exit, delete the intermediate tables that this thread created within the block.

    Yields a function that excludes a table from the cleanup. No other data can be deleted: each
    tracked path is a new, randomly named directory written by ``materialize_as_parquet``.
    """
    thread_id = threading.get_ident()
    outer_tables = _SCRATCH.get(thread_id)
    tracked_tables = {}

    def retain_table(table: DataFrame) -> DataFrame:
        *_, path = (
            path for path, table_id in tracked_tables.items() if table_id == id(table)
        )
        del tracked_tables[path]
        if outer_tables is not None:
            outer_tables[path] = id(table)
        return table

    _SCRATCH[thread_id] = tracked_tables
    try:
        yield retain_table
    finally:
        del _SCRATCH[thread_id]
        if outer_tables is not None:
            _SCRATCH[thread_id] = outer_tables
    spark = SparkSession.active()
    for hadoop_path in map(spark._jvm.org.apache.hadoop.fs.Path, tracked_tables):
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 6
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
