"""Helpers for reading file streams, writing streaming results and replaying stored tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from rinkcast.schemas import TABLE_SCHEMAS
from rinkcast.session import is_local_mode, resolve_output_dir
from rinkcast.sources import folders
from rinkcast.sources.store import UpsertTable

NUM_DELIVERIES = 3

# Micro-batch size limit for backlogs. It also bounds how much data one key can send to a task.
MAX_BATCH_BYTES = 4 << 30

# Compact a table once readers would have to merge more than this many versions.
MAX_LIVE_VERSIONS = 20

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def read_inbox_stream(spark: SparkSession, inbox: str, table: str) -> DataFrame:
    """Stream Parquet files recursively from ``inbox`` using the schema of an input table."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "recursiveFileLookup", True
    )
    return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES).parquet(inbox)


def run_available_now(spark: SparkSession, writer: DataStreamWriter, path: str) -> None:
    """Resume the query that writes to ``path`` from its checkpoint and process all available data.

    A query's shuffle partition count is fixed on first start, and each partition adds overhead to
    every micro-batch. In local mode, if the count is unset, use one per core instead of 200.
    """
    resumable = writer.option("checkpointLocation", f"{path}_checkpoint").trigger(
        availableNow=True
    )
    with ExitStack() as stack:
        if (
            is_local_mode(spark)
            and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None
        ):
            spark.conf.set(
                _SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism
            )
            stack.callback(spark.conf.unset, _SHUFFLE_PARTITIONS_KEY)
        query = resumable.start()
    query.awaitTermination()


def upsert_changes(
    agg_df: DataFrame,
    path: str,
    keys: Sequence[str],
    initial: DataFrame | None = None,
    complete: Callable[[DataFrame], DataFrame] = lambda df: df,
    after_batch: Callable[[UpsertTable], None] = lambda table: None,
) -> DataFrame:
    """Upsert a streaming aggregation into the table at ``path`` and return the table's contents.

    A new table is seeded with ``initial``. Each micro-batch applies ``complete`` to its changed
    rows and upserts them. The rows are totals rather than deltas, so batch retries are idempotent.
    """
    table = UpsertTable(agg_df.sparkSession, path, complete(agg_df).schema, keys)
    if initial is not None and not table.live_versions():
        table.upsert(initial)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(complete(batch_df))
        if len(table.live_versions()) > MAX_LIVE_VERSIONS:
            table.compact()
        after_batch(table)

    run_available_now(
        table.spark,
        agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        path,
    )
    return table.read()


def replay(
    df: DataFrame, arrival: Column, num_deliveries: int = NUM_DELIVERIES
) -> Iterator[str]:
    """Replay ``df`` into a new inbox in deliveries ordered by the numeric ``arrival`` column.

    Yields the inbox path after each delivery.
    """
    spark = df.sparkSession
    output_dir = resolve_output_dir(spark)
    inbox = f"{output_dir}/inbox"
    staging_dir = f"{output_dir}/waiting"
    probabilities = [i / num_deliveries for i in range(1, num_deliveries)]
    bounds = df.select(arrival.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    )
    delivery_col = sum(((arrival > bound).cast("int") for bound in bounds), lit(0))
    deliveries_df = df.withColumn("delivery", coalesce(delivery_col, lit(0)))
    deliveries_df.write.partitionBy("delivery").parquet(staging_dir)
    folders.create(spark, inbox)
    for delivery_id in range(num_deliveries):
        if folders.matches(spark, f"{staging_dir}/delivery={delivery_id}"):
            folders.move(
                spark, f"{staging_dir}/delivery={delivery_id}", f"{inbox}/{delivery_id}"
            )
        yield inbox


def to_epoch_seconds(timestamp_col: str) -> Column:
    """Convert a timestamp column to epoch seconds for ordering deliveries."""
    return unix_seconds(col(timestamp_col).cast("timestamp"))
