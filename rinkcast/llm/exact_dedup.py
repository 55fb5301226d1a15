"""Exact deduplication against a persistent digest index, using only DataFrame operations."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, least, lit, sha2, unhex

from rinkcast.llm.frames import (
    filter_documents,
    lower_ascii,
    store,
    store_with_row_ids,
    text_key,
    text_or_empty,
    join_group_summary,
)
from rinkcast.sources import folders


@dataclass(frozen=True)
class DigestIndex:
    """Maps the digest of every text seen so far to the id of the retained document.

    Stored as a Parquet table bucketed and sorted by digest, so a join shuffles only the new rows.
    Digests are uniform and unique, so buckets are not skewed. Only one job may write at a time.
    """

    spark: SparkSession
    table: str
    n_buckets: int

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, n_buckets: int | None = None
    ) -> "DigestIndex":
        """Open the index at ``path`` from any session, creating it if it doesn't exist.

        ``n_buckets`` applies only to a new index and defaults to the number of shuffle partitions.
        """
        requested = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        (location,) = folders.matches(spark, f"{path}/buckets-*") or [
            f"{path}/buckets-{requested}"
        ]
        n_buckets = int(location.rpartition("-")[2])
        table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:32]}"
        folders.create(spark, location)
        escaped = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {n_buckets} BUCKETS LOCATION '{escaped}'"
        )
        spark.catalog.refreshTable(table)
        return cls(spark, table, n_buckets)

    def join(self, entries: DataFrame, how: str) -> DataFrame:
        """Join entries with unique digests to the index, using a bucketed sort-merge join."""
        index = self.spark.table(self.table).hint("merge")
        # Materialize the entries first. Otherwise Spark pushes an anti-join below the aggregate
        # that deduplicated them, which sends all duplicates of a text to one task.
        return (
            store(entries)
            .repartition(self.n_buckets, "digest")
            .join(index, "digest", how)
        )

    def add(self, entries: DataFrame) -> None:
        """Append deduplicated (digest, keep_id) entries, skipping digests already in the index.

        This is idempotent: a retry after a failure appends only the missing entries.
        """
        self.join(entries, "left_anti").select("digest", "keep_id").write.insertInto(
            self.table
        )


def _batches(rows: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split rows into ``doc_id`` ranges, highest first. Null ids go in the last batch."""
    min_id, max_id = rows.agg(F.min("doc_id"), F.max("doc_id")).first()
    width = ((max_id or 0) - (min_id or 0) + 1) / n_batches
    batch_id = floor((col("doc_id").cast("double") - float(min_id or 0)) / width)
    batch_id = least(coalesce(batch_id, lit(0)), lit(n_batches - 1))
    return [rows.filter(batch_id == i) for i in reversed(range(n_batches))]


def find_exact_duplicates(
    docs: DataFrame, index: DigestIndex, n_batches: int = 1
) -> DataFrame:
    """Add the documents to the index and map each row to the document retained for its text.

    Returns doc_id, text_key, digest, keep_id, group_size (equal texts in ``docs``) and kept.
    Texts are compared in full, ignoring ASCII case; null is treated as empty. An indexed text keeps
    its recorded document. For a new text the largest doc_id is kept, with null ordered lowest, and
    only one of any repeated rows. Rerunning on the same documents gives the same result.

    ``n_batches`` commits a large load to the index in batches and doesn't change the result.
    """
    if n_batches < 1:
        raise ValueError("n_batches must be positive")
    digest = unhex(sha2(lower_ascii(text_or_empty()), 256))
    rows = docs.select("doc_id", text_key().alias("text_key"), digest.alias("digest"))
    rows = store_with_row_ids(rows, "row")
    for batch in _batches(rows, n_batches):
        index.add(batch.groupBy("digest").agg(F.max("doc_id").alias("keep_id")))

    group_sizes = rows.groupBy("digest").agg(count("*").alias("n_rows"))
    indexed_groups = store(index.join(group_sizes, "inner"))
    joined = store(join_group_summary(rows, indexed_groups, ["digest"], ["row"]))
    retained = (
        joined.filter("doc_id <=> keep_id")
        .groupBy("digest")
        .agg(F.max("row").alias("keeper"))
    )
    return joined.join(
        retained.select("keeper"), col("row") == col("keeper"), "left"
    ).selectExpr(
        "doc_id",
        "text_key",
        "digest",
        "keep_id",
        "n_rows AS group_size",
        "keeper <=> row AS kept",
    )


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns."""
    return filter_documents(docs, find_exact_duplicates(docs, index))
