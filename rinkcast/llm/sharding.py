"""Pack documents into fixed-capacity shards by best-fit decreasing, co-locating identical texts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, octet_length, sha2, unhex

from rinkcast.llm.bins import Plan, size_counts
from rinkcast.llm.frames import (
    unique_column_name,
    store,
    store_with_row_ids,
    text_or_empty,
    join_group_summary,
)
from rinkcast.operators.ranking import with_row_number

# A document's size is its text's UTF-8 byte length plus this overhead for its id.
ID_BYTES = 8


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _compute_target_shard_size(counts: Mapping[int, int], n_shards: int) -> int:
    """Return the mean shard size, excluding groups that exceed it and the shards they occupy."""
    total = sum(size * count for size, count in counts.items())
    for size in sorted(counts, reverse=True):
        if size * n_shards <= total:
            break
        total = total - size * counts[size]
        n_shards = n_shards - counts[size]
    return max(1, -(-total // n_shards))


def plan_balanced_shards(counts: Mapping[int, int], n_shards: int) -> Plan:
    """Balance shards by searching for a capacity just large enough to pack into ``n_shards``."""
    capacity = _compute_target_shard_size(counts, n_shards)
    step = 1
    lower_bound = capacity - 1
    while (plan := Plan(capacity).best_fit(counts)).n_bins > n_shards:
        lower_bound = capacity
        capacity = capacity + step
        step = 4 * step
    while plan.capacity - lower_bound > 1:
        candidate = Plan((plan.capacity + lower_bound) // 2).best_fit(counts)
        if candidate.n_bins <= n_shards:
            plan = candidate
        else:
            lower_bound = candidate.capacity
    return plan


def assign_shards(
    docs: DataFrame, capacity: int | None = None, n_shards: int | None = None
) -> DataFrame:
    """Build a manifest of tightly packed ``capacity``-byte shards or ``n_shards`` balanced shards.

    Returns one row per input row: doc_id, size, text_crc32, digest (SHA-256 of the text), shard
    (zero-based) and slot (contiguous from 0 within each shard, ordered by digest and id).

    Null text is treated as empty and null ids sort first. Duplicate rows get consecutive slots. A
    group of identical texts that exceeds the capacity gets its own oversized shard. Groups of equal
    size are assigned in digest order. If there are too few groups, the last shards are left empty.
    """
    if (capacity is None) == (n_shards is None) or (capacity or n_shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    text = text_or_empty()
    metadata = docs.select(
        "doc_id",
        (octet_length(text).cast("long") + ID_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        _text_digest().alias("digest"),
    )
    rows = store_with_row_ids(metadata, "row")
    groups = store(
        rows.groupBy("digest").agg(
            F.sum("size").alias("size"), F.count("*").alias("n_rows")
        )
    )
    counts = size_counts(groups)
    plan = (
        Plan(capacity).best_fit(counts)
        if capacity
        else plan_balanced_shards(counts, n_shards)
    )
    assignments = plan.apply(groups, ["digest"]).withColumn(
        "shard", col("bin").cast("int")
    )
    assignments = store(assignments.select("digest", "n_rows", "shard"))
    sharded = store(join_group_summary(rows, assignments, ["digest"], ["row"]))
    manifest = with_row_number(sharded, ["digest", "doc_id", "row"], ["shard"], "slot")
    return manifest.select(*metadata.columns, "shard", "slot")


def write_shards(docs: DataFrame, manifest: DataFrame, path: str) -> None:
    """Write the documents in slot order to new partition directories ``path/shard=N``.

    If ``docs`` already has a ``shard`` column, an underscore is added to the partition column name.
    """
    shard_col = unique_column_name(docs, "shard")
    digest_col = unique_column_name(docs, "digest")
    assignments = manifest.select(
        col("shard").alias(shard_col), col("digest").alias(digest_col)
    ).distinct()
    (
        docs.join(store(assignments), _text_digest() == col(digest_col))
        .repartitionByRange(shard_col, digest_col, "doc_id")
        .sortWithinPartitions(shard_col, digest_col, "doc_id")
        .drop(digest_col)
        .write.partitionBy(shard_col)
        .parquet(path)
    )
