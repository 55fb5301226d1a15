"""Helpers to materialize narrow intermediate tables and join them without text shuffles or skew."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    row_number,
    struct,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)

from rinkcast.operators.joins import broadcast_if_small
from rinkcast.operators.ranking import top_per_group
from rinkcast.session import (
    WIDE_ROW_WRITE_OPTIONS,
    session_default,
    materialize_as_parquet,
)

# Per-document results up to this measured size are broadcast to avoid shuffling the texts.
MAX_BROADCAST_BYTES = 32 << 20

# Numeric tables with up to this many rows (about 10 MB) are also broadcast.
MAX_BROADCAST_ROWS = 100_000

# In joins, the largest groups with at least this many rows are salted across all tasks.
HOT_GROUP_ROWS = 100
MAX_HOT_GROUPS = 10_000

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Executors and their Python workers hold the memory used by their largest batch until they exit.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

# Vectored reads use extra off-heap memory and gain little when one column holds most of the data.
_NO_VECTORED_IO_CONF = {"parquet.hadoop.vectored.io.enabled": "false"}

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_STORE_CONF = _SHUFFLE_CLEANUP_CONF | _SMALL_BATCH_CONF

# Settings for ``store``. With any other limit, Spark measures the Arrow batch after every row. That
# costs more than processing a narrow row, and the row limit keeps such batches small anyway.
NARROW_ROWS_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}

# For high-cardinality columns, Parquet would build a dictionary and then discard it.
NO_DICTIONARY_CONF = {"parquet.enable.dictionary": "false"}

# For large, already compressed rows. By default Parquet checks the page size only every hundred
# rows, and its codecs retain off-heap buffers sized for their largest page.
PACKED_ROWS_CONF = {
    **NO_DICTIONARY_CONF,
    **WIDE_ROW_WRITE_OPTIONS,
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "spark.sql.parquet.compression.codec": "uncompressed",
}

# Readers skip whole pages, so small pages make range scans over sorted rows more selective.
SMALL_PAGES_CONF = {"parquet.page.row.count.limit": "2048"}


def use_small_buffers(spark: SparkSession) -> None:
    """Configure the session to use small buffers for texts, without overriding explicit settings.

    The settings stay in effect because Spark reads them lazily, when a result is computed.
    """
    for key, value in (_SMALL_BATCH_CONF | _NO_VECTORED_IO_CONF).items():
        spark.conf.set(key, spark.conf.get(key, None) or value)


def without_vectored_reads(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily disable Parquet vectored reads, unless the session explicitly enables them."""
    (setting,) = _NO_VECTORED_IO_CONF.items()
    return session_default(spark, *setting)


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def store(rows: DataFrame, settings: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize ``rows`` in shared storage, and let Spark clean up the upstream shuffle files.

    ``settings`` apply to the session only for the duration of the call.
    """
    with _temporary_conf(rows.sparkSession, {**_STORE_CONF, **(settings or {})}):
        return materialize_as_parquet(rows)


def store_with_row_ids(
    rows: DataFrame, id_col: str, settings: Mapping[str, str] | None = None
) -> DataFrame:
    """Add a unique id to every row, including duplicates, and ``store`` the result."""
    return store(rows.withColumn(id_col, monotonically_increasing_id()), settings)


def is_small_table(rows: DataFrame) -> bool:
    """Count the rows of a materialized narrow table and return whether they fit in one task."""
    return rows.count() <= MAX_BROADCAST_ROWS


def broadcast_if_few(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized narrow table if its row count is small enough."""
    return broadcast(rows) if is_small_table(rows) else rows


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it doesn't collide with a column of ``rows``."""
    existing = {column.lower() for column in rows.columns}
    while name in existing:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def lower_ascii(text: Column) -> Column:
    """Lowercase only A to Z, using the much faster ``lower`` for pure ASCII text."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, _UPPER_CASE, _UPPER_CASE.lower())
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def text_key() -> Column:
    """Hash the text for use as a join key alongside ``doc_id``, which may be null or duplicated."""
    return xxhash64("text")


def join_group_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Left-join a materialized summary that has one row per key, with the group size in ``n_rows``.

    To avoid skew, a bounded number of the largest groups is broadcast and their rows are salted by
    the hash of ``salt_cols``. Every other group is tiny or under 1 / MAX_HOT_GROUPS of all rows.
    """
    if summary.count() <= MAX_HOT_GROUPS:
        return rows.join(broadcast(summary), list(keys), "left")
    values = struct(*(name for name in summary.columns if name not in keys))
    hot_groups = (
        summary.filter(col("n_rows") >= HOT_GROUP_ROWS)
        .orderBy(desc("n_rows"), *keys)
        .limit(MAX_HOT_GROUPS)
        .select(*keys, values.alias("_hot"))
    )
    # A constant salt would be optimised out of the join key.
    default_salt = F.hash(*keys) % 2
    cold_groups = summary.select(
        *keys, default_salt.alias("_salt"), values.alias("_cold")
    )
    salt = when(isnull("_hot"), default_salt).otherwise(F.hash(*salt_cols))
    return (
        rows.join(broadcast(hot_groups), list(keys), "left")
        .withColumn("_salt", salt)
        .join(cold_groups, [*keys, "_salt"], "left")
        .withColumn("_values", coalesce("_hot", "_cold"))
        .select(*rows.columns, "_values.*")
    )


def lowest_hashes(rows: DataFrame, group_cols: Sequence[str], k: int) -> DataFrame:
    """Return the ``k`` lowest distinct ``hash`` values in each of a few groups, with their rank.

    Hashes are uniform, so the group size gives an upper bound for the lowest ``k``, and only hashes
    within it are ranked. The chance that fewer than ``k`` fall within the bound is one in billions.
    """
    distinct = store(rows.distinct())
    keys = [*group_cols, "_all"]
    distinct = distinct.withColumn("_all", isnotnull("hash"))
    fraction = (k + 7 * k**0.5 + 20) / count("*")
    bounds = distinct.groupBy(*keys).agg(((2 * fraction - 1) * 2.0**63).alias("_bound"))
    candidates = distinct.join(broadcast(bounds), keys).filter("hash <= _bound")
    return top_per_group(candidates, ["hash"], keys, k).drop("_all", "_bound")


def join_document_values(
    docs: DataFrame, values: DataFrame, struct_col: str
) -> DataFrame:
    """Left-join ``values``, unique by ``doc_id`` and ``text_key``, as the struct ``struct_col``."""
    lookup = broadcast_if_small(
        values.select(struct("*").alias(struct_col)), MAX_BROADCAST_BYTES
    )
    same_id = col("doc_id").eqNullSafe(col(struct_col)["doc_id"])
    return docs.join(
        lookup, same_id & (text_key() == col(struct_col)["text_key"]), "left"
    )


def filter_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter ``docs`` by ``keep_flags``, which has one (doc_id, text_key, kept) per input row.

    If only some rows with the same id and text are marked kept, only the first one is returned,
    ordered by the other columns.
    """
    group_flags = keep_flags.groupBy("doc_id", "text_key").agg(
        bool_and("kept").alias("all_stay"), bool_or("kept").alias("one_stays")
    )
    groups_with_drops = store(group_flags.filter(~col("all_stay")).drop("all_stay"))
    temp_col = unique_column_name(docs, "fate")
    flagged = join_document_values(docs, groups_with_drops, temp_col)
    unaffected = flagged.filter(isnull(temp_col)).drop(temp_col)
    if groups_with_drops.filter("one_stays").isEmpty():
        return unaffected
    duplicates = flagged.filter(col(temp_col)["one_stays"]).drop(temp_col)
    window = Window.partitionBy("doc_id", text_key()).orderBy(temp_col)
    deduplicated = (
        duplicates.withColumn(temp_col, to_json(struct("*")))
        .withColumn(temp_col, row_number().over(window))
        .filter(col(temp_col) == 1)
    )
    return unaffected.union(deduplicated.drop(temp_col))
