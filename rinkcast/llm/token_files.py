"""Store a corpus as a single stream of token ids in compressed, indexed blocks.

Documents are range-partitioned by doc_id, and each task splits its partition into chunks of whole
documents, about a million tokens each. A chunk's token ids are split into fixed-size blocks; only
the last block may be shorter. The output directory holds two Parquet tables, so Spark handles the
commit and any file system is supported:

``chunks``  part, chunk, part_start (token offset within the partition), n_ids, n_bytes, block_ids,
            plane_bits, per-document doc_ids and n_tokens, and ``blocks``: for each block, one
            zstandard frame per bit or byte plane.
``index``   part, chunk, start (global token offset), part_start, n_ids and n_bytes. It is written
            last and marks the output as complete.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rinkcast.llm.arrays import binary_column, lengths_to_bounds, text_chunks
from rinkcast.llm.frames import text_key
from rinkcast.llm.planes import (
    BIT_PLANES,
    BYTE_PLANES,
    compress_planes,
    decompress_planes,
)
from rinkcast.llm.tokens import ENCODING_CHUNK_BYTES, ID_TYPE, Encoder
from rinkcast.operators.joins import broadcast_if_small

BLOCK_IDS = 1 << 15

_CHUNK_SCHEMA = (
    "part int, chunk int, part_start long, n_ids long, n_bytes long, block_ids int, "
    "plane_bits int, doc_ids array<long>, n_tokens array<long>, blocks array<array<binary>>"
)
_DOCUMENT_SCHEMA = "part int, doc_id long, part_start long, n_tokens long, ids binary"

# Small row groups keep read batches small and let readers skip chunks they don't need.
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def _write_part(
    encoder: Encoder,
    block_ids: int,
    plane_bits: int,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in text_chunks(batch["text"], ENCODING_CHUNK_BYTES)
    )
    partition_id = TaskContext.get().partitionId()
    offset = 0
    for chunk_id, chunk in enumerate(chunks):
        ids, bounds = encoder.encode(chunk["text"])
        split_points = range(block_ids, len(ids), block_ids)
        blocks = [
            compress_planes(block, plane_bits) for block in np.split(ids, split_points)
        ]
        n_bytes = sum(len(frame) for planes in blocks for frame in planes)
        header = (
            partition_id,
            chunk_id,
            offset,
            len(ids),
            n_bytes,
            block_ids,
            plane_bits,
        )
        fields = *header, chunk["doc_id"].to_pylist(), np.diff(bounds), blocks
        yield pa.record_batch([[field] for field in fields], schema=schema)
        offset += len(ids)


def write_tokens(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    block_ids: int = BLOCK_IDS,
    plane_bits: int = BYTE_PLANES,
) -> None:
    """Tokenize every row and write the token ids in doc_id order to the new directory ``path``.

    Null or empty text encodes to just the end-of-document token. Null doc_ids sort first, and rows
    with duplicate doc_ids are all written, ordered by text hash. A document may span any number of
    blocks.
    """
    if block_ids < 1 or plane_bits not in (BYTE_PLANES, BIT_PLANES):
        raise ValueError("blocks need a positive size and planes of 1 or 8 bits")
    spark = docs.sparkSession
    sort_cols = ["doc_id", "text_key"]
    schema = to_arrow_schema(StructType.fromDDL(_CHUNK_SCHEMA))
    (
        docs.select(col("doc_id").cast("long"), "text", text_key().alias("text_key"))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(
            partial(_write_part, encoder, block_ids, plane_bits, schema), _CHUNK_SCHEMA
        )
        .write.options(**_PARQUET_OPTIONS)
        .parquet(f"{path}/chunks", compression="none")
    )
    chunks = _read_chunks(spark, path)
    # This unpartitioned window only processes one row per write task.
    offset = F.sum("n_ids").over(Window.orderBy("part")) - col("n_ids")
    sizes = chunks.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    joined = chunks.join(
        broadcast_if_small(sizes.select("part", offset.alias("shift"))), "part"
    )
    start = (col("shift") + col("part_start")).alias("start")
    index = joined.select("part", "chunk", start, "part_start", "n_ids", "n_bytes")
    index.write.parquet(f"{path}/index")


def _read_chunks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_CHUNK_SCHEMA).parquet(f"{path}/chunks")


def read_chunk_index(spark: SparkSession, path: str) -> DataFrame:
    """Read each chunk's offset in the token stream and its compressed size."""
    return spark.read.parquet(f"{path}/index")


def _decode_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decompress each chunk into a batch of documents with their token ids."""
    rows = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
    for (chunk,) in (row.to_pylist() for row in rows):
        block_size = chunk["block_ids"]
        n_tokens = np.array(chunk["n_tokens"])
        counts = np.minimum(
            chunk["n_ids"] - np.arange(0, chunk["n_ids"], block_size), block_size
        )
        decode = partial(
            decompress_planes, dtype=ID_TYPE, plane_bits=chunk["plane_bits"]
        )
        ids = np.concatenate(list(map(decode, chunk["blocks"], counts)))
        bounds = lengths_to_bounds(n_tokens)
        yield pa.record_batch(
            {
                "part": np.full(len(n_tokens), chunk["part"], np.int32),
                "doc_id": pa.array(chunk["doc_ids"], pa.int64()),
                "part_start": chunk["part_start"] + bounds[:-1],
                "n_tokens": n_tokens,
                "ids": binary_column(ids, bounds),
            }
        )


def _extract_documents(chunks: DataFrame, index: DataFrame) -> DataFrame:
    """Decode the documents in ``chunks`` without shuffling their token ids."""
    partition_offsets = index.selectExpr(
        "part", "start - part_start AS shift"
    ).distinct()
    return (
        chunks.mapInArrow(_decode_chunks, _DOCUMENT_SCHEMA)
        .join(broadcast_if_small(partition_offsets), "part")
        .selectExpr("doc_id", "shift + part_start AS start", "n_tokens", "ids")
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read all documents: doc_id, start (global offset), n_tokens and little-endian 32-bit ids."""
    return _extract_documents(_read_chunks(spark, path), read_chunk_index(spark, path))


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the documents fully contained in the token range ``[start, stop)``.

    The schema matches ``read_tokens``. The index is used to prune chunks outside the range before
    decoding.
    """
    overlaps_range = f"start < {stop:d} AND start + n_ids > {start:d}"
    index = read_chunk_index(spark, path).where(overlaps_range)
    key = struct("part", "chunk")
    first, last = index.agg(F.min(key), F.max(key)).first()
    chunk_filter = "false"
    if first:
        chunk_filter = (
            f"part BETWEEN {first.part} AND {last.part} "
            f"AND (part > {first.part} OR chunk >= {first.chunk}) "
            f"AND (part < {last.part} OR chunk <= {last.chunk})"
        )
    documents = _extract_documents(_read_chunks(spark, path).where(chunk_filter), index)
    return documents.where(f"start >= {start:d} AND start + n_tokens <= {stop:d}")
