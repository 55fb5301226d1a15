"""Pack documents into training sequences, splitting only those longer than a sequence.

``tokenize_into_pieces`` tokenizes the documents, ``pack_pieces`` assigns each piece a sequence and
offset, and ``assemble_sequences`` concatenates the token ids. Token ids are little-endian unsigned
32-bit integers in a binary column. All pieces form a single bin-packing instance, so the result
doesn't depend on the partitioning.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    expr,
    lit,
    posexplode,
    struct,
)

from rinkcast.llm.arrays import (
    binary_column,
    lengths_to_bounds,
    list_column,
    concat_ranges,
    chunked_text_udf,
)
from rinkcast.llm.bins import Plan, size_counts
from rinkcast.llm.dominance import reduce_instance
from rinkcast.llm.frames import store_with_row_ids
from rinkcast.llm.tokens import ENCODING_CHUNK_BYTES, ID_TYPE, Encoder

SEQUENCE_LENGTH = 4096


def _encode_and_split(encoder: Encoder, capacity: int, texts: pa.Array) -> pa.Array:
    ids, bounds = encoder.encode(texts)
    n_pieces = -(-np.diff(bounds) // capacity)
    starts = np.repeat(bounds[:-1], n_pieces) + concat_ranges(0, n_pieces) * capacity
    return list_column(
        binary_column(ids, np.append(starts, len(ids))), lengths_to_bounds(n_pieces)
    )


def tokenize_into_pieces(
    docs: DataFrame, encoder: Encoder, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each document and split it every ``capacity`` tokens.

    Returns doc_id, piece, start, length and ids. A null or empty text produces only the end token.
    Duplicate rows and rows with a null doc_id are tokenized like any other.
    """
    tokenize_udf = chunked_text_udf(
        partial(_encode_and_split, encoder, capacity),
        "array<binary>",
        ENCODING_CHUNK_BYTES,
    )
    encoded = docs.select("doc_id", tokenize_udf("text").alias("pieces"))
    return encoded.select("doc_id", posexplode("pieces").alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        expr(f"octet_length(ids) div {ID_TYPE.itemsize}").alias("length"),
        "ids",
    )


def plan_sequences(counts: dict[int, int], capacity: int) -> tuple[Plan, int]:
    """Build a packing plan using dominance reduction, then best-fit for the remaining pieces.

    Returns the plan and the number of sequences fixed by the reduction.
    """
    if max(counts, default=0) > capacity:
        raise ValueError(f"a piece is longer than {capacity} tokens")
    fixed_bins, remaining = reduce_instance(counts, capacity)
    plan = Plan(capacity)
    for sizes, n_bins in fixed_bins:
        plan.fix(sizes, n_bins)
    n_fixed = plan.n_bins
    return plan.best_fit(remaining), n_fixed


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add sequence_id, offset and fixed_by_dominance to rows with a doc_id, piece and length.

    Sequence ids and offsets start at 0 and leave no gaps. Existing columns with these names are
    overwritten. Pieces of equal length are assigned in order of doc_id (nulls first), then piece.
    """
    wrapped = pieces.select(
        "doc_id", "piece", col("length").alias("size"), struct("*").alias("given")
    )
    items = store_with_row_ids(wrapped, "row")
    plan, n_fixed = plan_sequences(size_counts(items), capacity)
    packed_piece = (
        col("given")
        .withField("sequence_id", col("bin"))
        .withField("offset", col("offset"))
        .withField("fixed_by_dominance", col("bin") < n_fixed)
    )
    return (
        plan.apply(items, ["doc_id", "piece", "row"])
        .select(packed_piece.alias("p"))
        .select("p.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with unpadded token ids and ordered doc_ids and offsets."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            ids.alias("ids"),
        )
    )
