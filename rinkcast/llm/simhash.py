"""Detect near-duplicate documents with SimHash (Charikar, 2002) and exact tiled comparison.

The Hamming distance of two fingerprints is at least the difference of their population counts, and
the same holds for each byte. Fingerprints are sorted by these eight counts and split into tiles.
Tile pairs whose counts differ by more than the radius are pruned; the rest are compared in full
using XOR and popcount. The same bound determines which tasks a fingerprint is sent to.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, isnull, struct
from xxhash import xxh64_intdigest

from rinkcast.llm.arrays import chunked_text_udf
from rinkcast.llm.components import merge_labels, with_component_leaders
from rinkcast.llm.count_trie import Budget, join_neighbours, pack_counts
from rinkcast.llm.frames import (
    filter_documents,
    store,
    store_with_row_ids,
    text_key,
    join_group_summary,
)

SHINGLE_WORDS = 5
HAMMING_RADIUS = 3
SEED = 42

BLOCK_PRINTS = 1 << 14
TILE_PRINTS = 128

_FINGERPRINT_BYTES = 8
_VOTE_BATCH_SIZE = (1 << 16) - 1


def _compute_fingerprint(text: bytes, width: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(min(width, len(words)))))
    )
    hashes = np.array([xxh64_intdigest(shingle, SEED) for shingle in shingles], "<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * votes > len(hashes)).tobytes()


def fingerprints(width: int, texts: pa.Array) -> pa.Array:
    """Return each text's SimHash as a long: the bits set in over half of its shingle hashes."""
    raw = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    packed = b"".join(_compute_fingerprint(text or b"", width) for text in raw)
    return pa.array(np.frombuffer(packed, "<i8"))


def _population_counts(prints: np.ndarray) -> np.ndarray:
    return (
        np.bitwise_count(prints.view(np.uint8))
        .view(np.int8)
        .reshape(-1, _FINGERPRINT_BYTES)
    )


def _pack_population_counts(prints: pa.Array) -> pa.Array:
    return pa.array(pack_counts(_population_counts(prints.to_numpy())))


class _Tiles(NamedTuple):
    """Sorted fingerprints, with each tile's minimum and maximum population count per byte."""

    prints: np.ndarray
    least: np.ndarray
    most: np.ndarray

    @classmethod
    def cut(cls, rows: pa.RecordBatch) -> "_Tiles":
        simhashes = rows.sort_by("vector")["node"].to_numpy().view(np.uint64)
        counts = _population_counts(simhashes)
        starts = np.arange(0, len(simhashes), TILE_PRINTS)
        return cls(
            simhashes,
            np.minimum.reduceat(counts, starts),
            np.maximum.reduceat(counts, starts),
        )

    def close_pairs(
        self, other: "_Tiles", radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices in ``self`` and ``other`` of pairs within the Hamming radius."""
        for tile_index, (min_counts, max_counts) in enumerate(
            zip(self.least, self.most)
        ):
            start = tile_index * TILE_PRINTS
            tile = self.prints[start : start + TILE_PRINTS, None]
            lower_bounds = (
                np.maximum(min_counts - other.most, other.least - max_counts)
                .clip(0)
                .sum(axis=1)
            )
            candidate_tiles = np.flatnonzero(
                lower_bounds[: tile_index + 1 if other is self else None] <= radius
            )
            for other_start in (candidate_tiles * TILE_PRINTS).tolist():
                distances = np.bitwise_count(
                    tile ^ other.prints[other_start : other_start + TILE_PRINTS]
                )
                if distances.min() <= radius:
                    left, right = np.nonzero(distances <= radius)
                    yield start + left, other_start + right


def _link_within_radius(
    radius: int, residents: pa.RecordBatch, visitors: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of at most one edge per fingerprint, preserving the matches' connectivity."""
    build_tiles = _Tiles.cut(residents)
    for probe_tiles in chain([build_tiles], map(_Tiles.cut, visitors)):
        simhashes = (
            build_tiles.prints
            if probe_tiles is build_tiles
            else np.concatenate([build_tiles.prints, probe_tiles.prints])
        )
        labels = np.arange(len(simhashes))
        probe_offset = len(simhashes) - len(probe_tiles.prints)
        for build_indices, probe_indices in build_tiles.close_pairs(
            probe_tiles, radius
        ):
            labels = merge_labels(labels, build_indices, probe_indices + probe_offset)
        nodes = simhashes.view(np.int64)
        yield pa.record_batch({"node": nodes, "to": nodes[labels]}).filter(
            nodes != nodes[labels]
        )


def link_similar_fingerprints(nodes: DataFrame, radius: int) -> DataFrame:
    """Return edges between the distinct fingerprints in ``node``.

    The edges form the same connected components as all pairs within ``radius`` would.
    """
    vector_udf = arrow_udf(_pack_population_counts, "long")
    vectors = store(nodes.select("node", vector_udf("node").alias("vector")))
    budget = Budget(radius, radius, radius)
    find_edges = partial(_link_within_radius, radius)
    return join_neighbours(
        vectors,
        _FINGERPRINT_BYTES,
        budget,
        BLOCK_PRINTS,
        find_edges,
        "node long, to long",
    )


def find_similar(
    docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return doc_id, text_key, fingerprint (long), component_id and kept for each input row.

    Text is split on ASCII whitespace and A-Z is lowercased. Every occurrence of a ``width``-word
    shingle in the full text contributes its XXH64 to a per-bit majority vote, with ties giving 0.
    A shorter text is a single shingle. Null text or text without words has fingerprint 0, which is
    compared like any other.

    Fingerprints are linked if their Hamming distance is at most ``radius``. ``component_id`` is the
    smallest doc_id in the connected component. Exactly one row with that id is ``kept``, even if
    rows are duplicated. A row with a null id is kept only if no row in its component has an id.
    """
    if width < 1 or radius < 0:
        raise ValueError("width must be positive, and radius not negative")
    simhash_udf = chunked_text_udf(partial(fingerprints, width), "long")
    rows = docs.select(
        "doc_id", text_key().alias("text_key"), simhash_udf("text").alias("fingerprint")
    )
    rows = store_with_row_ids(rows, "row")
    first = F.min(
        struct(isnull("doc_id").alias("nameless"), "doc_id", "text_key", "row")
    )
    nodes = rows.groupBy("fingerprint").agg(
        first.alias("first"), count("*").alias("n_rows")
    )
    nodes = store(nodes).withColumn("node", col("fingerprint"))
    components = with_component_leaders(nodes, link_similar_fingerprints(nodes, radius))
    return join_group_summary(rows, components, ["fingerprint"], ["row"]).selectExpr(
        "doc_id",
        "text_key",
        "fingerprint",
        "coalesce(leader.doc_id, doc_id) AS component_id",
        "coalesce(leader.row = row, true) AS kept",
    )


def drop_similar(
    docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Drop near duplicates, returning the rows that ``find_similar`` keeps with all their columns."""
    return filter_documents(docs, find_similar(docs, width, radius))
