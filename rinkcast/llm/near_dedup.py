"""Near-duplicate detection with b-bit MinHash, verified against the full shingle sets.

1. Sketch every document and collapse documents with identical shingle sets into one node.
2. Compare the packed signatures of nodes that share an LSH band to form candidate groups.
3. Fetch only the candidates' texts, once each, and link them by exact Jaccard similarity.

Many documents can be similar without reaching the threshold, such as pages built from a template.
Their LSH buckets are merged whole into a candidate group, which is then split by its rarest
shingles to avoid an all-pairs comparison.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    octet_length,
    struct,
)

from rinkcast.llm.arrays import chunked_text_udf
from rinkcast.llm.components import components, with_component_leaders
from rinkcast.llm.frames import (
    broadcast_if_few,
    filter_documents,
    store,
    store_with_row_ids,
    text_key,
    join_document_values,
    join_group_summary,
)
from rinkcast.llm.linking import link_groups, drop_singleton_groups, tie_groups
from rinkcast.llm.minhash import SKETCH_SCHEMA, MinHash
from rinkcast.llm.rare_shingles import split_candidate_groups

# Every permutation scans a chunk's shingles, so they should fit in the CPU cache.
_SKETCH_CHUNK_BYTES = 1 << 19


def _find_candidate_groups(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the nodes linked by LSH band and signature, with their component as ``group``."""
    buckets = nodes.select(
        explode("bands").alias("group"), "node", lit(0).alias("weight")
    )
    signatures = nodes.select("node", "signature")
    links = link_groups(
        drop_singleton_groups(buckets), signatures, minhash.by_signature, tie_groups
    )
    members = nodes.drop("digest", "bands", "n_rows").join(components(links), "node")
    return store(members.withColumnRenamed("component", "group"))


def _link_split_groups(
    texts: DataFrame, minhash: MinHash, members: DataFrame
) -> DataFrame:
    subgroups = split_candidate_groups(
        texts.join(broadcast_if_few(members), "node"), minhash
    )
    return link_groups(drop_singleton_groups(subgroups), texts, minhash.by_full_sets)


def _find_verified_links(
    docs: DataFrame, nodes: DataFrame, minhash: MinHash
) -> DataFrame:
    members = _find_candidate_groups(nodes, minhash)
    candidates = members.select("first.doc_id", "first.text_key", "node", "signature")
    texts = join_document_values(docs.select("doc_id", "text"), candidates, "wanted")
    texts = texts.filter(isnotnull("wanted")).select(
        "wanted.node", "wanted.signature", "text"
    )
    # The join only produces duplicates when input rows share both doc_id and text.
    texts = store(texts if members.filter("repeats").isEmpty() else texts.distinct())
    link_scattered = partial(_link_split_groups, texts, minhash)
    return link_groups(
        drop_singleton_groups(members), texts, minhash.by_full_sets, link_scattered
    )


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return doc_id, text_key, n_shingles, component_id and kept for each input row.

    ``component_id`` is the smallest doc_id in the connected component of near-duplicates, and that
    row is marked ``kept``. A text that is null or has no words has no shingles, is never linked and
    is always kept. Every row counts as a document, even with a null or duplicate id. One row is
    kept per component, preferring non-null ids. Texts are compared in full, without truncation.
    """
    sketch = chunked_text_udf(minhash.sketch, SKETCH_SCHEMA, _SKETCH_CHUNK_BYTES)(
        "text"
    ).alias("sketch")
    metadata_cols = text_key().alias("text_key"), octet_length("text").alias("weight")
    rows = docs.select("doc_id", *metadata_cols, sketch).select(
        "doc_id", "text_key", "weight", "sketch.*"
    )
    # Empty shingle sets must not match each other, so give each a unique digest.
    digest = expr("if(n_shingles > 0, digest, binary(string(row)))")
    rows = store_with_row_ids(rows, "row").withColumn("digest", digest)
    sort_keys = isnull("doc_id").alias("nameless"), "doc_id", "text_key"
    first = F.min(struct(*sort_keys, "row"))
    has_duplicates = first["row"] != min_by("row", struct(*sort_keys, -col("row")))
    summary_aggs = (
        first.alias("first"),
        has_duplicates.alias("repeats"),
        count("*").alias("n_rows"),
    )
    sketch_aggs = [
        F.first(name).alias(name) for name in ("weight", "bands", "signature")
    ]
    nodes = (
        rows.filter("n_shingles > 0").groupBy("digest").agg(*summary_aggs, *sketch_aggs)
    )
    nodes = store(nodes.withColumn("node", col("first.row")))

    links = _find_verified_links(docs, nodes, minhash)
    with_leaders = with_component_leaders(
        nodes.select("digest", "node", "first", "n_rows"), links
    )
    return join_group_summary(rows, with_leaders, ["digest"], ["row"]).selectExpr(
        "doc_id",
        "text_key",
        "n_shingles",
        "coalesce(leader.doc_id, doc_id) AS component_id",
        "coalesce(leader.row = row, true) AS kept",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows marked ``kept`` by ``find_near_duplicates``, with all input columns."""
    return filter_documents(docs, find_near_duplicates(docs, minhash))
