import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from rinkcast.llm import simhash
from rinkcast.llm.components import components
from rinkcast.llm.simhash import (
    link_similar_fingerprints,
    drop_similar,
    find_similar,
    fingerprints,
)
from tests.llm.corpus import (
    documents,
    brute_force_components,
    ids_and_texts,
    random_text,
    replace_random_words,
)
from tests.support import assert_rows


def fingerprint(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + width]).encode(), 42) for i in starts
    ]
    bits = [
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    ]
    return sum(is_set << bit for bit, is_set in enumerate(bits))


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    (expected,) = spark.range(1).select(xxhash64(lit("één twee"))).first()
    assert fingerprints(3, pa.array(["\téén\x0b TWEE\n"])).to_pylist() == [expected]


def test_components_match_brute_force(spark, as_if_large):
    rng = random.Random(3)
    base_texts = [
        random_text(rng, rng.choice([1, 2, 3, 4, 400, 900])) for _ in range(20)
    ]
    texts = [
        replace_random_words(rng, text, rng.randint(0, 1)) for text in base_texts * 4
    ]
    texts += [
        None,
        "",
        " \n",
        base_texts[0].upper(),
        "a\xa0b",
        "long text " * 35_000 + "end",
    ]
    simhashes = [fingerprint(text, 3) for text in texts]
    roots = brute_force_components(simhashes, lambda a, b: (a ^ b).bit_count() <= 2)
    assert any(simhashes[root] != doc_hash for root, doc_hash in zip(roots, simhashes))
    actual = find_similar(
        documents(spark, enumerate(texts)), width=3, radius=2
    ).collect()
    assert_rows(
        [
            (row.doc_id, row.fingerprint % 2**64, row.component_id, row.kept)
            for row in actual
        ],
        [
            (doc_id, simhashes[doc_id], root, doc_id == root)
            for doc_id, root in enumerate(roots)
        ],
    )


@pytest.mark.parametrize(("radius", "block_prints"), [(2, 20), (3, 400)])
def test_tile_and_block_pruning_preserves_components(
    spark, monkeypatch, radius, block_prints
):
    monkeypatch.setattr(simhash, "BLOCK_PRINTS", block_prints)
    monkeypatch.setattr(simhash, "TILE_PRINTS", 4)
    rng, simhashes = random.Random(4), [0, 2**64 - 1]
    # These fingerprints have identical popcounts, so they overflow a single block.
    simhashes += [
        1 << rng.randrange(8) | 256 << rng.randrange(8) | 255 << 56 for _ in range(200)
    ]
    for _ in range(1200):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        near_duplicate = rng.choice(simhashes[-30:]) ^ flip_mask
        simhashes.append(near_duplicate if rng.random() < 0.8 else rng.getrandbits(64))
    nodes = np.unique(np.array(simhashes, np.uint64).view(np.int64)).tolist()
    roots = brute_force_components(
        nodes, lambda a, b: ((a ^ b) % 2**64).bit_count() <= radius
    )
    nodes_df = spark.createDataFrame(pa.table({"node": nodes})).repartition(3)
    actual = dict(components(link_similar_fingerprints(nodes_df, radius)).collect())
    assert [actual.get(node, node) for node in nodes] == [nodes[root] for root in roots]


def test_drop_similar_handles_nulls_duplicates_and_empty_input(spark):
    rows = [
        (None, "a b"),
        (2, "A b"),
        (2, "A b"),
        (3, None),
        (4, ""),
        (None, "alone"),
        (3, "own"),
    ]
    docs = documents(spark, rows)
    expected = [(2, "A b"), (3, None), (None, "alone"), (3, "own")]
    assert_rows(ids_and_texts(drop_similar(docs), docs), expected)
    assert find_similar(documents(spark, [])).collect() == []
