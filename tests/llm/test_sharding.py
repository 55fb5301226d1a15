import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from rinkcast.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import documents, random_text
from tests.llm.test_bins import serial_best_fit
from tests.support import assert_rows

RNG = random.Random(1)
ROWS = [
    *((doc_id, random_text(RNG, RNG.randint(1, 150))) for doc_id in range(200)),
    *((doc_id, "a third of all rows") for doc_id in range(200, 300)),
    *[(300, None), (301, ""), (None, "no id"), (302, "twice"), (302, "twice")],
    (303, "long " * 100_000),
]


def encode_text(text):
    return (text or "").encode()


def test_capacity_sharding_matches_serial_best_fit_and_writes_in_order(spark, tmp_path):
    docs = documents(spark, ROWS)
    manifest = assign_shards(docs, capacity=4000)
    rows = manifest.collect()
    expected = [
        (doc_id, len(encode_text(text)) + 8, zlib.crc32(encode_text(text)))
        for doc_id, text in ROWS
    ]
    assert_rows([row[:3] for row in rows], expected)

    shards, group_sizes = defaultdict(list), Counter()
    for row in sorted(rows, key=lambda row: row.slot):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
        group_sizes[row.shard, row.text_crc32] += row.size
    assert len(group_sizes) == len({encode_text(text) for _, text in ROWS})
    shard_sizes = [
        sum(row.size for row in shards[shard_id]) for shard_id in range(len(shards))
    ]
    assert shard_sizes == list(map(sum, serial_best_fit(group_sizes.values(), 4000)))

    write_shards(docs, manifest, str(tmp_path / "out"))
    for shard_id, manifest_rows in shards.items():
        files = sorted((tmp_path / f"out/shard_={shard_id}").glob("*.parquet"))
        written_ids = [
            doc_id
            for file in files
            for doc_id in pq.read_table(file)["doc_id"].to_pylist()
        ]
        assert written_ids == [row.doc_id for row in manifest_rows]


def test_empty_input_produces_no_shards(spark):
    assert assign_shards(documents(spark, []), n_shards=24).collect() == []


@pytest.mark.parametrize(
    "limits", [{}, {"capacity": 0}, {"capacity": 9, "n_shards": 2}]
)
def test_requires_exactly_one_positive_limit(spark, limits):
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), **limits)
