import random
import re

import numpy as np
import pyarrow as pa
import pytest

from rinkcast.llm import decontamination
from rinkcast.llm.decontamination import (
    BENCHMARK_SHARD_BYTES,
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from rinkcast.sources.tables import small_table
from tests.llm.corpus import documents, ids_and_texts, random_text
from tests.support import assert_rows

RNG = random.Random(3)
PASSAGES = [random_text(RNG, n_words) for n_words in (40, 13, 12, 25)]
ITEMS = [
    *zip((2, 10, 3, None), PASSAGES),
    *[
        (2, PASSAGES[0]),
        (11, PASSAGES[0][:150]),
        (4, "Word"),
        (5, "?!"),
        (6, None),
        (7, "Ü x"),
    ],
]
ROWS = [
    *(
        (n, f"{random_text(RNG, 30 * n)} {RNG.choice(PASSAGES)}\n{random_text(RNG, 9)}")
        for n in range(30)
    ),
    (30, PASSAGES[1].replace(" ", " -- ").replace("k", "K")),
    (31, PASSAGES[1].rpartition(" ")[0]),
    (32, PASSAGES[1].rpartition(" ")[2]),
    (33, "word " + "other " * 19),
    (34, "word " + "other " * 20),
    (35, "ü x words sword"),
    (36, f"{random_text(RNG, 50_000)} {' '.join(PASSAGES)}"),
    *[(37, None), (38, ""), (39, "..."), (None, PASSAGES[0]), (40, "Ü X"), (40, "Ü X")],
]


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text):
    words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in ITEMS:
        item = split_words(item)
        width = min(13, len(item))
        ngrams = {tuple(item[i : i + width]) for i in range(len(item) - width + 1)}
        for i in range(len(words) - width + 1 if width else 0):
            if tuple(words[i : i + width]) in ngrams:
                hit_positions |= set(range(i, i + width))
                item_ids |= {str(item_id)} - {"None"}
    return (
        len(words),
        len(hit_positions),
        sorted(item_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def benchmark(spark, items=ITEMS):
    return small_table(spark, items, "item_id long, text string")


@pytest.mark.parametrize("share_bytes", [BENCHMARK_SHARD_BYTES, 300])
def test_matches_brute_force_regardless_of_benchmark_shard_size(spark, share_bytes):
    result_df = find_contamination(
        documents(spark, ROWS), benchmark(spark), share_bytes=share_bytes
    )
    assert_rows(
        result_df.drop("spans"),
        [(doc_id, *brute_force_contamination(text)) for doc_id, text in ROWS],
    )


def test_only_contaminated_documents_are_dropped(spark):
    docs = documents(spark, ROWS)
    clean_rows = [row for row in ROWS if not brute_force_contamination(row[1])[-1]]
    assert_rows(
        ids_and_texts(drop_contaminated(docs, benchmark(spark)), docs), clean_rows
    )


def test_span_removal_preserves_surrounding_text(spark):
    docs = documents(
        spark, [(1, f"É ({PASSAGES[0]}), à WORD!"), (2, None), (3, "Word"), (4, "Ok")]
    )
    cleaned = ids_and_texts(cut_contaminated_spans(docs, benchmark(spark)), docs)
    assert_rows(cleaned, [(1, "É (), à !"), (2, None), (3, ""), (4, "Ok")])


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        decontamination.Words, "hashes", lambda self: np.zeros(len(self.ends), "u8")
    )
    items = pa.table({"item_id": ["1", "2"], "text": ["a b", "c d"]})
    index = decontamination._build_index(items, 2)
    span_type = pa.struct({"first_word": pa.int64(), "n_words": pa.int64()})
    (result,) = decontamination._scan_texts(
        index, pa.array(["a c d b"]), pa.array([[]], pa.list_(span_type))
    )
    assert (result["n_hit"].as_py(), result["item_ids"].as_py()) == (2, ["2"])


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).collect() == []
    result_df = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert_rows(result_df, [(1, 2, 0, [], [], False)])
