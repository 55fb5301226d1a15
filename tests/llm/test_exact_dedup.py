import random
from collections import defaultdict

import pyarrow.parquet as pq

from rinkcast.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import documents, ids_and_texts, physical_plan
from tests.support import assert_rows

LONG = "Long é " * 200_000

# doc_id, text, and the expected keep_id, group_size and kept.
CASES = [
    (1, "Same", 9, 3, False),
    (9, "sAME", 9, 3, True),
    (None, "same", 9, 3, False),
    (2, "É A", 3, 2, False),
    (3, "É a", 3, 2, True),
    (4, "é a", 4, 1, True),
    (5, None, 6, 2, False),
    (6, "", 6, 2, True),
    (7, "twice", 7, 2, True),
    (7, "twice", 7, 2, False),
    (None, "no id", None, 1, True),
    (-(2**63), LONG, 2**63 - 1, 2, False),
    (2**63 - 1, LONG.replace("L", "l"), 2**63 - 1, 2, True),
    (10, LONG + ".", 10, 1, True),
]


def run_exact_dedup(docs, index, n_batches=1):
    return find_exact_duplicates(docs, index, n_batches).drop("text_key", "digest")


def test_edge_cases_with_batched_find_then_drop(spark, tmp_path):
    docs = documents(spark, [case[:2] for case in CASES])
    index = DigestIndex.open(spark, str(tmp_path), 4)
    assert_rows(
        run_exact_dedup(docs, index, 3), [(case[0], *case[2:]) for case in CASES]
    )
    deduplicated = ids_and_texts(drop_exact_duplicates(docs, index), docs)
    assert_rows(deduplicated, [case[:2] for case in CASES if case[4]])
    assert spark.table(index.table).count() == len(deduplicated)


def test_matches_in_memory_grouping(spark, tmp_path):
    rng, groups = random.Random(1), defaultdict(list)
    rows = [
        (n, "".join(rng.choices("aAéÉ ", k=rng.randrange(4)))) for n in range(-300, 300)
    ]
    for doc_id, text in rows:
        groups[text.encode().lower()].append(doc_id)
    expected = [
        (n, max(ids), len(ids), n == max(ids)) for ids in groups.values() for n in ids
    ]
    index = DigestIndex.open(spark, str(tmp_path), 4)
    assert_rows(run_exact_dedup(documents(spark, rows), index, 2), expected)


def test_aggregation_is_materialized_before_index_join(spark, tmp_path):
    duplicates_df = spark.range(1000).selectExpr(
        "binary(string(id % 2)) AS digest", "id"
    )
    joined_df = DigestIndex.open(spark, str(tmp_path), 4).join(
        duplicates_df.groupBy("digest").max(), "anti"
    )
    assert "Aggregate" not in physical_plan(joined_df)
    assert spark.read.parquet(*joined_df.inputFiles()).count() == 2


def test_index_deduplicates_across_batches(spark, tmp_path, monkeypatch):
    ids_per_batch, original_add = [], DigestIndex.add

    def add_spy(index, entries):
        ids_per_batch.append(sorted(row.keep_id for row in entries.collect()))
        original_add(index, entries)

    monkeypatch.setattr(DigestIndex, "add", add_spy)
    index = DigestIndex.open(spark, str(tmp_path), 4)
    run_exact_dedup(
        documents(spark, [(0, "a"), (1, "A"), (2, "b"), (8, "a"), (9, "c")]), index, 2
    )
    assert ids_per_batch == [[8, 9], [1, 2]]
    assert_rows(spark.table(index.table).select("keep_id"), [(2,), (8,), (9,)])


def test_reopened_index_deduplicates_new_documents(spark, tmp_path):
    index = DigestIndex.open(spark, str(tmp_path), 4)
    run_exact_dedup(
        documents(spark, [(doc_id, f"text {doc_id}") for doc_id in range(50)]), index
    )
    spark.sql(f"DROP TABLE {index.table}")

    index = DigestIndex.open(spark, str(tmp_path), 16)
    new_rows = [(70, "TEXT 1"), (2, "text 2"), (71, "text 2"), (72, "new")]
    expected = [
        (70, 1, 1, False),
        (2, 2, 2, True),
        (71, 2, 2, False),
        (72, 72, 1, True),
    ]
    assert_rows(run_exact_dedup(documents(spark, new_rows), index), expected)
    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in tmp_path.rglob("*.parquet")
    ]
    assert index.n_buckets == 4 and sum(map(len, digests_per_file)) == 51
    assert all(digests == sorted(digests) for digests in digests_per_file)

    entries = spark.range(3).selectExpr("unhex(md5(string(id))) AS digest")
    plan = physical_plan(index.join(entries, "left_anti"))
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_empty_input(spark, tmp_path):
    assert (
        run_exact_dedup(
            documents(spark, []), DigestIndex.open(spark, str(tmp_path)), 2
        ).collect()
        == []
    )
