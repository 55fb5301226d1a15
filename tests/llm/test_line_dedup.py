import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rinkcast.llm import line_dedup, segments
from rinkcast.llm.arrays import code_points
from rinkcast.llm.count_runs import FAN_OUT, Exchange
from rinkcast.llm.edit_distance import within_distance
from rinkcast.llm.line_dedup import deduplicate_lines, drop_duplicate_lines
from rinkcast.llm.segments import build_length_classes, compute_segment_keys
from tests.llm.corpus import (
    documents,
    brute_force_components,
    ids_and_texts,
    random_text,
)
from tests.support import assert_rows


def edit_distance(source, target, limit=99):
    """Return the unbanded Levenshtein distance, or any value above ``limit`` if it exceeds that."""
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[i] + (source_char != target_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
        if min(row) > limit:
            break
    return row[-1]


def apply_random_edits(rng, line, n_edits):
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(line)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        line = line[:pos] + rng.choice("aé😀 ") * n_inserted + line[pos + n_deleted :]
    return line


@given(
    st.lists(st.text("ab😀", max_size=12), min_size=1, max_size=7), st.integers(0, 5)
)
@settings(deadline=None, max_examples=200)
def test_banded_edit_distance_matches_reference(lines, max_edits):
    left, right = np.divmod(np.arange(len(lines) ** 2), len(lines))
    actual = within_distance(*code_points(pa.array(lines)), left, right, max_edits)
    assert actual.tolist() == [
        edit_distance(a, b) <= max_edits for a in lines for b in lines
    ]
    limits = (left + 2 * right) % (max_edits + 1)
    actual = within_distance(*code_points(pa.array(lines)), left, right, limits)
    assert (
        actual == ([edit_distance(a, b) for a in lines for b in lines] <= limits)
    ).all()


def test_wide_band_edit_distance_matches_reference():
    rng, limits = random.Random(4), np.arange(31)
    for _ in range(150):
        line = random_text(rng, rng.randint(10, 20))
        edited = apply_random_edits(rng, line, rng.randint(0, 35))
        actual = within_distance(
            *code_points(pa.array([line, edited])), [0] * 31, [1] * 31, limits
        )
        assert (actual == (edit_distance(line, edited) <= limits)).all()


@pytest.mark.parametrize(
    ("edits", "shortest", "max_edits"),
    [
        (1, 16, 1),
        (2, 24, 2),
        (3, 40, 3),
        (4, 56, 4),
        (2, 24, 16),
        (8, 120, 16),
        (16, 248, 16),
    ],
)
def test_near_duplicates_pass_segment_projection_and_sketch_filters(
    edits, shortest, max_edits
):
    rng = random.Random(edits)
    lines = [
        random_text(rng, 90)[: rng.randint(shortest, shortest + 80)]
        for _ in range(3000)
    ]
    pairs = [
        sorted((line, apply_random_edits(rng, line, edits)), key=len) for line in lines
    ]
    pairs = [pair for pair in pairs if len(pair[0]) >= shortest]
    classes = build_length_classes(max_edits)
    shorter_keys, longer_keys = (
        zip(*compute_segment_keys(pa.array(side), classes)) for side in zip(*pairs)
    )
    indexed = {(key, tag // 2) for key, tag in shorter_keys if tag % 2 == 0}
    matched = indexed & {(key, tag // 2) for key, tag in longer_keys}
    assert {row for _, row in matched} == set(range(len(pairs)))
    shorter_hashes, longer_hashes = (
        line_dedup._hash_projections(2 * edits + 1, 3, pa.array(side))
        for side in zip(*pairs)
    )
    assert all(
        set(a) & set(b)
        for a, b in zip(shorter_hashes.to_pylist(), longer_hashes.to_pylist())
    )
    sketches = line_dedup.sketches(pa.array([line for pair in pairs for line in pair]))
    is_candidate = line_dedup.by_sketch(
        max_edits, pa.RecordBatch.from_struct_array(sketches)
    )
    assert is_candidate(*np.arange(len(sketches)).reshape(-1, 2).T).all()


def test_matches_brute_force_when_groups_are_split(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(line_dedup, "CROWDED_LINES", 100)
    monkeypatch.setattr(line_dedup, "_COMPARISONS_PER_MOVE", 0)
    monkeypatch.setattr("rinkcast.llm.count_runs.FAN_OUT", 3)
    rng = random.Random(5)
    base_lines = [random_text(rng, rng.randint(1, 9)) for _ in range(40)]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines) + "..", rng.randint(0, 3))
        for _ in range(250)
    ]
    templated = [
        f"Last edited by {''.join(rng.choices('abcdefghij', k=12))}" for _ in range(120)
    ]
    lines += [
        *templated,
        *(apply_random_edits(rng, line, 2) for line in templated[:30]),
        *["", " \t"] * 5,
    ]
    rng.shuffle(lines)

    def are_duplicates(left, right):
        min_length = min(len(left), len(right))
        limit = 2 + (min_length - 24) // 16
        is_candidate = min_length >= 24 and abs(len(left) - len(right)) <= limit
        return left.strip() and (
            left == right or is_candidate and edit_distance(left, right, limit) <= limit
        )

    component_ids = brute_force_components(lines, are_duplicates)
    rows = []
    expected = []
    for start in range(0, len(lines), 5):
        line_ids = range(start, start + 5)
        removed_ids = [i for i in line_ids if component_ids[i] != i]
        expected_text = "\n".join(lines[i] for i in line_ids if i not in removed_ids)
        n_near = sum(lines[i] != lines[component_ids[i]] for i in removed_ids)
        rows.append((start, "\n".join(lines[i] for i in line_ids)))
        expected.append(
            (
                start,
                expected_text,
                [i - start for i in removed_ids],
                len(removed_ids),
                n_near,
            )
        )
    assert_rows(deduplicate_lines(documents(spark, rows)), expected)


def test_line_with_one_word_replaced_is_removed_if_long_enough(spark):
    rng, rows, expected = random.Random(7), [], []
    # Line length, replaced word length, and whether the second line is removed.
    cases = [(39, 3, 0), (40, 3, 1), (119, 8, 0), (120, 8, 1)]
    cases += [(333, 4, 1), (572, 16, 1), (572, 17, 0)]
    for doc_id, (line_length, word_length, n_removed) in enumerate(cases):
        base_text = random_text(rng, 200)[: line_length - word_length - 2]
        lines = [
            f"{base_text[:20]} {letter * word_length} {base_text[20:]}"
            for letter in "xy"
        ]
        rows.append((doc_id, "\n".join(lines)))
        expected.append(
            (
                doc_id,
                "\n".join(lines[: 2 - n_removed]),
                [1] * n_removed,
                n_removed,
                n_removed,
            )
        )
    assert_rows(deduplicate_lines(documents(spark, rows)), expected)


def test_drop_duplicate_lines_handles_edge_cases(spark):
    long_line = random_text(random.Random(6), 40_000)
    cases = [
        ((None, "first\nfirst"), (None, "first")),
        ((1, f"first\n\n{long_line}"), (1, f"\n{long_line}")),
        ((2, f"own\nX{long_line[1:-1]}X"), (2, "own")),
        ((3, f"XXX{long_line}XXX"), None),
        ((3, f"{'Y' * 9}{long_line}{'Y' * 8}"), (3, f"{'Y' * 9}{long_line}{'Y' * 8}")),
        ((4, "own\n \nfirst"), None),
        ((5, "twice\nown"), (5, "twice")),
        ((5, "twice\nown"), (5, "twice")),
        ((5, "same id\nfirst"), (5, "same id")),
        ((6, None), (6, None)),
        ((7, ""), (7, "")),
    ]
    docs = documents(spark, [input_row for input_row, _ in cases])
    assert_rows(
        ids_and_texts(drop_duplicate_lines(docs), docs),
        [expected for _, expected in cases if expected],
    )


def test_digests_sort_by_line_length_and_stay_unique_for_long_lines(spark):
    lengths = [900, 3, 5000, 2046, 40, 5001]
    docs = documents(spark, [(1, "\n".join("x" * length for length in lengths))])
    lines = line_dedup._explode_lines(docs).orderBy("hash_1").collect()
    assert [len(row.line) for row in lines[:4]] == [3, 40, 900, 2046]
    assert len({row.hash_1 for row in lines}) == len(lengths)


def test_empty_input(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []


@pytest.mark.parametrize("n_shards", [5, 300, 10**7])
def test_runs_per_task_are_bounded_by_fan_out(n_shards):
    keys = np.random.default_rng(8).integers(1 << 56, size=100_000)
    runs = list(Exchange(n_shards, 56).runs(0, [keys, np.arange(len(keys))]))
    received = np.hstack([columns for *_, columns in Exchange.arrivals(runs)])
    assert len(runs) <= FAN_OUT and (received[0, np.argsort(received[1])] == keys).all()


def test_large_corpus_is_split_into_small_passes_even_with_one_length_class():
    classes = build_length_classes(16)
    n_keys = np.zeros(len(classes), np.int64)
    n_keys[15] = 4 * 10**9
    passes = list(segments.plan_passes(classes, n_keys))
    assert max(join_pass.n_keys for join_pass in passes) < n_keys.sum() / 10
    for length_class in classes:
        splits = [
            (join_pass.share, join_pass.n_shares)
            for join_pass in passes
            if length_class in join_pass.classes
        ]
        assert splits and splits == [(i, len(splits)) for i in range(len(splits))]


def test_shared_key_files_are_deleted_after_each_pass_and_links_are_deduplicated(
    spark, monkeypatch
):
    monkeypatch.setattr(segments, "SHARD_KEYS", 5000)
    monkeypatch.setattr(line_dedup, "LEAST_MEMBERS_AT_ONCE", 400)
    original_store = line_dedup.store
    original_components = line_dedup.components
    key_files = []
    link_counts = []

    def store_spy(df, *options):
        stored_df = original_store(df, *options)
        if "indexed" in df.columns:
            assert not any(file.exists() for file in key_files)
            key_files.append(Path(urlparse(stored_df.inputFiles()[0]).path))
        return stored_df

    def components_spy(links):
        link_counts.append(links.count())
        return original_components(links)

    monkeypatch.setattr(line_dedup, "store", store_spy)
    monkeypatch.setattr(line_dedup, "components", components_spy)
    rng = random.Random(9)
    lines = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=280)) for _ in range(30)
    ]
    rows = [(doc_id, f"{line}\n{line[:-1]}.") for doc_id, line in enumerate(lines)]
    expected = [(doc_id, line, [1], 1, 1) for doc_id, line in enumerate(lines)]
    assert_rows(deduplicate_lines(documents(spark, rows)), expected)
    assert link_counts == [30] and len(key_files) > 1


def test_find_hot_keys_excludes_rare_keys_in_same_bucket():
    rare_keys = np.arange(1, 200) << 24 | 5 << 8
    keys = np.concatenate(
        [rare_keys, np.full(32, 5 << 8), np.full(31, 6 << 8), np.full(40, 7 << 8)]
    )
    positions, key_ids = segments.find_hot_keys(keys)
    assert keys[positions].tolist() == [5 << 8] * 32 + [7 << 8] * 40
    assert len(set(zip(keys[positions], key_ids))) == len(set(key_ids)) == 2


def test_run_stores_each_node_id_once_for_all_its_keys():
    keys = np.random.default_rng(8).integers(1 << 56, size=5000)
    nodes = np.arange(5000) // 100
    (run,) = Exchange(1, 56).runs(0, [keys, nodes])
    ((*_, received),) = Exchange.arrivals([run])
    assert run["lengths"].to_pylist() == [[5000, 50, 50]] and np.array_equal(
        received, [keys, nodes]
    )


def test_shuffled_keys_take_about_five_bytes_each_and_rarely_collide():
    rng = random.Random(10)
    classes = build_length_classes(16)
    lines = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéж", k=280)) for _ in range(2000)
    ]
    lines.append(f".{lines[0]}.")
    lines = pa.record_batch({"node": np.arange(len(lines)) + (7 << 33), "line": lines})
    join_pass = segments.JoinPass(classes, 0, 1, 0)
    n_keys = len(compute_segment_keys(lines["line"], classes)[0])
    runs = pa.concat_batches(
        list(segments._emit_keys(join_pass, join_pass.exchange(20), [lines]))
    )
    assert runs.nbytes < 5.2 * n_keys
    runs = runs.sort_by([("shard", "ascending"), ("kind", "ascending")])
    members = pa.concat_batches(list(segments._find_shared_keys([runs])))
    assert set(members["node"].to_numpy() - (7 << 33)) == {0, 2000}


@pytest.mark.parametrize("batch_rows", [1, 2, 3, 9])
def test_duplicates_merge_into_first_occurrence_across_batch_boundaries(batch_rows):
    # hash_1, hash_2, doc_id, line and n_rows. Two distinct lines collide on hash_1.
    input_rows = [
        (1, 1, 5, "a", 1),
        (1, 2, 4, "b", 1),
        (1, 1, 7, None, 0),
        (1, 1, None, "a", 1),
    ]
    input_rows += [
        (1, 2, 6, "b", 1),
        (2, 1, 3, None, 0),
        (2, 1, 2, "c", 200),
        (2, 1, 1, "c", 1),
    ]
    columns = ["hash_1", "hash_2", "place", "line", "n_rows"]
    table = pa.Table.from_pylist(
        [dict(zip(columns, row), place={"doc_id": row[2]}) for row in input_rows]
    )
    merged = pa.Table.from_batches(
        line_dedup._merge_sorted_batches(table.to_batches(batch_rows))
    )
    actual = [
        (row["place"]["doc_id"], row["line"], row["n_rows"])
        for row in merged.to_pylist()
    ]
    expected = [(None, "a", 2), (4, "b", 2), (1, "c", 201)]
    expected += [(doc_id, None, 0) for doc_id in (2, 3, 5, 6, 7)]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_frequent_line_duplicates_are_found_without_skew_or_resplitting(
    spark, many_partitions
):
    text_expr = "concat('own ', id % 1500, '\\nfooter') AS text"
    docs = spark.range(3000, numPartitions=4).selectExpr(
        "nullif(id % 1500, 700) AS doc_id", text_expr
    )
    duplicates_df = line_dedup.find_duplicate_lines(docs)
    assert (
        "split(" not in duplicates_df._jdf.queryExecution().optimizedPlan().toString()
    )
    expected = [(doc_id, 1, None, 1, False) for doc_id in range(1500) if doc_id != 700]
    assert_rows(duplicates_df.drop("text_key"), expected)
    partitioned_df = line_dedup._partition_occurrences(docs).selectExpr(
        "spark_partition_id() AS task"
    )
    assert (
        max(size for _, size in partitioned_df.groupBy("task").count().collect()) < 2000
    )
