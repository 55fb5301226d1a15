import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from rinkcast.llm import multi_index
from rinkcast.llm.hard_negatives import MiningConfig, mine_hard_negatives
from rinkcast.llm.multi_index import FULL_SCORE_RANGE, MultiIndex
from rinkcast.sources.tables import small_table
from tests.llm.corpus import COLLIDING_COLUMNS
from tests.support import assert_rows


def run_mining(spark, rows, anchor_stride, config=MiningConfig()):
    df = small_table(spark, rows, "vec_id long, embedding array<double>, label string")
    extra_cols = [
        lit("extra").alias(name)
        for name in (*COLLIDING_COLUMNS, "id", "vector", "is_anchor")
    ]
    return mine_hard_negatives(
        df.select("*", *extra_cols), col("vec_id") % anchor_stride == 0, config
    )


def brute_force_negatives(rows, anchor_stride):
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for anchor_id, query, anchor_label in (
        row for row in valid_rows if row[0] % anchor_stride == 0
    ):
        scored = [
            (sum(a * b for a, b in zip(query, v)), i, label)
            for i, v, label in valid_rows
        ]
        scored = sorted(
            (row for row in scored if abs(row[0]) < 2**63), key=lambda r: (-r[0], r[1])
        )
        for pos_score, pos_id, _ in [
            row for row in scored if row[2] == anchor_label and row[1] != anchor_id
        ][:5]:
            negatives = [
                row
                for row in scored
                if row[2] != anchor_label
                and 30 * pos_score <= 100 * row[0] <= 90 * pos_score
            ]
            for rank, (neg_score, neg_id, _) in enumerate(negatives[:10], 1):
                yield anchor_id, pos_id, rank, neg_id, pos_score, neg_score


def make_clustered_vectors(n_rows, noise):
    rng = np.random.default_rng(5)
    return rng.choice(rng.normal(size=(12, 8)), n_rows) + rng.normal(
        0, noise, (n_rows, 8)
    )


def test_matches_brute_force_scoring(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "BLOCK_QUERIES", 25)
    monkeypatch.setattr(multi_index, "_FIRST_VISIT", 4)
    # Quantize coarsely to produce many ties, and give a third of the rows the same vector.
    vectors = (make_clustered_vectors(3000, 0.4) * 2).round() / 2
    vectors[::3] = vectors[0]
    rows = [
        (i, vector, "abcd"[i // 7 % 4]) for i, vector in enumerate(vectors.tolist())
    ]
    expected = list(brute_force_negatives(rows, 50))
    assert len(expected) > 2500
    assert_rows(run_mining(spark, rows, 50), expected)


def test_edge_cases(spark):
    rows = [
        (0, [1.0, 1.0], "a"),
        (1, [1.0, 0.9], "a"),
        (2, [0.5], "b"),
        (3, [0.3, 0.3, 9.0], "b"),
    ]
    rows += [
        rows[0],
        rows[2],
        (4, [-1.0, -1.0], "a"),
        (5, [-0.5, -0.5], "b"),
        (6, [], "a"),
    ]
    rows += [
        (7, [0.0, 0.0], "b"),
        (8, None, "b"),
        (9, [0.5, None], "b"),
        (None, [0.5], "b"),
    ]
    rows += [(11, [math.nan, 0.5], "b"), (12, [-math.inf], "a"), (13, [0.6], None)]
    rows += [
        (20, [1.0], "alone"),
        (30, [1e12, 0.0], "c"),
        (31, [1e12, 1.0], "c"),
        (32, [1.0], "c"),
    ]
    rows += [(33, [0.25] * 50_000, "b")]
    expected = list(brute_force_negatives(rows, 10))
    assert {row[:2] for row in expected} == {(0, 1), (0, 6), (30, 32)}
    assert_rows(run_mining(spark, rows, 10), expected)
    assert run_mining(spark, [], 10).collect() == []


def test_cells_are_sorted_by_upper_bound_and_scores_stay_within_bounds():
    vectors = (make_clustered_vectors(4000, 0.3) * 256).astype(np.int64)
    index = MultiIndex.build(np.arange(4000), np.zeros(4000), vectors)
    cells = list(index.cells(vectors[0]))
    scores = index.vectors @ vectors[0]
    assert sorted(cell for *_, cell in cells) == list(range(len(index.bounds) - 1))
    assert [cell[0] for cell in cells] == sorted(
        (cell[0] for cell in cells), reverse=True
    )
    for upper_bound, lower_bound, cell in cells:
        cell_scores = scores[index.bounds[cell] : index.bounds[cell + 1]]
        assert ((lower_bound <= cell_scores) & (cell_scores <= upper_bound)).all()


def test_exact_search_prunes_most_vectors():
    vectors = (make_clustered_vectors(20_000, 0.05) * 256).astype(np.int64)
    visited = []
    index = MultiIndex.build(np.arange(20_000), np.zeros(20_000), vectors)

    def accept_all(rows):
        visited.extend(rows)
        return np.ones(len(rows), bool)

    ((ids, _),) = index.search(vectors[0], [FULL_SCORE_RANGE], 10, accept_all)
    assert (
        ids.tolist() == np.argsort(-vectors @ vectors[0], kind="stable")[:10].tolist()
    )
    assert len(visited) < 20_000 / 3


def test_rejects_min_percent_above_max():
    with pytest.raises(ValueError, match="percentages"):
        MiningConfig(least_percent=95)
