"""Test best-fit decreasing and dominance reduction against serial and optimal bin packing."""

import math
from collections import Counter
from functools import cache

from hypothesis import given, settings
from hypothesis import strategies as st

from rinkcast.llm.balanced_tree import insert, pop_ceiling
from rinkcast.llm.bins import Plan
from rinkcast.llm.dominance import reduce_instance
from rinkcast.llm.packing import plan_sequences
from rinkcast.llm.sharding import plan_balanced_shards


def serial_best_fit(sizes, capacity):
    bins = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [items for items in bins if sum(items) + size <= capacity]
        if candidate_bins:
            max(candidate_bins, key=sum).append(size)
        else:
            bins.append([size])
    return bins


def bin_contents(plan):
    bins = [[] for _ in range(plan.n_bins)]
    for run in plan.runs:
        for index in range(run.n_items):
            items = bins[run.first_bin + index // run.per_bin]
            assert sum(items) == run.first_offset + index % run.per_bin * run.run_size
            items.append(run.run_size)
    return bins


def min_bin_count(sizes, capacity):
    @cache
    def solve(remaining):
        """Return the minimum bin count for these items and the minimum load of the last bin."""
        options = []
        for index, size in enumerate(remaining):
            n_bins, load = solve(remaining[:index] + remaining[index + 1 :])
            options.append(
                (n_bins, load + size) if load + size <= capacity else (n_bins + 1, size)
            )
        return min(options, default=(0, capacity))

    return solve(tuple(sorted(sizes)))[0]


@given(st.lists(st.tuples(st.booleans(), st.integers(0, 50)), max_size=200))
@settings(deadline=None)
def test_tree_operations_match_sorted_list(operations):
    tree, keys = None, []
    for index, (is_insert, value) in enumerate(operations):
        if is_insert:
            tree, keys = insert(tree, (value, index)), [*keys, (value, index)]
        else:
            tree, popped = pop_ceiling(tree, (value,))
            assert popped == min((key for key in keys if key[0] >= value), default=None)
            keys = [key for key in keys if key != popped]


def test_tree_stays_balanced_under_sorted_input():
    tree = None
    for value in range(4000):
        tree = insert(tree, (value,))
    for _ in range(3000):
        tree, _ = pop_ceiling(tree, (500,))
    assert tree.height <= 1.45 * math.log2(1002)


@given(st.lists(st.integers(1, 35), max_size=80))
@settings(deadline=None, max_examples=300)
def test_histogram_plan_matches_serial_best_fit(sizes):
    assert bin_contents(Plan(30).best_fit(Counter(sizes))) == serial_best_fit(sizes, 30)


@given(st.lists(st.integers(3, 24), max_size=10))
@settings(deadline=None, max_examples=500)
def test_reduction_preserves_optimal_bin_count(sizes):
    fixed, residual = reduce_instance(Counter(sizes), 30)
    remaining = list(Counter(residual).elements())
    assert all(sum(items) <= 30 for items, _ in fixed)
    assert sorted(
        [size for items, n in fixed for size in items * n] + remaining
    ) == sorted(sizes)
    assert sum(n for _, n in fixed) + min_bin_count(remaining, 30) == min_bin_count(
        sizes, 30
    )


def test_reduction_fixes_singles_pairs_and_triples():
    fixed, residual = reduce_instance({99: 2, 70: 1, 34: 1, 33: 2, 28: 1}, 100)
    assert (fixed, residual) == ([((99,), 2), ((70, 28), 1), ((34, 33, 33), 1)], {})


def test_plan_for_billions_of_items_is_compact_and_near_optimal():
    counts = {size: 10**10 // (size + 50) for size in range(1, 4097)}
    plan, n_fixed = plan_sequences(counts, 4096)
    assert len(plan.runs) < 50_000 and n_fixed > 0
    assert plan.n_bins * 4096 < 1.001 * sum(
        size * count for size, count in counts.items()
    )


@given(
    st.lists(st.integers(8, 400) | st.just(50_000), max_size=150), st.integers(1, 24)
)
@settings(deadline=None)
def test_balanced_shards_cover_all_items_with_bounded_skew(sizes, n_shards):
    shards = bin_contents(plan_balanced_shards(Counter(sizes), n_shards))
    assert len(shards) <= n_shards and sorted(sum(shards, [])) == sorted(sizes)
    assert all(sum(shard) <= sum(sizes) / n_shards + max(sizes) for shard in shards)
