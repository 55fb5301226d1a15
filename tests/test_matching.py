"""Test name normalization, near-miss matching and connected components against brute force."""

import random
import re
import unicodedata

from pyspark.sql.functions import col

from rinkcast.functions.text import normalize_name
from rinkcast.operators.components import connected_components
from rinkcast.operators.near_misses import find_near_misses
from tests.support import assert_rows

_SIDES_SCHEMA = (
    "side string, season int, player_name string, link_games int, link_shots double, "
    "link_hits double, player_id bigint, file_name string, line_no bigint"
)


def _normalize_name(name: str) -> str:
    base_chars = [
        c
        for c in unicodedata.normalize("NFD", name)
        if unicodedata.category(c)[0] != "M"
    ]
    return re.sub(" +", " ", "".join(base_chars).lower().strip(" "))


def _edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def test_normalize_name_matches_unicode_decomposition(spark):
    names = ["Zoë  ÅKERS ", "Zoë", "İlker Ødegård", "Йордан", "ﬁn\tŁ", " ́ a", "한", ""]
    df = spark.createDataFrame([(name,) for name in [*names, None]], "name string")
    normalized_df = df.select("name", normalize_name(col("name")))
    assert_rows(
        normalized_df,
        [*((name, _normalize_name(name)) for name in names), (None, None)],
    )


def test_find_near_misses_returns_all_close_pairs_in_large_groups(
    spark, many_partitions
):
    rng = random.Random(3)

    def generate_records(integer_shots: bool) -> list[tuple]:
        names = [
            "".join(rng.choices("abÁ\U0001f3d2", k=rng.randrange(11)))
            for _ in range(150)
        ]
        step = 1 if integer_shots else 0.5
        counts = [
            (rng.randint(-3, 6), rng.randint(0, 12) * step, rng.randint(3, 6))
            for _ in range(150)
        ]
        return [(name, 1, 0, 0) for name in names] + [
            ("Ari Vale", *count) for count in counts
        ]

    stats = generate_records(integer_shots=False)
    box = generate_records(integer_shots=True)
    rows = [
        (side, 2024, name, games, float(shots), float(hits), i, "f", i)
        for side, records in (("stats", stats), ("box", box))
        for i, (name, games, shots, hits) in enumerate(records)
    ]
    expected = []
    for player_id, (name, *counts) in enumerate(stats):
        for line_no, (box_name, *box_counts) in enumerate(box):
            name_distance = _edit_distance(
                _normalize_name(name), _normalize_name(box_name)
            )
            stat_distance = float(sum(abs(a - b) for a, b in zip(counts, box_counts)))
            if (name_distance == 0 and stat_distance <= 2) or (
                stat_distance == 0 and name_distance <= 3
            ):
                expected.append((player_id, line_no, name_distance, stat_distance))

    actual_df = find_near_misses(spark.createDataFrame(rows, _SIDES_SCHEMA))
    assert_rows(
        actual_df.select("player_id", "line_no", "name_distance", "stat_distance"),
        expected,
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(4)
    nodes = rng.sample(range(-500, 500), 700)
    chain = nodes[:300]
    star = nodes[300:600]
    random_graph = nodes[600:]
    edges = list(zip(chain, chain[1:])) + [(max(star), node) for node in star]
    edges += [
        (node, rng.choice(random_graph[:i]))
        for i, node in enumerate(random_graph)
        if i
        for _ in "ab"
    ]
    actual_df = connected_components(
        spark.createDataFrame([*edges, (900, 900)], "a bigint, b bigint")
    )
    components = chain, star, random_graph
    assert_rows(
        actual_df,
        [
            (node, min(members))
            for members in components
            for node in members
            if node != min(members)
        ],
    )
