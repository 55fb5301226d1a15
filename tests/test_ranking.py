import random
import statistics

import pytest
from pyspark.sql.functions import col, desc

from rinkcast.operators import ranking
from tests.support import assert_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

_rng = random.Random(1)
ROWS = [
    (
        key,
        _rng.choice(["hot"] * 6 + ["a", "b", None]),
        _rng.choice([None, 1.0, 1.0, _rng.random()]),
    )
    for key in range(400)
] + [(400, "lonely", 3.0), (401, "blank", None)]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "key bigint, team string, score double")


def _sorted_team_rows(team):
    team_rows = [row for row in ROWS if row[1] == team]
    return sorted(team_rows, key=lambda row: (row[2] is None, -(row[2] or 0), row[0]))


def _sorted_team_scores(team):
    return [score for _, _, score in _sorted_team_rows(team) if score is not None]


def test_row_numbers_are_consecutive_across_partitions_of_skewed_group(rows):
    numbered_df = ranking.with_row_number(
        rows, [desc("score"), "key"], ["team"], start=1
    )
    assert_rows(
        numbered_df, [(*row, _sorted_team_rows(row[1]).index(row) + 1) for row in ROWS]
    )


def test_row_numbers_without_group_keys(rows):
    numbered_df = ranking.with_row_number(rows, [desc("key")])
    assert_rows(
        numbered_df.select("key", "place"), [(key, 401 - key) for key in range(402)]
    )


def test_duplicates_get_consecutive_row_numbers(spark):
    duplicates_df = spark.range(300).select((col("id") >= 250).alias("late"))
    numbered_df = ranking.with_row_number_allowing_duplicates(
        duplicates_df, ["late"], []
    )
    assert_rows(
        numbered_df, [(row_number >= 250, row_number) for row_number in range(300)]
    )


@pytest.mark.parametrize("average_ties", [False, True])
def test_ties_share_a_rank(rows, average_ties):
    def expected_rank(team, score):
        scores = _sorted_team_scores(team)
        return scores.index(score) + (
            (scores.count(score) + 1) / 2 if average_ties else 1
        )

    ranked_df = ranking.with_ranks(rows, {"rank": ("score", ["team"])}, average_ties)
    assert_rows(
        ranked_df,
        [(*row, expected_rank(*row[1:])) for row in ROWS if row[2] is not None],
    )


@pytest.mark.parametrize("max_gathered", [0, 100, 1000])
def test_medians_are_exact(rows, max_gathered):
    expected = [
        (team, statistics.median(_sorted_team_scores(team)))
        for team in ("hot", "a", "b", None, "lonely")
    ]
    assert_rows(
        ranking.compute_medians(rows, "score", ["team"], "median", max_gathered),
        expected,
    )


def test_top_per_group_respects_limit_with_ties(rows):
    top_df = ranking.top_per_group(rows, [desc("score"), "key"], ["team"], 3)
    teams = {team for _, team, _ in ROWS}
    assert_rows(
        top_df,
        [
            (*row, i)
            for team in teams
            for i, row in enumerate(_sorted_team_rows(team)[:3])
        ],
    )
