"""Test that joins that fan out on a hot key keep every row and balance output across partitions."""

import pytest
from pyspark.sql.functions import spark_partition_id

from rinkcast.operators import histories
from rinkcast.operators.linking import FINGERPRINT_COLUMNS
from rinkcast.plans import links
from rinkcast.streaming.provider_link import find_new_matches
from tests.rows import box_row, stat_row, write_tables


@pytest.fixture
def assert_spread(configure):
    configure({"spark.sql.shuffle.partitions": "16"})

    def check(df, n_rows):
        partition_sizes = [
            count for _, count in df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == n_rows and max(partition_sizes) <= n_rows / 4

    return check


def test_history_fan_out_from_single_label_is_balanced(spark, assert_spread):
    seasons_df = spark.range(451).selectExpr(
        "'A-KRV' AS name_key",
        "int(2021 + id div 150) AS season",
        "id AS row_id",
        "1D AS points",
    )
    assert_spread(histories.labelled_name_histories(seasons_df, ["points"], 3), 150**3)


@pytest.mark.parametrize(
    ("job", "difference"),
    [
        (links.link_providers, {}),
        (links.provider_discrepancies, {"goals": "11"}),
        (links.link_near_misses, {"hits": "31"}),
    ],
)
def test_join_with_hot_fingerprint_on_both_sides_is_balanced(
    spark, tmp_path, assert_spread, job, difference
):
    stats = [stat_row(player, player_name="Same") for player in range(2000)]
    box = [box_row(line, player_name="Same", **difference) for line in range(1, 5001)]
    data_dir = write_tables(tmp_path, situation_stats=stats, box_scores=box)
    assert_spread(job(spark, data_dir), 2000 * 5000)


@pytest.mark.parametrize(("n_players", "n_lines"), [(500_000, 1), (1, 500_000)])
def test_join_with_hot_key_in_stream_state_is_balanced(
    spark, assert_spread, n_players, n_lines
):
    records_df = spark.range(-n_players, n_lines).selectExpr(
        "if(id < 0, id, NULL) AS player_id",
        "if(id < 0, NULL, id) AS line_no",
        f"int((id < 0) = {n_players == 1}) AS batch",
        *(
            f"id div 1000000 AS {name}"
            for name in (*FINGERPRINT_COLUMNS, "assists", "plus_minus")
        ),
        "'box2024.csv' AS file_name",
    )
    assert_spread(find_new_matches(records_df, 1), 500_000)
