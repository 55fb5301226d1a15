"""Test the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

from rinkcast.operators.joins import broadcast_if_small, join_null_safe, join_salted
from rinkcast.operators.ranking import with_row_number
from rinkcast.plans import drafts, ensembles, features, links, scoring, seasons
from rinkcast.plans.archive import Archive
from rinkcast.plans.datasets import PlayerPanel, build_wide_careers
from tests.rows import box_row, stat_row, write_tables
from tests.support import assert_rows, sample_dir


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        links.link_providers,
        links.link_near_misses,
        scoring.league_points,
        scoring.season_ranks,
        scoring.team_stints,
        features.holdout_splits,
        ensembles.ensemble_spread,
        ensembles.ensemble_size_curve,
        drafts.parse_own_lists,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, plan_of, many_partitions, monkeypatch, job
):
    monkeypatch.setattr("rinkcast.operators.joins.MAX_BROADCAST_BYTES", -1)
    plan = plan_of(job(spark, sample_dir("sf0.001")))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|BatchEvalPython", plan)
    # No input is under the broadcast threshold here, so any broadcast has skipped the size check.
    assert "Broadcast" not in plan


def test_season_table_shuffles_no_metric_arrays_and_pushes_down_season_filter(
    spark, plan_of
):
    plan = plan_of(
        Archive.read(spark, sample_dir("sf0.001")).seasons.filter("season = 2024")
    )
    assert "array(icetime" not in plan
    assert re.search(r"PushedFilters: .*EqualTo\(season,2024\)", plan)
    assert plan.count("FileScan") == 2


def test_wide_season_table_scans_stats_once(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, situation_stats=[stat_row()], box_scores=[box_row()]
    )
    archive = Archive.read(spark, data_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = archive.all_stats.mapInArrow(count_rows, archive.all_stats.schema)
    assert (
        seasons.store_season_table(
            Archive(instrumented_df, archive.all_box), str(tmp_path)
        ).count()
        == 1
    )
    assert rows_read.value == 1


def test_histories_pivot_and_lag_metrics_in_one_shuffle(spark, plan_of):
    archive = Archive.read(spark, sample_dir("sf0.001"))
    plan = plan_of(
        build_wide_careers(archive.with_vectors(archive.settings.seasons), 3)
    )
    plan_above_union = plan[: plan.index("Union")]
    assert re.findall(r"Exchange (\w+\(\w+)", plan_above_union) == [
        "hashpartitioning(player_id"
    ]
    assert "Exchange" not in plan[plan.index("Union") : plan.index("FileScan")]


def test_season_vector_is_stored_once_and_lagged_without_shuffle(
    spark, plan_of, tmp_path
):
    years = range(2020, 2025)
    stats = [stat_row(1, year, games_played=year) for year in years]
    box = [box_row(1, year, games=str(year)) for year in years]
    data_dir = write_tables(tmp_path, situation_stats=stats, box_scores=box)
    histories_df = PlayerPanel.build(Archive.read(spark, data_dir)).histories
    (career,) = spark.read.parquet(*histories_df.inputFiles()).collect()
    assert sorted(career.vectors) == list(years) and "vector" not in str(
        career.histories
    )
    games_df = histories_df.filter("span = 3").selectExpr(
        *(f"vector_lag{lag}[0]" for lag in range(3))
    )
    assert sorted(games_df.collect()) == [
        (year, year - 1, year - 2) for year in years[2:]
    ]
    assert "Exchange" not in plan_of(histories_df)


def test_history_is_unchanged_when_player_exceeds_row_limit(
    spark, rough_dir, monkeypatch
):
    def compute_row_hashes():
        histories_df = PlayerPanel.build(
            Archive.read(spark, rough_dir), max_lookback=1
        ).histories
        return histories_df.selectExpr("xxhash64(*)").collect()

    expected = compute_row_hashes()
    monkeypatch.setattr("rinkcast.operators.pivot.MAX_ROWS_PER_PLAYER", 12)
    assert_rows(compute_row_hashes(), expected)


def test_feature_vectors_compile_without_codegen_fallback(spark, configure):
    configure({"spark.sql.codegen.fallback": "false"})
    assert (
        len(
            features.feature_vectors(spark, sample_dir("sf0.001")).collect()[0].features
        )
        > 2200
    )


def test_league_scoring_does_not_reshuffle_season_table(spark, plan_of):
    plan = plan_of(scoring.league_points(spark, sample_dir("sf0.001")))
    assert not re.search(r"hashpartitioning\(league_id#\d+L, player_id", plan)


def test_leader_jobs_apply_limit_before_shuffle(spark, plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(scoring.league_leaders(spark, sample_dir("sf0.001"))),
    )
    assert "TakeOrderedAndProject" in plan_of(
        scoring.last_season_leaders(spark, sample_dir("sf0.001"))
    )


def test_aqe_splits_skewed_partition_when_joining_to_own_aggregate(
    spark, plan_of, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    skewed_df = spark.range(90_000, numPartitions=9).select(
        "id", expr("IF(id % 3 = 0, NULL, id) AS key")
    )
    joined_df = join_null_safe(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in plan_of(joined_df)


def test_salted_join_distributes_hot_key_and_keeps_all_matches(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr("rinkcast.operators.joins.ROWS_PER_SALT", 20)
    skewed_df = spark.range(900).select("id", expr("IF(id % 3 = 0, id, NULL) AS key"))
    lookup_df = spark.createDataFrame(
        [(None, "a"), (None, "b"), (3, "c"), (4, "d")], ["key", "label"]
    )
    joined_df = join_salted(skewed_df, lookup_df, keys=["key"], spread=["id"])
    assert_rows(joined_df, join_null_safe(skewed_df, lookup_df, ["key"]).collect())
    assert (
        max(
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 400
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (100, False)])
def test_broadcasts_only_below_size_threshold(
    spark, plan_of, many_partitions, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr("rinkcast.operators.joins.MAX_BROADCAST_BYTES", limit)
    joined_df = spark.range(1000).join(broadcast_if_small(spark.range(50)), "id")
    assert ("Broadcast" in plan_of(joined_df)) == is_broadcast
    assert joined_df.count() == 50


def test_single_group_is_ranked_across_partitions(spark, many_partitions):
    df = spark.range(20_000).withColumn("team", lit("KRV"))
    partition_sizes_df = (
        with_row_number(df, ["id"], ["team"])
        .groupBy(spark_partition_id())
        .agg(F.count("place"))
    )
    assert max(count for _, count in partition_sizes_df.collect()) < 12_000
