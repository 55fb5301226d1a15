import uuid
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rinkcast.schemas import METRICS
from rinkcast.sources.store import UpsertTable, read_stored_table
from rinkcast.streaming import feed, leaderboard, provider_link
from tests.rows import arrow_table, box_row, prediction_row, stat_row, update_row
from tests.support import assert_rows


@pytest.fixture
def deliver(tmp_path):
    """Provide a helper that writes rows to a new file in a table's inbox and returns the inbox."""

    def write_to_inbox(table_name, *rows):
        inbox = tmp_path / table_name
        inbox.mkdir(exist_ok=True)
        pq.write_table(
            arrow_table(table_name, list(rows)), inbox / f"{uuid.uuid4().hex}.parquet"
        )
        return str(inbox)

    return write_to_inbox


def test_late_and_redelivered_updates_never_overwrite_newer_ones(
    spark, deliver, tmp_path
):
    newer = update_row(1, hour=5, i_f_goals=None)
    older = update_row(2, hour=1, delay_hours=900)
    for rows in ([newer], [older, newer]):
        stats_df = feed.stream_statistics(
            spark, deliver("situation_updates", *rows), str(tmp_path)
        )
    assert_rows(stats_df.select("update_id", "i_f_goals", "n_updates"), [(1, None, 2)])
    assert set(METRICS) <= set(stats_df.columns)


def test_batch_replay_after_post_upsert_failure_is_idempotent(
    spark, deliver, tmp_path, monkeypatch
):
    monkeypatch.setattr("rinkcast.streaming.inbox.MAX_LIVE_VERSIONS", 2)
    inbox = deliver("situation_updates", update_row(1, hour=1, delay_hours=24))
    feed.stream_activity(spark, inbox, str(tmp_path))
    deliver("situation_updates", update_row(2, hour=2, delay_hours=48, season=2025))
    original_upsert = UpsertTable.upsert

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", upsert_then_fail)
        feed.stream_activity(spark, inbox, str(tmp_path))
    deliver("situation_updates", update_row(3, hour=30, team=None))
    assert_rows(
        feed.stream_activity(spark, inbox, str(tmp_path)),
        [
            (date(2025, 10, 1), "L.A", 2, 1, 1, 172_800),
            (date(2025, 10, 2), None, 1, 1, 0, 0),
        ],
    )


def test_local_session_defaults_to_one_state_partition_per_core(
    spark, deliver, tmp_path
):
    session = spark.newSession()
    partitions_key = "spark.sql.shuffle.partitions"
    session.conf.unset(partitions_key)
    feed.stream_activity(
        session, deliver("situation_updates", update_row(1, 0)), str(tmp_path)
    )
    state_dirs = tmp_path.glob("feed_activity_checkpoint/state/0/[0-9]*")
    assert len(list(state_dirs)) == spark.sparkContext.defaultParallelism
    assert session.conf.get(partitions_key, None) is None


def test_new_file_updates_forecasts_for_players_missing_from_it(
    spark, deliver, tmp_path
):
    def run_leaderboard_batch(*rows):
        leaderboard.follow_leaderboard(
            spark, deliver("member_predictions", *rows), str(tmp_path)
        )
        leaderboard_df = read_stored_table(spark, f"{tmp_path}/live_leaderboard")
        return leaderboard_df.select("player_id", "n_files", "prediction")

    assert_rows(run_leaderboard_batch(prediction_row(1, 90.0, "a")), [(1, 1, 90.0)])
    null_name_row = prediction_row(3, 5.0, "c", player_name=None)
    assert_rows(
        run_leaderboard_batch(prediction_row(2, None, "b"), null_name_row),
        [(1, 3, 30.0), (2, 3, 0.0)],
    )


def test_stream_join_appends_each_match_once_regardless_of_arrival_order(
    spark, deliver, tmp_path
):
    def run_link_batch(stat_rows, box_rows):
        inboxes = deliver("situation_stats", *stat_rows), deliver(
            "box_scores", *box_rows
        )
        links_df = provider_link.stream_links(spark, *inboxes, str(tmp_path))
        return links_df.select("player_id", "line_no")

    assert_rows(run_link_batch([stat_row(1)], [box_row(2, hits=None, sog="0")]), [])
    stat_rows = [
        stat_row(1, shifts=9.0),
        stat_row(2, i_f_hits=None, i_f_shotsongoal=-0.0),
    ]
    box_rows = [box_row(1, line_no=line_no) for line_no in range(10, 40)]
    expected = [(2, 4), *((1, line_no) for line_no in range(10, 40))]
    assert_rows(run_link_batch(stat_rows, box_rows + box_rows[:3]), expected)
