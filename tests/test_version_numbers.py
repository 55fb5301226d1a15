"""Tests for version number allocation when writing to a partitioned table."""

import pytest

from rinkcast.sources import folders
from rinkcast.sources.store import read_seasons, replace_partitions
from tests.support import assert_rows


@pytest.fixture
def table(tmp_path):
    return tmp_path / "table"


def write(spark, table_path, *rows):
    seasons_df = spark.createDataFrame(rows, "points int, season int")
    return int(
        replace_partitions(seasons_df, str(table_path), ["season"]).rpartition("=")[2]
    )


def test_write_skips_uncommitted_version_without_listing_versions(
    spark, table, monkeypatch
):
    assert write(spark, table, (1, 2023), (1, 2024)) == 0
    (table / "version=1").mkdir()
    patterns, original_matches = [], folders.matches

    def matches_spy(session, pattern):
        patterns.append(pattern)
        return original_matches(session, pattern)

    monkeypatch.setattr(folders, "matches", matches_spy)
    assert write(spark, table, (2, 2024)) == 2
    assert_rows(read_seasons(spark, str(table)), [(1, 2023), (2, 2024)])
    assert patterns == [f"{table}/version=2/season=*"]


def test_next_write_does_not_restore_rolled_back_version(spark, table, tmp_path):
    write(spark, table, (1, 2023), (1, 2024))
    write(spark, table, (2, 2023))
    (table / "version=1").rename(tmp_path / "withdrawn")
    assert write(spark, table, (3, 2024)) == 2
    assert_rows(read_seasons(spark, str(table)), [(1, 2023), (3, 2024)])
