from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import md5, struct, to_json
from pyspark.sql.types import StructType

from rinkcast.operators.updates import with_null_update_columns
from rinkcast.plans import features, upkeep
from rinkcast.plans.archive import Archive
from rinkcast.settings import DEFAULTS
from rinkcast.sources.store import UpsertTable, read_seasons, replace_seasons
from rinkcast.statements import build_statement
from tests.rows import make_df, stat_row, update_row
from tests.support import assert_matches_sql, assert_rows, file_contents, newest

STORED_ROWS = [
    stat_row(1),
    stat_row(1),
    stat_row(2),
    stat_row(2),
    stat_row(1, season=2023),
]
OLDER_UPDATES = [
    update_row(9, hour=1, i_f_goals=1.0),
    update_row(3, hour=2, i_f_goals=2.0),
]
NEWER_UPDATES = [
    update_row(4, hour=2, i_f_goals=None),
    update_row(5, hour=0, season=2025),
]
EXPECTED_MERGED_ROWS = [
    (1, 2024, None, 4),
    (1, 2025, 10.0, 5),
    (1, 2023, 10.0, None),
    *[(2, 2024, 10.0, None)] * 2,
]


@pytest.fixture
def statistics(spark, tmp_path):
    replace_seasons(
        with_null_update_columns(make_df(spark, "situation_stats", STORED_ROWS)),
        str(tmp_path),
    )
    return str(tmp_path)


def _read_stored_goals(spark, path):
    stats_df = upkeep.read_statistics(spark, path)
    return stats_df.select("player_id", "season", "i_f_goals", "update_id")


@pytest.mark.parametrize(
    "batches",
    [(OLDER_UPDATES, NEWER_UPDATES), (NEWER_UPDATES, OLDER_UPDATES, NEWER_UPDATES, [])],
    ids=["in", "out_of"],
)
def test_merge_is_order_independent_and_idempotent(
    spark, statistics, tmp_path, batches
):
    for batch in batches:
        upkeep.merge_into(statistics, make_df(spark, "situation_updates", batch))
    assert_rows(_read_stored_goals(spark, statistics), EXPECTED_MERGED_ROWS)
    assert len(list(tmp_path.glob("*/season=2023"))) == 1


def test_interrupted_merge_leaves_table_unchanged(spark, statistics, tmp_path):
    initial_rows = _read_stored_goals(spark, statistics).collect()
    # Simulate an interrupted write with a deliberately truncated Parquet file.
    (tmp_path / "version=1/season=2024").mkdir(parents=True)
    (tmp_path / "version=1/season=2024/part-00000-cut.parquet").write_bytes(b"PAR1")
    assert_rows(_read_stored_goals(spark, statistics), initial_rows)
    upkeep.merge_into(
        statistics, make_df(spark, "situation_updates", OLDER_UPDATES + NEWER_UPDATES)
    )
    assert_rows(_read_stored_goals(spark, statistics), EXPECTED_MERGED_ROWS)


def test_read_uses_manifest_instead_of_listing_versions(spark, tmp_path, monkeypatch):
    path = str(tmp_path)
    for version in range(5):
        replace_seasons(
            spark.range(version, version + 1).selectExpr("id", "id % 3 AS season"), path
        )
    expected = [(3, 0), (4, 1), (2, 2)]
    with monkeypatch.context() as patch:
        patch.delattr("rinkcast.sources.folders.matches")
        assert_rows(read_seasons(spark, path), expected)

    # Without a manifest, reads fall back to directory listing and the next write creates one.
    with monkeypatch.context() as patch:
        patch.setattr("rinkcast.sources.manifests.newest", lambda *_: None)
        assert_rows(read_seasons(spark, path), expected)
        replace_seasons(spark.range(1).selectExpr("id", "7 AS season"), path)
    assert_rows(read_seasons(spark, path), [*expected, (0, 7)])


def test_compaction_preserves_rows_and_supersedes_old_versions(spark, tmp_path):
    schema = StructType.fromDDL("key string, value int")
    table = UpsertTable(spark, str(tmp_path), schema, ["key"])
    assert table.read().isEmpty()
    table.upsert(spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], schema))
    table.upsert(spark.createDataFrame([("a", None), (None, 2)], schema))
    table.compact()
    table.compact()
    table.upsert(spark.createDataFrame([("b", 3)], schema))
    assert_rows(table.read(), [("a", None), ("b", 3), (None, 2)])
    assert not any("version=0" in path for path in table.read().inputFiles())


def test_season_rollover_recovers_from_failure_and_matches_full_build(
    spark, rough_dir, tmp_path, monkeypatch
):
    incremental_store = upkeep.SeasonStore(spark, f"{tmp_path}/yearly")
    incremental_store.add(
        Archive.read(spark, rough_dir, replace(DEFAULTS, current_year=2024))
    )
    table_paths = [
        tmp_path / "yearly" / name for name in ("season_table", "examples", "directory")
    ]
    initial_contents = [file_contents(path) for path in table_paths]
    new_season_archive = Archive.read(
        spark, rough_dir, replace(DEFAULTS, first_season=2024)
    )

    def failing_upsert(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UpsertTable, "upsert", failing_upsert)
        incremental_store.add(new_season_archive)
    incremental_store.add(new_season_archive)

    assert all(
        contents.items() < file_contents(path).items()
        for contents, path in zip(initial_contents, table_paths)
    )
    assert_matches_sql(
        incremental_store.seasons(), rough_dir, build_statement("season_table")
    )
    assert_matches_sql(
        incremental_store.directory(), rough_dir, build_statement("player_directory")
    )
    assert_matches_sql(
        incremental_store.training_sets(), rough_dir, build_statement("training_sets")
    )
    full_build_store = upkeep.SeasonStore(spark, f"{tmp_path}/at_once")
    full_build_store.add(Archive.read(spark, rough_dir))
    row_hash = md5(to_json(struct("*")))
    assert_rows(
        incremental_store.examples().select(row_hash),
        full_build_store.examples().select(row_hash).collect(),
    )

    panel = incremental_store.panel()
    features.write_lookbacks(panel, f"{tmp_path}/from_store", labelled=True)
    features.training_sets(spark, rough_dir, str(tmp_path))
    for lookback in (1, 2, 3):
        actual, expected = (
            pq.read_table(
                newest(tmp_path / f"{output_dir}/lookback_{lookback}")
            ).sort_by([("player_id", "ascending"), ("season", "ascending")])
            for output_dir in ("from_store", "training_sets")
        )
        assert len(expected) and actual.to_pydict() == expected.to_pydict()
    feature_names, _, latest_df = panel.dataset(1)
    assert len(latest_df.first().features) == len(feature_names)
