from types import SimpleNamespace

import pytest

from rinkcast.session import (
    resolve_output_dir,
    run_concurrently,
    scratch_tables,
    session_default,
    get_checkpoint_dir,
    materialize_as_parquet,
)
from rinkcast.settings import Settings
from rinkcast.sources import folders


def _fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", chosen=[], getCheckpointDir=lambda: None)
    context.setCheckpointDir = context.chosen.append
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_output_dir_is_unique_and_under_configured_checkpoint_dir():
    session = _fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert resolve_output_dir(session).startswith("hdfs:///shared/")
    assert session.sparkContext.chosen == ["hdfs:///shared"]
    assert resolve_output_dir(session) != resolve_output_dir(session)


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(_fake_cluster_session({}))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(3).count, spark.range(1).count]) == [
        3,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_scratch_tables_deletes_only_unretained_tables_in_its_scope(spark):
    def tables_exist(*dfs):
        return [folders.exists(spark, df.inputFiles()[0]) for df in dfs]

    existing_df = materialize_as_parquet(spark.range(1))
    with scratch_tables():
        with scratch_tables() as retain:
            temp_df = materialize_as_parquet(existing_df)
            retained_df = retain(materialize_as_parquet(existing_df))
        assert tables_exist(existing_df, temp_df, retained_df) == [True, False, True]
    assert tables_exist(existing_df, retained_df) == [True, False]


def test_settings_require_a_completed_season():
    with pytest.raises(ValueError, match="first_season"):
        Settings(current_year=2010)


def test_session_default_is_unset_after_last_exit_and_preserves_explicit_config(
    spark, configure
):
    key = "rinkcast.example.option"
    first_context, second_context = (
        session_default(spark, key, "default") for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(key) == "default"
    assert spark.conf.get(key, None) is None
    configure({key: "own"})
    with session_default(spark, key, "default"):
        assert spark.conf.get(key) == "own"
    assert spark.conf.get(key) == "own"
