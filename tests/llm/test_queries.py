"""Test the jobs on the sample tables and the pipeline on a corpus seeded with known cases."""

import random
import zlib

import duckdb
import pytest
from rinkcast.llm import queries
from rinkcast.sources.tables import small_table
from tests.llm.corpus import documents
from tests.support import assert_rows, sample_dir


@pytest.fixture(scope="module")
def sample():
    """Yield a DuckDB connection with views over the sample tables."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "labels"):
            path = f"{sample_dir('sf0.01')}/{table}.parquet"
            connection.execute(f"CREATE VIEW {table} AS FROM '{path}'")
        yield connection


@pytest.fixture
def ask(spark, sample):
    """Run a job on the sample data and return the first row of a SQL query on its ``result``."""

    def query_job_result(job, sql):
        sample.register("result", job(spark, sample_dir("sf0.01")).toArrow())
        return sample.execute(sql).fetchall()[0]

    return query_job_result


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(queries.exact_dedup, queries.EXACT_DUPLICATES_SQL, id="exact"),
        pytest.param(queries.near_dedup, queries.NEAR_DUPLICATES_SQL, id="near"),
        pytest.param(
            queries.decontamination, queries.CONTAMINATION_SQL, id="contamination"
        ),
    ],
)
def test_deterministic_jobs_match_reference_sql(spark, sample, job, sql):
    actual = job(spark, sample_dir("sf0.01"))
    expected = sample.sql(sql)
    assert actual.columns == expected.columns
    assert_rows(actual, expected.fetchall())


def test_all_shards_are_used_and_balanced(ask):
    sql = "SELECT count(*), min(n) / max(n) FROM (SELECT sum(size) n FROM result GROUP BY shard)"
    n_shards, min_max_ratio = ask(queries.shard_manifest, sql)
    assert n_shards == 24 and min_max_ratio > 0.99


def test_language_id_has_high_holdout_accuracy_and_low_rejection_rate(ask):
    sql = """SELECT avg(held_out::INT), avg((lang = lang_pred)::INT) FILTER (held_out),
        avg(rejected::INT) FROM result JOIN documents USING (doc_id)"""
    holdout_fraction, accuracy, rejection_rate = ask(queries.language_id, sql)
    assert 0.2 < holdout_fraction < 0.3 and accuracy > 0.97 and rejection_rate < 0.02


def test_quality_filter_drops_low_quality_but_keeps_other_untrusted_text(ask):
    sql = """SELECT avg(kept::INT) FILTER (quality = 0), avg(kept::INT) FILTER (quality * toxic = 1)
        FROM result JOIN labels USING (doc_id)"""
    low_quality_pass_rate, high_quality_pass_rate = ask(queries.quality_filter, sql)
    assert low_quality_pass_rate < 0.5 and high_quality_pass_rate > 0.9


def write_tables(spark, folder, rows, items):
    docs = documents(spark, rows, lang=True).selectExpr("*", "-1 AS n_chars")
    docs.write.parquet(f"{folder}/documents.parquet")
    benchmark = small_table(spark, items, "item_id long, text string")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
