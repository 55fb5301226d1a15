"""Test that every deterministic job returns the same rows as its DuckDB reference statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rinkcast.cli import find_jobs
from rinkcast.statements import build_statement, statement_names
from tests.support import assert_matches_sql, sample_dir

# Statements that are named for their result rather than for their job.
_STATEMENT_BY_JOB = {
    "ingest_situation_files": "parsed_situation_files",
    "ingest_box_files": "parsed_box_files",
    "ingest_box_files_by_position": "positional_box_files",
    "load_box_scores": "typed_box_lines",
    "parse_public_lists": "public_entries",
    "parse_own_lists": "own_entries",
    "rankings_from_files": "ranked_players",
    "stream_stat_upserts": "current_statistics",
    "stream_player_directory": "live_directory",
    "stream_forecast_tracking": "scoring_pace",
    "stream_update_activity": "feed_activity",
    "stream_leaderboard": "live_leaderboard",
    "stream_provider_link": "provider_links",
}
_JOBS = find_jobs()
_JOBS_WITH_SQL = sorted(
    name for name in _JOBS if _STATEMENT_BY_JOB.get(name, name) in statement_names()
)


@pytest.fixture(scope="module")
def comparisons(request, spark, rough_dir):
    """Submit the selected comparisons concurrently, since query planning dominates small jobs."""
    data_dirs = {"rough": rough_dir, "sample": sample_dir("sf0.001")}

    def compare(job, data):
        actual_df = _JOBS[job](spark, data_dirs[data])
        return assert_matches_sql(
            actual_df, data_dirs[data], build_statement(_STATEMENT_BY_JOB.get(job, job))
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        # Low enough to trigger salting of hot keys in the "rough" dataset, but not in "sample".
        patch.setattr("rinkcast.operators.joins.ROWS_PER_SALT", 60)
        yield {
            (case["job"], case["data"]): pool.submit(compare, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["rough", "sample"])
@pytest.mark.parametrize("job", _JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, job, data):
    n_rows = comparisons[job, data].result()
    assert (
        n_rows or data == "sample"
    ), "the rough league should give every job something to find"
