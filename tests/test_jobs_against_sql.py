"""Check that every job with a reference SQL query returns the same result as DuckDB."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from tempfile import mkdtemp

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_matches_sql
from tests.settings import NO_BROADCASTS
from varve.plans.index import all_jobs, can_resume
from varve.plans.statements import get_job_sql
from varve.runtime.session import default_settings

JOBS = {name: job for name, job in all_jobs().items() if get_job_sql(job)}
JOBS_WITH_A_SIZE_CHECK = [
    "author_leaderboard",
    "crosspost_roots",
    "deleted_post_purge",
    "domain_authority",
    "lakehouse_purge",
    "link_sharing_groups",
    "load_retraction",
    "merge_into_stored",
    "resent_drops",
    "score_at_age",
    "silver_backfill",
    "silver_upsert",
    "star_publish",
    "stream_breakout_posts",
    "stream_listing_sessions",
    "stream_trending_domains",
    "table_level_quarantine",
    "upsert_guarded",
]
INCREMENTAL_COLUMNS = {
    "post_extracts": "batch_no",
    "post_changes": "_commit_version",
    "csv_drops": "drop_id",
}


def at_once(job, spark, tables, scratch):
    return job(spark, tables).toArrow()


def as_tables_grow(job, spark, tables, scratch):
    shutil.copy(f"{tables}/stored_posts.parquet", scratch)
    for is_second_run in (False, True):
        for name, column in INCREMENTAL_COLUMNS.items():
            increment = pq.read_table(
                f"{tables}/{name}.parquet",
                filters=(pc.field(column) > 4) == is_second_run,
            )
            Path(scratch, f"{name}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                increment, f"{scratch}/{name}.parquet/{is_second_run:d}.parquet"
            )
        result = job(spark, scratch, state=f"{scratch}/state")
    return result.toArrow()


def with_shuffles_only(job, spark, tables, scratch):
    with default_settings(spark, NO_BROADCASTS):
        return (as_tables_grow if can_resume(job) else at_once)(
            job, spark, tables, scratch
        )


CASES = [
    *(
        (name, tables, at_once)
        for name in JOBS
        for tables in ("small", "hostile", "empty")
    ),
    *(
        (name, tables, as_tables_grow)
        for name in JOBS
        if can_resume(JOBS[name])
        for tables in ("small", "hostile")
    ),
    *((name, "hostile", with_shuffles_only) for name in JOBS_WITH_A_SIZE_CHECK),
]


@pytest.fixture(scope="module")
def results(request, spark, table_folders, tmp_path_factory):
    """Map each selected test case to a future. Cases run concurrently because small jobs leave most cores idle."""
    scratch = tmp_path_factory.mktemp("cases")

    def run_case(name, tables, run):
        return run(
            JOBS[name], spark.newSession(), table_folders[tables], mkdtemp(dir=scratch)
        )

    selected = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(4) as executor:
        yield {
            item.name: executor.submit(run_case, **item.callspec.params)
            for item in selected
        }
        executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables", "run"), CASES)
def test_job_matches_reference_sql(request, results, table_folders, name, tables, run):
    assert_matches_sql(
        results[request.node.name].result(),
        get_job_sql(JOBS[name]),
        table_folders[tables],
    )
