"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest

from varve.plans.index import all_jobs
from varve.runtime.session import LENIENT_JSON
from varve.storage.keyed import KeyedTable

PLAIN_REPORTS = [
    "author_retention",
    "batch_drift",
    "column_profile",
    "daily_flair_trend",
    "domain_monthly_share",
    "engagement_cube",
    "flair_keywords",
    "missed_edits",
    "posting_heatmap",
    "reposted_links",
    "score_velocity",
    "text_clean_backfill",
    "unused_dimension_members",
]


@pytest.fixture
def plan(spark, table_folders, capsys):
    """Return a function that gets the formatted physical plan for a DataFrame or job name."""

    def explain(df_or_job):
        df_or_job = (
            all_jobs()[df_or_job](spark, table_folders["small"])
            if isinstance(df_or_job, str)
            else df_or_job
        )
        df_or_job.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", PLAIN_REPORTS)
def test_reports_avoid_cross_joins_single_partitions_and_row_udfs(plan, name):
    main_query = plan(name).partition("===== Subqueries")[0]
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython", main_query
    )


@pytest.mark.parametrize(
    "name", ["latest_per_post", "snapshot_as_of", "top_posts_per_flair_week"]
)
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))


def test_unexpected_values_report_uses_one_column_pruned_scan(plan):
    scans = re.findall("ReadSchema: (.*)", plan("rule_unexpected_values"))
    assert scans == [
        "struct<line_id:bigint,is_video:string,is_self:string,created_utc:string>"
    ]


def test_version_filter_is_pushed_down(plan):
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(_commit_version", plan("snapshot_as_of")
    )


def test_compacted_table_is_read_without_shuffle(spark, folder, plan):
    table = KeyedTable(folder, {"id": "bigint"}, ["id"])
    table.put(spark.range(10))
    table.compact(0)
    assert "hashpartitioning" not in plan(table.rows())


def test_batch_key_range_is_pushed_down_to_merge_scans(spark, folder, plan):
    table = KeyedTable(folder, {"id": "bigint"}, ["id"])
    table.load(spark.range(100))
    table.put(spark.range(100, 200))
    scans = re.findall(
        "PushedFilters: (.*)", plan(table.rows_around(spark.range(150, 160), 10))
    )
    assert len(scans) == 2 and all(
        "GreaterThanOrEqual(id,150),LessThanOrEqual(id,159)" in scan for scan in scans
    )


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("domain_monthly_share", 0),
        ("posting_heatmap", 0),
        ("load_latency", 0),
        ("engagement_cube", 1),
    ],
)
def test_materialized_summary_limits_source_rescans(plan, name, scans):
    assert (
        len(
            re.findall(
                r"Location: .*(?:stored_posts|post_extracts)\.parquet", plan(name)
            )
        )
        == scans
    )


@pytest.mark.parametrize("name", ["approx_score_quantiles", "approx_heavy_keys"])
def test_sketches_scan_at_full_parallelism_and_merge_in_two_stages(plan, name):
    physical_plan = plan(name)
    assert (
        "Coalesce" not in physical_plan
        and len(re.findall(r"\(\d+\) Exchange", physical_plan)) == 2
    )


@pytest.mark.parametrize(
    "name",
    [
        "listing_fetch_audit",
        "listing_to_csv_drops",
        "quarantine_triage",
        "bronze_ingest",
    ],
)
def test_job_leaves_session_config_unchanged(spark, table_folders, name):
    session = spark.newSession()
    original_conf = session.conf.getAll
    all_jobs()[name](session, table_folders["small"])
    assert (
        session.conf.getAll == original_conf and not original_conf.keys() & LENIENT_JSON
    )
