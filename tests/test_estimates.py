"""Tests that approximate aggregates match exact results within their documented error bounds."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from tests.comparing import records, run_sql
from varve.analytics import sketches
from varve.plans.reports import jobs

EXACT_REACH_SQL = """
    SELECT flair, timezone('UTC', extracted_time)::DATE AS extracted_day, count(*) AS row_count,
        count(DISTINCT post_id) AS posts, count(DISTINCT author) AS authors
    FROM post_extracts WHERE flair IS NOT NULL AND extracted_time IS NOT NULL
    GROUP BY flair, ROLLUP (extracted_day)
"""


@pytest.fixture(params=["medium", "hostile", "empty"])
def tables(request, table_folders):
    return table_folders[request.param]


def test_approx_distinct_reach_is_within_error_bounds(spark, tables):
    exact = {
        (row["flair"], row["extracted_day"]): row
        for row in records(run_sql(EXACT_REACH_SQL, tables))
    }
    for row in records(jobs.approx_distinct_reach(spark, tables)):
        expected = exact.pop((row["flair"], row["extracted_day"]))
        assert row["row_count"] == expected["row_count"]
        assert [row["posts"], row["authors"]] == pytest.approx(
            [expected["posts"], expected["authors"]], rel=0.05, abs=2
        )
    assert not exact


def test_approx_quantiles_are_within_error_bounds(spark, tables):
    scores = defaultdict(list)
    for row in (
        pq.read_table(f"{tables}/stored_posts.parquet", columns=["domain", "score"])
        .drop_null()
        .to_pylist()
    ):
        scores[row["domain"]].append(row["score"])
    estimates = jobs.approx_score_quantiles(spark, tables).collect()
    assert len(estimates) == 3 * len(scores)
    for domain, percentile, post_count, score in estimates:
        assert post_count == len(scores[domain]) and score in scores[domain]
        assert (
            sum(other < score for other in scores[domain])
            <= (percentile / 100 + 0.005) * post_count
        )
        assert (
            sum(other <= score for other in scores[domain])
            >= (percentile / 100 - 0.005) * post_count
        )


def test_heavy_hitters_are_within_error_bounds(spark, tables):
    estimates = jobs.approx_heavy_keys(spark, tables).collect()
    for column in ("post_id", "author", "domain"):
        counts = Counter(
            pq.read_table(f"{tables}/post_extracts.parquet")[column]
            .drop_null()
            .to_pylist()
        )
        total, heavy_hitters = counts.total(), {
            row.value: row for row in estimates if row.column_name == column
        }
        assert {
            value for value, count in counts.items() if count >= 0.005 * total
        } <= set(heavy_hitters)
        for value, row in heavy_hitters.items():
            assert row.total_rows == total and counts[value] >= 0.004 * total
            assert abs(row.estimated_rows - counts[value]) <= 0.001 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    key = (
        when(bucket < 5, "heavy")
        .when(bucket < 8, "light")
        .otherwise(col("id").cast("string"))
    )
    df = spark.range(1_000_000).select(key.alias("key"))
    (heavy_hitter,) = sketches.find_heavy_hitters(
        df, ["key"], jobs.HEAVY_HITTER_THRESHOLD
    ).collect()
    assert (heavy_hitter.value, heavy_hitter.estimated_rows) == (
        "heavy",
        pytest.approx(5000, abs=1000),
    )
