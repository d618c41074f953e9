"""Tests for the generic operators against brute-force reference implementations."""

import statistics
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    floor,
    lag,
    spark_partition_id,
    when,
)

from tests.by_hand import metrics_differ
from tests.comparing import to_sorted_tuples
from varve.operators import graphs
from varve.operators.backfill import merge_history
from varve.operators.compare import differences
from varve.operators.joins import LookupJoin, detect_hot_keys, repeated_join
from varve.operators.quantiles import median, percentile, with_cumulative_counts
from varve.operators.ranges import build_range_filter
from varve.operators.running import (
    SLICE,
    split_into_range_slices,
    with_previous,
    with_running_aggregates,
)
from varve.runtime.scratch import keep
from varve.runtime.session import default_settings


@pytest.mark.parametrize("stretch_rows", [1, 2, 5, 37, 100_000])
def test_merge_history_is_independent_of_chunk_size(spark, folder, stretch_rows):
    rng = Random(stretch_rows)
    metric_choices = [
        [None, 1, 1, 1, 2],
        [None, 1, 1, 1, 2],
        [None, 0.5, float("nan"), float("nan")],
    ]
    rows = [
        (
            f"k{rng.choice([0, *range(60)])}",
            rng.randrange(40),
            line_id,
            *map(rng.choice, metric_choices),
        )
        for line_id in range(2000)
    ]
    expected = {}
    for key, _, line_id, *values in sorted(rows, key=lambda row: row[1:3]):
        if key not in expected or metrics_differ(expected[key][2], values):
            expected[key] = (
                line_id,
                expected[key][1] + 1 if key in expected else 0,
                values,
            )
    history_df = spark.createDataFrame(
        rows + rows[:300], "k string, t int, line long, a int, b int, c double"
    )
    merged_df = merge_history(
        history_df, "k", "t", "line", ["a", "b", "c"], folder, stretch_rows
    )
    assert to_sorted_tuples(merged_df, "k", "line", "updates") == sorted(
        (key, *state[:2]) for key, state in expected.items()
    )


def test_running_aggregates_span_slice_boundaries(spark):
    rng = Random(1)
    rows = [
        (rng.choice(["a", None]), position, rng.choice([None, *range(9)]))
        for position in range(-60, 60)
    ]
    result_df = with_running_aggregates(
        spark.createDataFrame(rows, "key string, place int, value int").withColumn(
            SLICE, floor(col("place") / 7)
        ),
        ["key"],
        ["place"],
        before={"total": (F.sum, col("value"))},
        after={"least": (F.min, col("value"))},
    )
    expected = []
    for key, position, _ in rows:
        values = [
            (row_position, value)
            for row_key, row_position, value in rows
            if row_key == key and value is not None
        ]
        preceding = [v for p, v in values if p < position]
        following = [v for p, v in values if p > position]
        expected.append(
            (
                position,
                sum(preceding) if preceding else None,
                min(following, default=None),
            )
        )
    assert to_sorted_tuples(result_df, "place", "total", "least") == expected


def test_median_and_percentile_are_exact(spark, folder):
    rng = Random(1)
    groups = {
        size: rng.choices([-(2**31), -1, 0, 3, 70_000, 2**31 - 1], k=size)
        for size in range(1, 31)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame(rows, "g int, v int")
    histogram_df = with_cumulative_counts(
        df.groupBy("g", "v").count(), ["g"], "v", "count", folder
    )
    assert to_sorted_tuples(
        histogram_df.groupBy("g").agg(median("v"), percentile("v", 90))
    ) == [
        (size, statistics.median(values), sorted(values)[(9 * size - 1) // 10])
        for size, values in groups.items()
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, without_broadcasts, how):
    df = spark.range(6000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id > 99 THEN id END AS key"
    )
    lookup_df = spark.range(0, 6000, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    assert to_sorted_tuples(
        LookupJoin.plan(df, "key", 1)(df, lookup_df, how)
    ) == to_sorted_tuples(df.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark, without_broadcasts):
    df = spark.range(30_000).select(
        "id", when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    )
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = LookupJoin.plan(df, "key", 1)(df, spark.range(30_000).toDF("key"))
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 1.3 * sum(partition_sizes) / 8


def test_repeated_join_matches_plain_join_and_spreads_hot_key(spark, folder):
    df = spark.range(30_000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id > 99 THEN id END AS key"
    )
    with repeated_join(keep(df, folder), "key") as join:
        for step in (2, 5):
            lookup_df = spark.range(0, 30_000, step).selectExpr(
                "id AS key", f"id + {step} AS value"
            )
            assert to_sorted_tuples(join(lookup_df)) == to_sorted_tuples(
                df.join(lookup_df, "key")
            )
        hot_key_counts = (
            join(lookup_df)
            .groupBy(spark_partition_id())
            .agg(count_if(col("key") == 0))
            .collect()
        )
    assert (
        max(count for _, count in hot_key_counts)
        < 3 * 10_000 / spark.sparkContext.defaultParallelism
    )


def test_find_roots_resolves_long_chains_and_returns_null_for_cycles(spark, folder):
    chain_edges = [(node, node - 1) for node in range(1, 130)]
    cyclic_edges = [(node, node + 1) for node in range(200, 240)] + [(240, 233)]
    roots_df = graphs.find_roots(
        spark.createDataFrame(chain_edges + cyclic_edges, "node int, parent int"),
        folder,
    )
    expected = [(node, 0, node) for node, _ in chain_edges] + [
        (node, None, None) for node, _ in cyclic_edges
    ]
    assert to_sorted_tuples(roots_df, "node", "root", "depth") == expected


def test_connected_components_of_path_star_and_pair(spark, folder):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(200, n) for n in range(201, 300)]
        + [(400, 401), (500, 500)]
    )
    nodes_by_component = defaultdict(set)
    labels_df = graphs.connected_components(
        spark.createDataFrame(edges, "node int, other int"), folder
    )
    for node, component in to_sorted_tuples(labels_df):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(151)),
        set(range(200, 300)),
        {400, 401},
    ]


def test_connected_components_across_many_partitions(spark, folder, without_broadcasts):
    rng = Random(1)
    edges = [
        (rng.choice([0, *rng.sample(range(900), 2)]), rng.randrange(900))
        for _ in range(600)
    ]
    expected = {}
    for node, neighbor in edges:
        merged = frozenset(
            {node, neighbor, *expected.get(node, ()), *expected.get(neighbor, ())}
        )
        expected |= dict.fromkeys(merged, merged)
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        labels_df = graphs.connected_components(
            spark.createDataFrame(edges, "node int, other int"), folder
        )
    actual = {
        frozenset(nodes)
        for _, nodes in labels_df.groupBy("component")
        .agg(collect_list("node"))
        .collect()
    }
    assert actual == {
        component for component in expected.values() if len(component) > 1
    }


def test_authority_scores_match_reference_without_broadcasts(
    spark, folder, written_plans
):
    adjacency = np.random.default_rng(1).random((700, 600)) < 0.005
    adjacency[0, :] = adjacency[:, 0] = True
    hub_scores = np.ones(len(adjacency))
    for _ in range(6):
        expected = hub_scores @ adjacency / (hub_scores @ adjacency).sum()
        hub_scores = adjacency @ expected
    plans = written_plans(graphs)
    edges_df = spark.createDataFrame(
        np.argwhere(adjacency).tolist(), "hub int, target int"
    )
    actual = to_sorted_tuples(graphs.compute_authority_scores(edges_df, 6, folder))
    assert [row[:2] for row in actual] == list(enumerate(adjacency.sum(axis=0)))
    assert [row[2] for row in actual] == pytest.approx(expected, rel=1e-9)
    assert plans and not any("BroadcastExchange" in plan for plan in plans)


def test_range_slices_split_hot_key_evenly_when_timestamps_tie(spark, folder):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key", "id % 3 * id AS time", "id"
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sliced_df = split_into_range_slices(
            df, ["key"], ["time", "id"], folder, only=detect_hot_keys(df, "key")
        )
    assert (
        sliced_df.groupBy("key", SLICE).count().agg(F.max("count")).first()[0] < 2_500
    )
    assert sliced_df.where(col(SLICE).isNull()).count() > 15_000
    expected_df = df.withColumn(
        "previous", lag("id").over(Window.partitionBy("key").orderBy("time", "id"))
    )
    actual_df = with_previous(sliced_df, ["key"], ["time", "id"], []).withColumn(
        "previous", col("previous.id")
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(expected_df)


def test_differences_reports_mismatched_keys_and_columns(spark):
    schema = "key int, a double, b string"
    common_rows = [(1, float("nan"), None), (2, None, None)]
    expected_df = spark.createDataFrame(
        [*common_rows, (3, 1.0, None), (4, None, None)], schema
    )
    actual_df = spark.createDataFrame(
        [*common_rows, (3, 2.0, ""), (5, None, None)], schema
    )
    mismatches = to_sorted_tuples(differences(expected_df, actual_df, ["key"]))
    assert mismatches == [
        (3, "unequal", "a,b"),
        (4, "missing", None),
        (5, "surplus", None),
    ]


@pytest.mark.parametrize(
    "key",
    [
        "id * 4099 - 7777",
        "lpad(conv(id, 10, 36), 5, '0')",
        "timestamp_seconds(id * 600)",
    ],
)
def test_range_filter_covers_batch_and_is_selective_for_clustered_keys(spark, key):
    df = spark.range(50_000).selectExpr("id", f"{key} AS key")
    for predicate, max_rows in (
        ("id = 3 OR id > 49000", 1100),
        ("id % 7 = 1", 50_000),
        ("false", 0),
    ):
        filtered_df = df.where(build_range_filter(df.where(predicate), "key"))
        assert filtered_df.where(predicate).count() == df.where(predicate).count()
        assert filtered_df.count() <= max_rows
