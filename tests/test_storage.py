"""Tests for versioned and keyed tables: commits, retries, time travel and maintenance."""

from datetime import UTC, datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error

from tests.by_hand import metrics_differ
from tests.comparing import to_sorted_tuples
from varve.installation import Installation
from varve.operators.changes import VERSION
from varve.operators.joins import BROADCAST_LIMIT_SETTING
from varve.operators.merge import MergeRule
from varve.posts import POSTS
from varve.runtime import paths
from varve.runtime.scratch import run_folder
from varve.runtime.session import default_settings
from varve.storage import keyed
from varve.storage.keyed import KeyedTable
from varve.storage.upkeep import compact_by_day, purge
from varve.storage.versioned import (
    Origin,
    VersionedTable,
    VersionUnavailableError,
    write_parquet_files,
)
from varve.storage.warehouse import Warehouse

SCHEMA = {"key": "string", "time": "int", "metric": "int"}
METRIC_MERGE_RULE = MergeRule(["metric"])


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "key string, time int, metric int"
    ).coalesce(1)


@pytest.fixture
def log(folder):
    return VersionedTable(folder / "log table", SCHEMA)


@pytest.fixture
def table(folder):
    return KeyedTable(folder / "keyed table", SCHEMA, ["key"])


def test_append_is_idempotent_per_writer(log, rows):
    batch_df = rows(("a", 1, 1))
    versions = [
        log.append(batch_df, Origin(*origin))
        for origin in [("one", 0), ("other", 0), ("one", 0), ("one", 5)]
    ]
    assert versions == [[0], [1], [], [5]]
    assert to_sorted_tuples(log.read(since=1), VERSION) == [(1,), (5,)]


def test_empty_batch_creates_no_version(log, rows):
    assert log.append(rows()) == []
    assert log.latest_version() is None


def test_failed_write_leaves_table_unchanged(folder, rows):
    warehouse = Warehouse(folder)
    warehouse.write("t", rows(("a", 1, 1)))
    failing_df = rows(("b", 1, 1)).withColumn(
        "metric", raise_error(lit("no room")).cast("int")
    )
    for mode in ("append", "overwrite"):
        with pytest.raises(Exception, match="no room"):
            warehouse.write("t", failing_df, mode)
    assert to_sorted_tuples(warehouse.read("t")) == [("a", 1, 1)]


def test_append_rejects_schema_mismatch(folder, rows):
    warehouse = Warehouse(folder)
    df = rows(("a", 1, 1))
    warehouse.write("t", df)
    for mismatched_df in (
        df.drop("time"),
        df.withColumn("time", lit("x")),
        df.withColumn("more", lit(1)),
    ):
        with pytest.raises(ValueError, match="columns"):
            warehouse.write("t", mismatched_df)
    with pytest.raises(FileNotFoundError):
        warehouse.read("missing")


def test_retention_preserves_later_versions_and_writer_offsets(log, rows):
    batches_df = rows(("a", 0, 0), ("b", 1, 0), ("c", 2, 0))
    log.append(batches_df, Origin("loader", "time"))
    log.expire(before=2)
    assert to_sorted_tuples(log.rows(), "key") == [("c",)]
    with pytest.raises(VersionUnavailableError):
        log.stream(starting_version=1)
    log.expire(before=9)
    assert log.vacuum() == []
    assert log.append(batches_df, Origin("loader", "time")) == []
    assert log.append(batches_df) == [3]


def test_cleanup_only_removes_directories_created_by_current_run(
    folder, log, rows, monkeypatch
):
    log.append(rows(("a", 0, 0)))
    monkeypatch.setattr(paths, "_made_in_this_run", set())
    log.append(rows(("b", 0, 0)))
    log.overwrite(rows())
    assert [str(path) for path in log.vacuum()] == [str(log.version_folder(0))]
    assert log.version_folder(0).exists() and not log.version_folder(1).exists()
    assert not folder.discard() and folder.exists()


def test_run_folder_is_under_checkpoint_directory(spark):
    assert spark.conf.get("spark.checkpoint.dir") in str(run_folder(spark, "job"))


@pytest.mark.parametrize(
    ("rule", "replaced"),
    [
        (METRIC_MERGE_RULE, {"newer", "older"}),
        (
            MergeRule(["metric"], null_safe=True),
            {"newer", "older", "to_null", "from_null"},
        ),
        (MergeRule(["metric"], not_older="time"), {"newer"}),
    ],
)
def test_merge_rules(table, rows, rule, replaced):
    table.load(
        rows(
            ("newer", 5, 1),
            ("older", 5, 1),
            ("same", 5, 1),
            ("to_null", 5, 1),
            ("from_null", 5, None),
        )
    )
    updates_df = rows(
        ("newer", 6, 2),
        ("older", 4, 2),
        ("same", 6, 1),
        ("to_null", 6, None),
        ("from_null", 6, 1),
        (None, 6, 1),
    )
    assert table.merge(updates_df, ["time"], rule) == [1]
    assert {
        key for key, time, _ in to_sorted_tuples(table.rows()) if time != 5
    } == replaced
    assert table.merge(updates_df, ["time"], rule) == []


def test_multi_batch_merge_matches_sequential_merges(table, rows, monkeypatch):
    monkeypatch.setattr(keyed, "BATCHES_PER_PASS", 5)
    rng = Random(1)
    updates = [
        (f"k{key}", batch_id, rng.choice([None, 1, 2]))
        for batch_id in range(12)
        for key in rng.sample(range(20), 9)
    ]
    snapshots, state = {}, {}
    for key, batch_id, metric in updates:
        if key not in state or metrics_differ(state[key][2:], (metric,)):
            state[key] = (key, batch_id, metric)
        snapshots[batch_id] = sorted(state.values())
    table.merge(rows(*updates), ["time"], METRIC_MERGE_RULE, Origin("loader", "time"))
    assert (
        table.merge(
            rows(*updates), ["time"], METRIC_MERGE_RULE, Origin("loader", "time")
        )
        == []
    )
    assert all(
        to_sorted_tuples(table.rows(version)) == snapshots[version]
        for version in (0, 4, 5, 11)
    )


def test_time_travel_by_timestamp(table, rows):
    before_writes = datetime.now(UTC)
    table.put(rows(("a", 1, 1)))
    between_writes = datetime.now(UTC)
    table.put(rows(("a", 2, 2)))
    assert [
        to_sorted_tuples(table.rows(as_of)) for as_of in (before_writes, between_writes)
    ] == [[], [("a", 1, 1)]]


def test_restore_commits_new_version(table, rows):
    table.put(
        rows(("kept", 0, 1), ("edited", 0, 1), ("edited", 1, 2), ("added", 1, 1)),
        Origin("loader", "time"),
    )
    snapshot_v0 = to_sorted_tuples(table.rows(0))
    snapshot_v1 = to_sorted_tuples(table.rows(1))
    assert table.restore(0) == [2]
    assert (to_sorted_tuples(table.rows()), to_sorted_tuples(table.rows(1))) == (
        snapshot_v0,
        snapshot_v1,
    )
    assert table.restore(0) == []


def test_compaction_preserves_cutoff_and_later_versions(table, rows):
    table.put(
        rows(*((f"k{batch_id % 2}", batch_id, batch_id) for batch_id in range(6))),
        Origin("loader", "time"),
    )
    snapshots = [to_sorted_tuples(table.rows(version)) for version in (3, 4, 5)]
    table.consolidate()
    assert (table.log.read(since=0).count(), to_sorted_tuples(table.rows(0))) == (
        6,
        [("k0", 0, 0)],
    )
    table.compact_all_but(recent=2)
    table.compact_all_but(recent=4)
    table.log.vacuum()
    assert [to_sorted_tuples(table.rows(version)) for version in (3, 4, 5)] == snapshots
    for access_expired_version in (
        lambda: table.rows(2),
        lambda: table.restore(2),
        lambda: table.log.read(since=3),
    ):
        with pytest.raises(VersionUnavailableError):
            access_expired_version()


def test_compact_by_day_writes_one_file_per_day_without_affecting_existing_readers(
    spark, folder, tmp_path
):
    df = spark.range(60).selectExpr(
        "id", "id % 6 AS n", "timestamp_seconds(id % 3 * 86400) AS t"
    )
    raw_table = VersionedTable(folder, dict(df.dtypes))
    raw_table.append(df)
    pre_compaction_df = raw_table.rows()
    for _ in range(2):
        compact_by_day(raw_table.rows(), raw_table, ["n", "t"], "id", "t")
        assert to_sorted_tuples(raw_table.rows(), "id") == [
            (row_id,) for row_id in range(6)
        ]
    assert pre_compaction_df.count() == 60
    raw_table.vacuum()
    partition_dirs = sorted(file.parent.name for file in tmp_path.rglob("*.parquet"))
    assert partition_dirs == [f"day=1970-01-0{day}" for day in (1, 2, 3)]


def test_purge_removes_values_from_all_data_files(spark, folder, tmp_path: Path):
    schema = {"key": "string", "batch": "int", "body": "string"}
    history = [
        ("a", 0, "secret"),
        ("b", 0, "public"),
        ("a", 1, "gone"),
        (None, 1, "gone"),
        (None, 1, "public"),
    ]
    clean_table = KeyedTable(folder / "clean", schema, ["key"])
    clean_table.put(
        spark.createDataFrame(history, "key string, batch int, body string"),
        Origin("loader", "batch"),
    )
    for changed_count in (1, 0):
        result = purge(
            {"clean": clean_table.log},
            "key",
            col("body") == "gone",
            {"body": "gone"},
            folder,
        )
        assert (to_sorted_tuples(result.ledger), result.leftovers) == (
            [("a", 2, changed_count)],
            [],
        )
    assert to_sorted_tuples(clean_table.rows(0)) == [
        ("a", 0, "gone"),
        ("b", 0, "public"),
    ]
    assert clean_table.log.rows().count() == len(history)
    assert not any(
        "secret" in str(pq.ParquetFile(file).read().to_pylist())
        for file in tmp_path.rglob("*.parquet")
    )


def test_append_adds_columns_when_schema_evolution_is_enabled(folder, rows):
    warehouse = Warehouse(folder)
    warehouse.write("t", rows(("a", 1, 1)))
    warehouse.write("t", rows(("b", 1, 1)).withColumn("more", lit(7)), add_columns=True)
    assert to_sorted_tuples(warehouse.read("t"), "key", "more") == [
        ("a", None),
        ("b", 7),
    ]


@pytest.mark.parametrize("broadcast_bytes", ["-1", "1000000"])
@pytest.mark.parametrize("precedence", [(), ("time",)])
def test_read_merges_base_snapshot_with_later_changes(
    spark, folder, rows, precedence, broadcast_bytes
):
    table = KeyedTable(folder, SCHEMA, ["key"], precedence)
    table.load(rows(("kept", 5, 0), ("older", 5, 0), ("deleted", 5, 0), (None, 5, 0)))
    table.put(rows(("older", 4, 1), (None, 6, 1), ("new", 6, 1)))
    table.record(rows(("deleted", 6, 1)).withColumn("_change_type", lit("delete")))
    expected_older_row = ("older", 5, 0) if precedence else ("older", 4, 1)
    with default_settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_bytes}):
        assert to_sorted_tuples(table.rows()) == [
            (None, 6, 1),
            ("kept", 5, 0),
            ("new", 6, 1),
            expected_older_row,
        ]


@pytest.mark.parametrize("broadcast_bytes", ["-1", "1000000"])
def test_lookup_excludes_unrequested_keys_within_key_range(
    spark, table, rows, broadcast_bytes
):
    table.load(rows(("settled", 0, 0), ("moving", 0, 0), ("other", 0, 0), (None, 0, 0)))
    table.put(rows(("other", 1, 1)))
    table.merge(rows(("moving", 2, 2), ("settled", 2, 0)), ["time"], METRIC_MERGE_RULE)
    with default_settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_bytes}):
        matched_df = table.rows_around(
            rows(("settled", 9, 9), ("moving", 9, 9), ("unknown", 9, 9), (None, 9, 9)),
            4,
        )
    assert to_sorted_tuples(matched_df) == [
        (None, 0, 0),
        ("moving", 2, 2),
        ("settled", 0, 0),
    ]


def test_append_accepts_late_rows_and_skips_only_retried_batches(log, rows):
    first_origin, second_origin = (
        Origin("stream", batch_id).divided_by("time") for batch_id in (0, 1)
    )
    assert log.append(rows(("a", 0, 0), ("b", 1, 0)), first_origin) == [0, 1]
    late_and_new_df = rows(("c", 1, 0), ("d", 2, 0))
    assert [log.append(late_and_new_df, second_origin) for _ in range(2)] == [
        [2, 3],
        [],
    ]
    assert len(log.receipts()[-1].positions) == 1


@pytest.mark.parametrize(
    "location", ["s3a://bucket/lake", "S3://bucket", "gs://bucket/lake"]
)
def test_rejects_storage_without_atomic_renames(location):
    # The bucket names are placeholders.
    with pytest.raises(ValueError, match="atomic renames"):
        VersionedTable(location)
    with pytest.raises(ValueError, match="atomic renames"):
        Installation(location, "posts", POSTS).set_up()


def test_purge_reports_orphaned_staging_files(folder, log, rows):
    log.append(rows(("a", 0, 0)))
    write_parquet_files(rows(("a", 1, 1)), log.staging / "crashed")
    result = purge({"raw": log}, "time", col("metric") == 0, {"key": "gone"}, folder)
    assert [path.name for path in result.leftovers] == ["crashed"]
