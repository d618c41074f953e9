"""Lakehouse integration tests: incremental loads, failure handling, continuous mode, the catalog and the CLI."""

from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from tests.by_hand import posts_to_csv, create_df, post
from tests.comparing import to_sorted_tuples
from varve import cli
from varve.installation import Installation
from varve.lakehouse import Lakehouse
from varve.plans.loads.drills import stop_after_first_write
from varve.posts import POST_SCHEMA, POSTS, ROW_RULES
from varve.quality.rules import NOT_NULL, Suite
from varve.quality.suites import RULE_SCHEMA
from varve.runtime import paths
from varve.runtime.paths import SharedPath
from varve.sources.landing import stream_landing_files
from varve.streaming.clean import to_clean_rows
from varve.streaming.runner import process_all_available, running, await_any_termination


@pytest.fixture
def lakehouse(folder):
    return Lakehouse(folder / "lake", POSTS)


@pytest.fixture
def source(folder):
    return stream_landing_files(folder / "landing", POST_SCHEMA)


@pytest.fixture
def land(folder):
    return lambda file_name, *posts: (
        folder / "landing" / "nested" / file_name
    ).write_text(posts_to_csv(list(posts)))


def contents(lakehouse):
    return {
        name: to_sorted_tuples(table.rows()) for name, table in lakehouse.tables.items()
    }


def test_run_is_incremental_and_noop_without_new_data(lakehouse, source, land):
    land("1.csv", post("moves"), post("edited"), post("late", at=5), post(None))
    land("ignored.txt", post("other"))
    lakehouse.run(source)
    land(
        "2.csv",
        post("moves", 2, at=1, author="bo"),
        post("edited", at=1, title="new"),
        post("late", 9, at=4),
    )
    lakehouse.run(source)
    assert to_sorted_tuples(lakehouse.clean.rows(), "post_id", "score") == [
        ("edited", 1),
        ("late", 9),
        ("moves", 2),
    ]
    assert to_sorted_tuples(
        lakehouse.fact.table.rows(), "post_id", "score", "title", "format"
    ) == [
        (post_id, score, "a title", "text")
        for post_id, score in [("edited", 1), ("late", 1), ("moves", 2)]
    ]
    before = contents(lakehouse)
    assert [
        len(before[name]) for name in ("raw", "quarantine", "dim_authors", "dim_flairs")
    ] == [6, 1, 2, 0]
    lakehouse.run(source)
    assert contents(lakehouse) == before


def test_run_reads_ten_files_per_micro_batch_and_merges_once(lakehouse, source, land):
    for i in range(21):
        land(f"{i}.csv", post("hot", i, at=i))
    lakehouse.run(source)
    assert [commit.note["appended"] for commit in lakehouse.raw.receipts()] == [
        10,
        10,
        1,
    ]
    assert to_sorted_tuples(lakehouse.clean.log.rows(), "score", "_change_type") == [
        (20, "insert")
    ]


def test_batch_replay_is_idempotent(lakehouse, source, land):
    land("1.csv", post("a"), post(None))
    for layer in lakehouse.layers(source):
        stop_after_first_write(layer)
        assert not (layer.checkpoint / "commits").names()
    before = contents(lakehouse)
    lakehouse.run(source)
    assert contents(lakehouse) == before and len(before["fact"]) == 1


def test_layers_resume_after_compaction(lakehouse, source, land):
    land("1.csv", post("a"), post("b"))
    lakehouse.run(source)
    for table in (lakehouse.clean, lakehouse.fact.table):
        table.compact(table.log.latest_version())
        table.log.vacuum()
    land("2.csv", post("a", 2, at=1))
    lakehouse.run(source)
    assert to_sorted_tuples(lakehouse.fact.table.rows(), "post_id", "score") == [
        ("a", 2),
        ("b", 1),
    ]


def test_layer_failure_aborts_run(lakehouse, source, land):
    land("1.csv", post("a"))
    with pytest.raises(StreamingQueryException, match="names no column"):
        lakehouse.run(source.drop("title"))
    assert not any(contents(lakehouse).values())


def test_concurrent_layers_use_separate_scheduler_pools_and_stop_cleanly(
    spark, lakehouse, source, land
):
    pools = set()

    def with_pool_tracking(layer):
        def sink(batch_df, origin):
            pools.add(spark.sparkContext.getLocalProperty("spark.scheduler.pool"))
            layer.sink(batch_df, origin)

        return replace(layer, sink=sink)

    land("1.csv", post("a"))
    with running(
        [with_pool_tracking(layer) for layer in lakehouse.layers(source)],
        "200 milliseconds",
    ) as queries:
        process_all_available(queries)
    assert pools == {"posts_raw", "posts_clean", "posts_star"}
    assert lakehouse.fact.table.rows().count() == 1
    assert not spark.streams.active


def test_concurrent_layer_failure_propagates_to_caller(spark, lakehouse, source, land):
    land("1.csv", post("a"))
    raw, clean, star = lakehouse.layers(source)
    layers = [raw, replace(clean, sink=lambda *_: 1 / 0), star]
    with (
        pytest.raises(StreamingQueryException, match="ZeroDivisionError"),
        running(layers, "200 milliseconds") as queries,
    ):
        await_any_termination(queries)
    assert not spark.streams.active


def test_catalog_tables_match_lakehouse_contents(spark, folder, source, land):
    installation = Installation(folder / "base", "seen_by_sql", POSTS)
    lakehouse = installation.set_up()
    for run in range(2):
        land(f"{run}.csv", post("a", run, at=run), post(f"only in {run}"), post(None))
        lakehouse.run(source)
    for cutoff_version in range(2):
        lakehouse.clean.compact(cutoff_version)
        installation.set_up()
        assert {
            name: to_sorted_tuples(spark.table(f"seen_by_sql.{name}"))
            for name in lakehouse.tables
        } == contents(lakehouse)
        assert to_sorted_tuples(
            spark.table("seen_by_sql.clean_changes")
        ) == to_sorted_tuples(lakehouse.clean.log.read())


@pytest.mark.parametrize("same_run", [True, False])
def test_teardown_resets_only_the_installation(
    spark, folder, source, land, monkeypatch, same_run
):
    installation = Installation(folder, f"torn_down_{same_run}", POSTS)
    old_lakehouse = installation.set_up()
    land("1.csv", post("a"))
    old_lakehouse.raw_layer(source).drain()
    if not same_run:
        monkeypatch.setattr(paths, "_made_in_this_run", set())
    leftover_path = installation.tear_down()
    assert (leftover_path is None, old_lakehouse.folder.exists()) == (
        same_run,
        not same_run,
    )
    assert (folder / "landing").exists() and not spark.catalog.databaseExists(
        installation.database
    )
    with pytest.raises(LookupError):
        installation.verify()
    assert installation.set_up().raw.rows().isEmpty()


def test_installation_does_not_modify_unowned_database(spark, folder):
    spark.sql("CREATE DATABASE foreign_db")
    spark.range(1).write.saveAsTable("foreign_db.raw_log")
    installation = Installation(folder, "foreign_db", POSTS)
    installation.tear_down()
    with pytest.raises(AnalysisException, match="already exists"):
        installation.set_up()
    assert spark.table("foreign_db.raw_log").count() == 1


def test_teardown_preserves_managed_table_with_conflicting_name(spark, folder):
    installation = Installation(folder, "shared_db", POSTS)
    installation.set_up()
    spark.range(1).write.saveAsTable("shared_db.raw_base")
    with pytest.raises(AnalysisException, match="SCHEMA_NOT_EMPTY"):
        installation.tear_down()
    assert spark.table("shared_db.raw_base").count() == 1


def test_cli_runs_pipeline_end_to_end(spark, table_folders, tmp_path, capsys):
    base_dir = str(tmp_path / "base")
    landing_dir = str(tmp_path / "landing")
    cli.main(["setup", base_dir, "--database", "by_cli", "--reset"], spark)
    cli.main(
        [
            "convert",
            f"{table_folders['small']}/listing_fetches.parquet",
            landing_dir,
            "monday",
        ],
        spark,
    )
    cli.main(["load", base_dir, landing_dir, "--database", "by_cli"], spark)
    assert (
        spark.table("by_cli.fact").count()
        == spark.table("by_cli.raw").select("post_id").distinct().count()
        > 0
    )
    cli.main(["job", "commit_history", table_folders["small"]], spark)
    assert "live_posts" in capsys.readouterr().out


def test_existing_lakehouse_supports_new_column_and_dimension(
    spark, folder, source, land
):
    land("1.csv", post("old", url="https://a.example"))
    Installation(folder / "base", "growing", POSTS).set_up().run(source)
    evolved_entity = replace(
        POSTS,
        source_schema={**POST_SCHEMA, "awards": "int"},
        fact_columns=[*POSTS.fact_columns, "awards"],
        dimensions={**POSTS.dimensions, "dim_urls": "url"},
    )
    installation = Installation(folder / "base", "growing", evolved_entity)
    lakehouse = installation.open()
    lakehouse.suites.save("posts_raw_suite", Suite(ROW_RULES))
    header, record = posts_to_csv([post("new", url="https://b.example")]).splitlines()
    (folder / "landing" / "2.csv").write_text(f"{header},awards\n{record},3\n")
    lakehouse.run(
        stream_landing_files(folder / "landing", evolved_entity.source_schema)
    )
    installation.set_up()
    assert to_sorted_tuples(spark.table("growing.fact"), "post_id", "awards") == [
        ("new", 3),
        ("old", None),
    ]
    assert to_sorted_tuples(spark.table("growing.dim_urls"), "url") == [
        ("https://a.example",),
        ("https://b.example",),
    ]


def test_initial_star_schema_load_includes_bulk_loaded_posts(
    spark, lakehouse, source, land
):
    lakehouse.clean.load(
        to_clean_rows(
            create_df(spark, POSTS.raw_schema, [post("stored"), post("seen")]), POSTS
        )
    )
    land("1.csv", post("seen", 2, at=1, author="bo"))
    lakehouse.run(source)
    assert to_sorted_tuples(lakehouse.fact.table.rows(), "post_id", "score") == [
        ("seen", 2),
        ("stored", 1),
    ]
    assert to_sorted_tuples(lakehouse.tables["dim_authors"].rows(), "author") == [
        ("ann",),
        ("bo",),
    ]


@pytest.mark.parametrize(
    ("mirror", "left_behind"),
    [(False, [("a", "unequal"), ("b", "surplus")]), (True, [])],
)
def test_rollback_propagates_only_in_mirror_mode(
    folder, source, land, mirror, left_behind
):
    lakehouse = Lakehouse(folder / "lake", replace(POSTS, mirror=mirror, dimensions={}))
    for run, posts in enumerate([[post("a")], [post("a", 2, at=1), post("b")]]):
        land(f"{run}.csv", *posts)
        lakehouse.run(source)
    lakehouse.clean.restore(0)
    lakehouse.star_layer().drain()
    assert to_sorted_tuples(lakehouse.audit(), "post_id", "difference") == left_behind


def test_cli_releases_quarantined_rows_after_rule_change(spark, folder, land, capsys):
    def run_cli(command, *args):
        cli.main(
            [command, str(folder / "base"), *map(str, args), "--database", "upkeep"],
            spark,
        )
        return capsys.readouterr().out

    land("1.csv", post("fine"), post("pardoned", upvote_ratio=1.5))
    run_cli("setup")
    run_cli("load", folder / "landing")
    rule = {
        "rule_id": 1,
        "table_name": "posts_raw",
        "rule_type": NOT_NULL,
        "column_name": "post_id",
    }
    rules_df = create_df(
        spark, {"rule_id": "bigint", "table_name": "string", **RULE_SCHEMA}, [rule]
    )
    rules_df.write.parquet(str(folder / "rules"))
    assert NOT_NULL in run_cli("rules", folder / "rules")
    run_cli("release")
    run_cli("load", folder / "landing")
    assert to_sorted_tuples(spark.table("upkeep.fact"), "post_id") == [
        ("fine",),
        ("pardoned",),
    ]
    assert spark.table("upkeep.quarantine").isEmpty()
    assert "restored by version 2" in run_cli("restore", 0)
    assert "surplus" in run_cli("audit")
    assert "can be deleted" in run_cli("status")


def test_open_rejects_wrong_path_or_entity(folder):
    installation = Installation(folder, "guarded", POSTS)
    with pytest.raises(FileNotFoundError):
        installation.open()
    assert not folder.exists()
    installation.set_up()
    with pytest.raises(ValueError, match="holds posts"):
        replace(installation, entity=replace(POSTS, name="comments")).open()


def test_writes_exactly_once_despite_crash_after_each_commit(
    lakehouse, source, land, monkeypatch
):
    original_publish = SharedPath.publish_as
    monkeypatch.setattr(
        SharedPath,
        "publish_as",
        lambda staged, target: original_publish(staged, target) or 1 / 0,
    )
    for run in range(2):
        land(f"{run}.csv", post("a", run, at=run), post(None))
        for _ in ("quarantine", "raw", "clean", "star"):
            with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
                lakehouse.run(source)
        lakehouse.run(source)
    row_counts = {
        name: log.rows().count()
        for name, log in lakehouse.logs.items()
        if not name.startswith("dim_")
    }
    assert row_counts == {"raw": 2, "quarantine": 2, "clean": 3, "fact": 2}
    assert lakehouse.audit().isEmpty()


def test_catalog_refreshes_during_continuous_load(spark, folder, land, monkeypatch):
    monkeypatch.setattr(cli, "CATALOG_REFRESH_SECONDS", 1)
    common_args = [str(folder / "base"), "--database", "continuous"]
    cli.main(["setup", *common_args], spark)
    land("1.csv", post("a"))
    with ThreadPoolExecutor() as executor:
        future = executor.submit(
            cli.main,
            ["load", *common_args, str(folder / "landing"), "--every", "1 second"],
            spark,
        )
        try:
            rows_visible = any(
                wait([future], 1) and not spark.table("continuous.fact").isEmpty()
                for _ in range(90)
            )
        finally:
            for query in spark.streams.active:
                query.stop()
    assert rows_visible and future.exception() is None
