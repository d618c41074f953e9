"""Lakehouse maintenance tests: long histories, late files, purges, retractions, schema evolution and publishing."""

import json
import os
import time
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.by_hand import posts_to_csv, create_df, post
from tests.comparing import to_sorted_tuples
from varve import cli
from varve.installation import Installation
from varve.lakehouse import Lakehouse
from varve.plans.loads.jobs import silver_upsert
from varve.plans.tables.jobs import lakehouse_bootstrap
from varve.posts import (
    DELETION_REDACTIONS,
    POST_SCHEMA,
    POSTS,
    ROW_RULES,
    OBSERVATIONS,
    DELETED_MARKER,
    is_deleted_post,
)
from varve.quality.rules import COLUMNS_MATCH, Rule, Suite
from varve.sources.landing import stream_landing_files
from varve.storage.versioned import Origin, VersionedTable, VersionUnavailableError
from varve.streaming.clean import build_clean_follower, get_clean_table
from varve.streaming.star import FactTable


@pytest.fixture
def lakehouse(folder):
    return Lakehouse(folder / "lake", POSTS)


@pytest.fixture
def admit(spark, lakehouse):
    """Return a function that ingests posts through the quality gate as a single batch."""
    return lambda batch_id, *posts: lakehouse.gate(
        create_df(spark, POSTS.raw_schema, list(posts)), Origin("test", batch_id)
    )


def stored_files(tmp_path):
    return sorted((tmp_path / "work area" / "lake").rglob("*.parquet"))


def test_long_version_history_stays_readable(spark, lakehouse):
    history_df = create_df(
        spark,
        POSTS.raw_schema,
        [post("hot", batch_id, at=batch_id) for batch_id in range(70)],
    )
    lakehouse.raw.append(history_df, Origin("loader", "score"))
    lakehouse.run()
    assert lakehouse.clean.log.rows().count() == 139
    assert [
        to_sorted_tuples(lakehouse.clean.rows(version), "score") for version in (0, 69)
    ] == [[(0,)], [(69,)]]


def test_file_with_old_mtime_is_loaded_on_resume(folder, lakehouse, tmp_path):
    for name, age_in_days in (("new", 0), ("old", 30)):
        (folder / "landing" / f"{name}.csv").write_text(posts_to_csv([post(name)]))
        os.utime(
            tmp_path / folder.name / "landing" / f"{name}.csv",
            (time.time() - age_in_days * 86_400,) * 2,
        )
        lakehouse.raw_layer(
            stream_landing_files(folder / "landing", POST_SCHEMA)
        ).drain()
    assert to_sorted_tuples(lakehouse.raw.rows(), "post_id") == [("new",), ("old",)]


def test_batch_split_across_runs_loads_all_posts(spark, tmp_path):
    for increment in ([("a", 0), ("b", 1)], [("c", 1), ("d", 2)]):
        df = create_df(
            spark,
            OBSERVATIONS.raw_schema,
            [
                post(post_id, batch_no=batch_no, line_id=0)
                for post_id, batch_no in increment
            ],
        )
        df.write.mode("append").parquet(f"{tmp_path}/post_extracts.parquet")
        clean_df = silver_upsert(spark, str(tmp_path), state=f"{tmp_path}/state")
    assert to_sorted_tuples(clean_df, "post_id") == [("a",), ("b",), ("c",), ("d",)]


def test_starting_version_applies_only_to_first_run(lakehouse, admit):
    admit(0, post("skipped"))
    lakehouse.run(starting_version=2)
    for batch_id in (1, 2, 3):
        admit(batch_id, post(f"in {batch_id}"))
    lakehouse.run(starting_version=3)
    assert to_sorted_tuples(lakehouse.fact.table.rows(), "post_id") == [
        ("in 2",),
        ("in 3",),
    ]


def test_lagging_layer_fails_when_unread_versions_have_expired(lakehouse, admit):
    admit(0, post("a"))
    lakehouse.clean_layer().drain()
    admit(1, post("b"))
    lakehouse.raw.expire(before=2)
    with pytest.raises(VersionUnavailableError):
        lakehouse.run()


def test_purge_redacts_all_copies_without_data_loss_in_lagging_layers(
    folder, lakehouse, admit, tmp_path
):
    # All names and text are synthetic.
    pii_fields = {"author": "secret name", "selftext": 'secret "text"'}
    same_author_posts = post("shared", author="bo"), post("own", author="bo")
    admit(
        0,
        post("a", **pii_fields),
        post("a", title=None, **pii_fields),
        *same_author_posts,
    )
    lakehouse.run()
    lakehouse.publish()
    admit(
        1,
        post("b"),
        post("a", author=DELETED_MARKER, upvote_ratio=2.0),
        post("shared", author=DELETED_MARKER),
    )
    assert lakehouse.purge(is_deleted_post(), DELETION_REDACTIONS).leftovers == []
    assert not any(
        "secret" in str(pq.ParquetFile(file).read().to_pylist())
        for file in stored_files(tmp_path)
    )

    files_before = stored_files(tmp_path)
    lakehouse.purge(is_deleted_post(), DELETION_REDACTIONS)
    assert stored_files(tmp_path) == files_before

    lakehouse.run()
    rebuilt_table = get_clean_table(folder / "newcomer", POSTS)
    build_clean_follower(
        lakehouse.raw,
        rebuilt_table,
        POSTS,
        folder / "its checkpoint",
        version_by_version=True,
    ).drain()
    expected_authors = [
        ("a", DELETED_MARKER),
        ("b", "ann"),
        ("own", "bo"),
        ("shared", DELETED_MARKER),
    ]
    for table in (
        lakehouse.clean,
        lakehouse.clean.log,
        lakehouse.fact.table,
        rebuilt_table,
    ):
        assert to_sorted_tuples(table.rows(), "post_id", "author") == expected_authors
    assert to_sorted_tuples(lakehouse.tables["dim_authors"].rows(), "author") == [
        (DELETED_MARKER,),
        ("ann",),
        ("bo",),
    ]
    quarantined = [
        json.loads(text)
        for _, text in to_sorted_tuples(
            lakehouse.quarantine.rows(), "batch_id", "raw_data"
        )
    ]
    assert [(row["selftext"], row.get("upvote_ratio")) for row in quarantined] == [
        (DELETED_MARKER, None),
        (DELETED_MARKER, 2.0),
    ]


def test_retraction_recovers_from_crash_and_later_loads_succeed(
    lakehouse, admit, tmp_path, monkeypatch
):
    admit(0, post("reverts"), post("revived"), post("untouched"))
    admit(
        1, post("reverts", 2, at=9), post("revived", 2, at=1), post("goes", author="bo")
    )
    admit(2, post("revived", 2, at=2, author="cy"))
    lakehouse.run()
    versions_before = lakehouse.clean.log.versions()
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(FactTable, "redo", lambda *_: 1 / 0)
        lakehouse.retract(1)
    lakehouse.retract(1)
    expected = [("reverts", 1, "ann"), ("revived", 2, "cy"), ("untouched", 1, "ann")]
    for table in (lakehouse.clean, lakehouse.fact.table):
        assert to_sorted_tuples(table.rows(), "post_id", "score", "author") == expected
    assert to_sorted_tuples(lakehouse.tables["dim_authors"].rows(), "author") == [
        ("ann",),
        ("cy",),
    ]
    assert (lakehouse.clean.log.versions()[:-1], lakehouse.raw.rows().count()) == (
        versions_before,
        4,
    )

    files_before = stored_files(tmp_path)
    lakehouse.retract(1)
    assert stored_files(tmp_path) == files_before
    admit(3, post("reverts", 3, at=3))
    lakehouse.run()
    assert to_sorted_tuples(lakehouse.fact.table.rows(), "post_id", "score")[0] == (
        "reverts",
        3,
    )


def test_dimension_member_is_removed_once_all_its_batches_are_retracted(
    lakehouse, admit
):
    for batch_id, author in enumerate(["ann", "bo", "bo"]):
        admit(batch_id, post(f"in {batch_id}", author=author))
    for batch_id, expected_members in ((1, [("ann",), ("bo",)]), (2, [("ann",)])):
        lakehouse.retract(batch_id)
        assert (
            to_sorted_tuples(lakehouse.tables["dim_authors"].rows(), "author")
            == expected_members
        )


def test_schema_evolution_propagates_to_all_layers_and_persists(spark, folder):
    suite = Suite(
        [
            Rule(COLUMNS_MATCH, value_set=list(POSTS.raw_schema), exact_match=False),
            *ROW_RULES,
        ]
    )
    entity = replace(POSTS, suite=suite, dimensions={})
    evolved_schema = {**POSTS.raw_schema, "awards": "int"}
    for post_id, schema in (("old", POSTS.raw_schema), ("new", evolved_schema)):
        source_table = VersionedTable(folder / "arrivals", schema)
        source_table.append(
            create_df(spark, schema, [post(post_id, awards=3), post(None, awards=4)])
        )
        Lakehouse(folder, entity).run(source_table.stream())
    reopened = Lakehouse(folder, entity)
    assert [
        "awards" in commit.schema for commit in reopened.fact.table.log.receipts()
    ] == [False, True]
    assert to_sorted_tuples(reopened.fact.table.rows(), "post_id", "awards") == [
        ("new", 3),
        ("old", None),
    ]
    assert to_sorted_tuples(reopened.clean.rows(0), "post_id", "awards") == [
        ("old", None)
    ]
    assert (
        reopened.quarantine.rows().where(col("raw_data").contains('"awards":4')).count()
        == 1
    )


def test_catalog_exposes_latest_published_snapshot_as_plain_tables(
    spark, folder, capsys
):
    def run_cli(command, *args):
        cli.main(
            [command, str(folder / "base"), *map(str, args), "--database", "dashboard"],
            spark,
        )
        return capsys.readouterr().out

    installation = Installation(folder / "base", "dashboard", POSTS)
    lakehouse = installation.set_up()
    assert lakehouse.publish() == 1
    for run in range(2):
        (folder / "landing" / f"{run}.csv").write_text(
            posts_to_csv([post("a", run, at=run)])
        )
        lakehouse.run(stream_landing_files(folder / "landing", POST_SCHEMA))
    installation.register_edition()
    assert spark.table("dashboard.published_fact").isEmpty()
    assert "edition 2" in run_cli("publish") and lakehouse.publish() == 2
    published_df = spark.sql(
        "SELECT score FROM dashboard.published_fact JOIN dashboard.published_dim_authors USING (author)"
    )
    published_df.explain()
    assert "Window" not in capsys.readouterr().out and to_sorted_tuples(
        published_df
    ) == [(1,)]

    run_cli("compact")
    run_cli("retract", 1)
    assert "0 keys" in run_cli("purge")
    assert to_sorted_tuples(spark.table("dashboard.published_fact"), "score") == [(0,)]
    installation.tear_down()
    assert not spark.catalog.databaseExists("dashboard")


def test_bootstrap_rerun_tears_down_previous_installation(spark, table_folders):
    session = spark.newSession()
    databases_before = set(spark.catalog.listDatabases())
    first_df, second_df = (
        lakehouse_bootstrap(session, table_folders["small"]) for _ in range(2)
    )
    (database,) = set(spark.catalog.listDatabases()) - databases_before
    base_dir = database.locationUri.removeprefix("file:").rsplit("/", 2)[0]
    assert sum(name.startswith("posts-") for name in os.listdir(base_dir)) == 1
    assert to_sorted_tuples(first_df) == to_sorted_tuples(second_df)
