"""Command-line interface for use with a scheduler or ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from varve.entity import Entity
from varve.functions.columns import as_column
from varve.installation import Installation
from varve.plans.index import all_jobs, can_resume
from varve.posts import DELETION_REDACTIONS, POST_SCHEMA, POSTS, DELETED_MARKER
from varve.runtime.paths import SharedPath
from varve.runtime.session import build_session
from varve.sources.landing import (
    FILES_PER_BATCH,
    read_landing_files,
    stream_landing_files,
)
from varve.sources.listings import convert_listings
from varve.streaming.runner import running, await_any_termination

CATALOG_REFRESH_SECONDS = 60


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Any failure exits with a non-zero status so that a scheduler can retry it."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.command(spark or build_session(master=options.master), options)


def _set_up(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create the database and its tables, keeping any data."""
    if options.reset:
        _tear_down(spark, options)
    installation = _get_installation(spark, options)
    lakehouse = installation.set_up()
    installation.verify()
    print(f"{', '.join(lakehouse.tables)} are ready in {lakehouse.folder}")


def _tear_down(spark: SparkSession, options: argparse.Namespace) -> None:
    """Drop the database and its tables, and let go of their data."""
    if unused_folder := _get_installation(spark, options).tear_down():
        print(f"{unused_folder} is no longer used and can be deleted")


def _convert(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn fetched listings into CSV drops."""
    landing = SharedPath(spark, options.landing)
    convert_listings(spark.read.parquet(options.fetches), landing, options.run_name)
    read_landing_files(landing / options.run_name, POST_SCHEMA).select(
        "title", "score"
    ).show(5)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load new CSV drops through the raw, clean and star layers."""
    installation = _get_installation(spark, options)
    lakehouse = installation.open(
        on_validator_error=options.on_validator_error,
        strict_columns=options.strict_columns,
    )
    source = stream_landing_files(
        SharedPath(spark, options.landing),
        lakehouse.entity.source_schema,
        options.files_per_batch,
    )
    if options.every:
        with running(
            lakehouse.layers(source, options.starting_version), options.every
        ) as queries:
            while not await_any_termination(queries, CATALOG_REFRESH_SECONDS):
                installation.set_up()
    else:
        lakehouse.run(source, options.starting_version)
    installation.set_up()


def _status(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show each table's version and size, and the folders that are no longer needed."""
    lakehouse = _get_installation(spark, options).open()
    lakehouse.status().show(truncate=False)
    for log in lakehouse.logs.values():
        for folder in log.replaced_folders():
            print(f"{folder} can be deleted once no query reads it")
        for folder in log.unfinished_writes():
            print(f"{folder} can be deleted unless a load is running")
    for folder in lakehouse.editions.replaced_folders():
        print(f"{folder} can be deleted once no query reads it")


def _publish_rules(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace the suites of the tables that the declared rules name; the next batch is judged by them."""
    suites = _get_installation(spark, options).open().suites
    suites.publish(spark.read.parquet(options.rules))
    suites.rules().show(truncate=False)


def _release(spark: SparkSession, options: argparse.Namespace) -> None:
    """Move the quarantined rows that pass today's rules to the raw table."""
    installation = _get_installation(spark, options)
    installation.open().release_quarantined()
    installation.set_up()


def _restore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Roll the clean table back to an earlier version, by a new commit."""
    installation = _get_installation(spark, options)
    new_versions = installation.open().clean.restore(options.version)
    installation.set_up()
    print(
        f"restored by version {new_versions[0]}"
        if new_versions
        else "the table already equals that version"
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the fact and the dimensions as plain tables, which SQL reads as published_<table>."""
    installation = _get_installation(spark, options)
    edition = installation.open().publish()
    installation.set_up()
    print(f"edition {edition} is published")


def _purge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Erase columns, in all tables and versions, of the keys for which any row has the mark in the first of them."""
    installation = _get_installation(spark, options)
    result = installation.open().purge(
        as_column(options.columns[0]) == options.mark,
        dict.fromkeys(options.columns, options.mark),
    )
    installation.set_up()
    print(f"{result.ledger.count()} keys are erased")
    for folder in result.leftovers:
        print(f"{folder} must be deleted to complete the purge")


def _retract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take one version of the raw table back out of all layers."""
    installation = _get_installation(spark, options)
    installation.open().retract(options.version)
    installation.set_up()


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite the clean table and the star into few files in key order. History stays unless told otherwise."""
    installation = _get_installation(spark, options)
    lakehouse = installation.open()
    lakehouse.star_layer().drain()
    for table in (lakehouse.clean, *lakehouse.star.values()):
        if options.keep_versions is None:
            table.consolidate()
        else:
            table.compact_all_but(options.keep_versions)
    installation.set_up()


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Count the keys for which the fact table differs from the clean table."""
    _get_installation(spark, options).open().audit().groupBy(
        "difference"
    ).count().show()


def _job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the packaged jobs over a folder of Parquet tables."""
    job = all_jobs()[options.name]
    if options.state and not can_resume(job):
        raise SystemExit(f"{options.name} keeps no state between runs")
    result = (
        job(spark, options.tables, state=options.state)
        if options.state
        else job(spark, options.tables)
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _get_installation(spark: SparkSession, options: argparse.Namespace) -> Installation:
    entity = (
        Entity.from_json(options.entity.read_text(encoding="utf-8"))
        if options.entity
        else POSTS
    )
    return Installation(
        SharedPath(spark, options.base), options.database or entity.name, entity
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="varve")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True)

    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("base", help="the folder of the installation")
    common_parser.add_argument("--database", help="by default the entity's name")
    common_parser.add_argument(
        "--entity", type=Path, help="a JSON configuration; by default forum posts"
    )

    def add_command(
        name: str, command: Callable[..., None], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("setup", _set_up, common_parser).add_argument(
        "--reset", action="store_true", help="tear down first"
    )
    add_command("teardown", _tear_down, common_parser)

    convert = add_command("convert", _convert)
    convert.add_argument("fetches", help="a Parquet table of fetched listings")
    convert.add_argument("landing", help="the landing folder")
    convert.add_argument(
        "run_name",
        help="names this delivery; a rerun under the same name writes nothing",
    )

    load = add_command("load", _load, common_parser)
    load.add_argument("landing", help="the landing folder")
    load.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running with this trigger, such as '5 seconds'",
    )
    load.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    load.add_argument(
        "--starting-version",
        type=int,
        help="for a first load, the raw version to begin merging at",
    )
    load.add_argument(
        "--on-validator-error", choices=["fail", "append"], default="fail"
    )
    load.add_argument(
        "--strict-columns",
        action="store_true",
        help="refuse every row of a batch with wrong columns",
    )

    add_command("status", _status, common_parser)
    add_command("rules", _publish_rules, common_parser).add_argument(
        "rules", help="a Parquet table of declared rules"
    )
    add_command("release", _release, common_parser)
    add_command("restore", _restore, common_parser).add_argument("version", type=int)
    add_command("retract", _retract, common_parser).add_argument("version", type=int)
    add_command("audit", _audit, common_parser)
    add_command("publish", _publish, common_parser)

    compact = add_command("compact", _compact, common_parser)
    compact.add_argument(
        "--keep-versions",
        type=int,
        metavar="N",
        help="give up the history before the last N",
    )

    purge = add_command("purge", _purge, common_parser)
    purge.add_argument("--columns", nargs="+", default=list(DELETION_REDACTIONS))
    purge.add_argument("--mark", default=DELETED_MARKER)

    job = add_command("job", _job)
    job.add_argument(
        "name", choices=sorted(all_jobs()), metavar="name", help="one of: %(choices)s"
    )
    job.add_argument("tables", help="the folder with the input tables")
    job.add_argument(
        "--state",
        help="for a streaming job, the folder from which its next run resumes",
    )
    job.add_argument(
        "--output",
        help="a new folder for the result; without it the first rows are shown",
    )
    return parser
