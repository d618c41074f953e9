"""Failure drills: loads that are disturbed on purpose, to show what an outage would leave behind."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from varve.lakehouse import Lakehouse
from varve.operators.changes import VERSION
from varve.plans.replays import replay_observations
from varve.posts import OBSERVATIONS
from varve.quality.suites import SuiteStore
from varve.runtime.scratch import run_folder
from varve.storage.versioned import Origin
from varve.streaming.runner import Stream

BATCH_WITHOUT_SUITE = 3


class PlannedStop(RuntimeError):
    """Ends a stream at the worst moment: after a batch is written and before the checkpoint records it."""


def stop_after_first_write(stream: Stream) -> None:
    """Run the stream until its first micro-batch is written, so that a restart delivers that batch again."""

    def write_and_stop(batch: DataFrame, origin: Origin) -> None:
        stream.sink(batch, origin)
        raise PlannedStop(f"{stream.name} stops after batch {origin.batch}")

    try:
        replace(stream, sink=write_and_stop).drain()
    except StreamingQueryException as error:
        if PlannedStop.__name__ not in str(error):
            raise


def lakehouse_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop each layer in mid-batch, restart them with more input waiting, and count the rows of every table."""
    work = run_folder(spark, "restart-drill")
    lakehouse = Lakehouse(work, OBSERVATIONS)
    arrivals = replay_observations(sf_dir, work)
    for layer in lakehouse.layers(arrivals.deliver_half().stream()):
        stop_after_first_write(layer)
    lakehouse.run(arrivals.deliver().stream())
    counts = [
        table.rows().agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, table in {**lakehouse.tables, "changes": lakehouse.clean.log}.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def validator_fail_open(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep loading while the rule suite is out of reach for one batch, and count the bad rows that this admits."""
    work = run_folder(spark, "validator-drill")
    lakehouse = Lakehouse(work, OBSERVATIONS, on_validator_error="append")
    arrivals = replay_observations(sf_dir, work)
    healthy = lakehouse.gate
    cut_off = replace(healthy, suites=SuiteStore(work / "unreachable"))
    for gate, below in (
        (healthy, BATCH_WITHOUT_SUITE),
        (cut_off, BATCH_WITHOUT_SUITE + 1),
        (healthy, None),
    ):
        lakehouse.gate = gate
        lakehouse.raw_layer(arrivals.deliver(below).stream()).drain()

    unvalidated = [
        receipt.version
        for receipt in lakehouse.raw.receipts()
        if not receipt.note["validated"]
    ]
    unchecked = col(VERSION).isin(unvalidated)
    is_bad = unchecked & OBSERVATIONS.suite.broken(OBSERVATIONS.raw_schema)
    appended = lakehouse.raw.read().select(
        "batch_no", unchecked.alias("unvalidated"), is_bad.alias("is_bad")
    )
    quarantined = lakehouse.quarantine.rows().select(
        col("batch_id").cast("bigint").alias("batch_no"), "batch_id"
    )
    return (
        appended.unionByName(quarantined, allowMissingColumns=True)
        .groupBy("batch_no")
        .agg(
            (count_if("unvalidated") == 0).alias("validated"),
            count("is_bad").alias("appended"),
            count("batch_id").alias("quarantined"),
            count_if("is_bad").alias("bad_admitted"),
        )
    )
