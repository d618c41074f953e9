"""Scratch storage in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, to_json

from varve.functions.columns import as_column, alias_columns, sum_or_zero
from varve.runtime.paths import SharedPath
from varve.runtime.session import runs_locally

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_BYTES_PER_FIELD = 16


def run_folder(
    spark: SparkSession, job_name: str, state_dir: str | None = None
) -> SharedPath:
    """Return the job's working directory: ``state_dir`` to resume, or a new one under the checkpoint directory."""
    if state_dir:
        return SharedPath(spark, state_dir)
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not runs_locally(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return SharedPath(spark, checkpoint_dir or _local_temp_folder()).new_folder(
        job_name
    )


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="varve-")


@dataclass(frozen=True)
class MaterializedResult:
    """An intermediate result in shared storage, with the metrics collected during the write."""

    rows: DataFrame
    count: int
    size: int
    measures: dict[str, Any]
    folder: SharedPath


def keep(
    rows: DataFrame, scratch_dir: SharedPath, **metrics: Column
) -> MaterializedResult:
    """Materialize a DataFrame as Parquet and read it back, to truncate lineage and survive executor loss.

    The row count, uncompressed size and any additional ``metrics`` are computed in the same pass.
    """
    output_dir = scratch_dir.new_folder("kept")
    observation = Observation()
    rows.observe(
        observation,
        F.count("*").alias("_count"),
        sum_or_zero(_row_bytes(rows)).alias("_size"),
        *alias_columns(metrics),
    ).write.mode("append").parquet(str(output_dir))
    observed = dict(observation.get)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        str(output_dir)
    )
    return MaterializedResult(
        materialized_df,
        observed.pop("_count"),
        observed.pop("_size"),
        observed,
        output_dir,
    )


def measure_size_bytes(rows: DataFrame) -> int:
    """Estimate the uncompressed size in bytes of an already materialized DataFrame."""
    return rows.agg(sum_or_zero(_row_bytes(rows))).first()[0]


def _row_bytes(rows: DataFrame) -> Column:
    size = lit(_BYTES_PER_FIELD * len(rows.columns)).cast("bigint")
    for name, data_type in rows.dtypes:
        if data_type in ("string", "binary"):
            size += coalesce(octet_length(as_column(name)), lit(0))
        elif data_type.startswith(("array", "map", "struct")):
            size += coalesce(octet_length(to_json(as_column(name))), lit(0))
    return size
