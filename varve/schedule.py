"""Scheduled job that converts fetched listings and loads them into the lakehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from varve.lakehouse import Lakehouse
from varve.runtime.paths import SharedPath
from varve.sources.landing import FILES_PER_BATCH, stream_landing_files
from varve.sources.listings import convert_listings


def run_scheduled_load(
    fetches_df: DataFrame,
    run_name: str,
    landing_dir: SharedPath,
    lakehouse: Lakehouse,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Convert fetches to CSV landing files and process pending data in all layers. Idempotent per ``run_name``."""
    convert_listings(fetches_df, landing_dir, run_name)
    lakehouse.run(
        stream_landing_files(
            landing_dir, lakehouse.entity.source_schema, files_per_batch
        )
    )
