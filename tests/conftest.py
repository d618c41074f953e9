"""Shared fixtures. The session uses a time zone with daylight saving to verify results are time zone independent."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.settings import NO_BROADCASTS
from varve.runtime.paths import SharedPath
from varve.runtime.scratch import keep
from varve.runtime.session import default_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        # Mimic cluster executors: workers cannot import this package from their working directory.
        .config("spark.executorEnv.PYTHONSAFEPATH", "1")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def folder(spark, tmp_path):
    """An empty folder, with a space in its name."""
    return SharedPath(spark, str(tmp_path / "work area"))


@pytest.fixture(scope="session")
def table_folders(tmp_path_factory):
    """Input directories by name: two sample datasets, a handwritten edge-case dataset, and an empty dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    edge_cases = tmp_path_factory.mktemp("hostile")
    empty = tmp_path_factory.mktemp("empty")
    odd_tables.write(edge_cases, like=data_dir / "sf0.001")
    odd_tables.write(empty, like=data_dir / "sf0.001", empty=True)
    folders = {
        "small": data_dir / "sf0.001",
        "medium": data_dir / "sf0.01",
        "hostile": edge_cases,
        "empty": empty,
    }
    return {name: str(path) for name, path in folders.items()}


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcasts to exercise the code paths used for large datasets."""
    with default_settings(spark, NO_BROADCASTS):
        yield


@pytest.fixture
def written_plans(monkeypatch, capsys):
    """Return a function that patches a module to record the physical plan of each intermediate result it writes."""

    def capture_plans(module):
        plans = []

        def explain_and_materialize(df, scratch, **metrics):
            df.explain()
            plans.append(capsys.readouterr().out)
            return keep(df, scratch, **metrics)

        monkeypatch.setattr(module, "keep", explain_and_materialize)
        return plans

    return capture_plans
