"""Shared fixtures for the Spark session and test data folders."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from houselights.session import build_session
from tests.builders import write_tables
from tests.workers import run_in_workers
from tests.worlds import generate_dataset, with_orphans_and_duplicates


def pytest_runtestloop(session):
    return run_in_workers(session)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        # Disable the optimizing JIT compiler, whose overhead outweighs its benefit on tiny tables.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1"
        ),
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def get_sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_sample():
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample():
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def folder_of(spark, tmp_path_factory):
    """Return a factory that writes rows by table name to a new folder. Omitted tables are empty."""
    # Create the base temp directory up front, because its lazy initialization is not thread-safe.
    tmp_path_factory.getbasetemp()
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), tables)


@pytest.fixture(scope="session")
def odd_tables(folder_of):
    return folder_of(**with_orphans_and_duplicates(generate_dataset(seed=1)))


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")
