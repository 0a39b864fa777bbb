"""Shared fixtures for the Spark session and sample datasets."""

import os
from functools import cache
from pathlib import Path

import pytest

from riskloom.session import build_session
from tests.comparing import connect_duckdb
from tests.samples import write_dirty_copy


def get_sample_dir(name: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / name


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("riskloom tests", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Path to the smallest sample dataset, unmodified."""
    return str(get_sample_dir("sf0.001"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Path to the largest sample dataset, unmodified."""
    return str(get_sample_dir("sf0.1"))


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    """Path to a few thousand applicants, with edge cases, duplicates and key skew in each table."""
    dirty_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(get_sample_dir("sf0.01"), dirty_dir)
    return str(dirty_dir)


@pytest.fixture(scope="session")
def rough_sql(rough_dir):
    """Function that runs a DuckDB query on the dirty dataset and caches the result."""
    connection = connect_duckdb(rough_dir)
    return cache(lambda query: connection.sql(query).to_arrow_table())
