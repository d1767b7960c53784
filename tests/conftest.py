"""Fixtures shared by all tests."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession

from tests.support import append_rows
from yieldmart.schemas import INPUT_TABLES
from yieldmart.session import CHECKPOINT_DIR_SETTING, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local SparkSession in a time zone far from UTC to expose time zone dependencies."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        CHECKPOINT_DIR_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark SQL settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(**overrides: object) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def tables(tmp_path) -> Callable[..., str]:
    """Write input tables to a data directory. ``target_projects`` defaults to ``alpha``; the rest default to empty."""

    def write_tables(**rows_by_table: list[dict]) -> str:
        data_dir = str(tmp_path / "data")
        rows_by_table.setdefault("target_projects", [{"slug": "alpha"}])
        for name in INPUT_TABLES:
            append_rows(data_dir, name, rows_by_table.get(name, []))
        return data_dir

    return write_tables


@pytest.fixture
def stop_at(monkeypatch):
    """Make the nth call to a function fail, simulating a job interrupted just before that call."""

    def inject_failure(owner: object, name: str, call: int = 1) -> None:
        original, calls = getattr(owner, name), []

        def wrapper(*args, **kwargs):
            calls.append(name)
            if len(calls) == call:
                raise InterruptedError("stopped for the test")
            return original(*args, **kwargs)

        monkeypatch.setattr(owner, name, wrapper)

    return inject_failure
