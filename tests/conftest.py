"""Shared fixtures for the Spark session and test tables."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from churnlight.operators import ordered
from churnlight.session import local_settings, start_session
from churnlight.sources.small import create_local_dataframe

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = local_settings(os.cpu_count())
    settings["spark.sql.shuffle.partitions"] = "8"
    settings["spark.sql.warehouse.dir"] = str(tmp_path_factory.mktemp("warehouse"))
    session = start_session("churnlight tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_table_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001 and sf0.01", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _get_table_dir("sf0.001")


@pytest.fixture(scope="session")
def tables() -> str:
    """Return the directory of tables large enough for model training."""
    return _get_table_dir("sf0.01")


@pytest.fixture(scope="session")
def background(spark):
    """Yield a thread pool so a module can submit queries before its tests need the results."""
    with ThreadPoolExecutor(6) as pool:
        yield pool
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def tiny_slices(monkeypatch):
    """Shrink slices so a few dozen rows cross as many slice boundaries as a large table does."""
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 5)


@pytest.fixture
def session_settings(spark):
    """Yield a function that overrides Spark session settings for the duration of a test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)
