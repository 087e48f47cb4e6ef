"""Shared Spark session and storage fixtures."""

import os
from pathlib import Path

import pytest

from tallyrail import Topics, build_session
from tallyrail.plans.hot_keys import HOT_ROWS_SETTING
from tests.support import make_store


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        # Thousands of tiny query plans run faster without the JVM's optimizing compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """Return a non-UTC session with a hot-key threshold of only a few rows."""
    session = spark.newSession()
    session.conf.set(HOT_ROWS_SETTING, "6")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    return session


@pytest.fixture(params=["whole keys", "split keys"])
def either_spark(request, spark, splitting_spark):
    return spark if request.param == "whole keys" else splitting_spark


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store_of(spark, tmp_path):
    """Return a factory that builds a store with its tables seeded from the given rows."""
    return lambda **tables: make_store(spark, tmp_path / "store", **tables)


@pytest.fixture
def topics(spark, tmp_path):
    return Topics(spark, tmp_path / "topics")
