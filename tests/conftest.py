import os
from pathlib import Path

import pytest

from pricemill.session import build_session
from pricemill.sources.published import Source
from pricemill.sources.warehouse import Warehouse
from tests.made_up import (
    SCHEMAS,
    make_edge_case_tables,
    write_tables,
    make_clean_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "default"),
        "spark.sql.ui.retainedExecutions": "100000",
        # Results must not depend on the time zone, so run the tests in one with daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Disable the JVM's optimizing JIT compiler, which does not pay off for thousands of tiny jobs.
    os.environ.setdefault(
        "SPARK_SUBMIT_OPTS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "4g")
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session config for the duration of one test."""
    original_conf = {}

    def set_options(options):
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))


@pytest.fixture
def landing(tmp_path):
    """Create a landing directory with clean panel, category and state tables that a test may modify."""
    landing_dir = tmp_path / "landing"
    write_tables(landing_dir, **make_clean_tables())
    return landing_dir


@pytest.fixture
def source(spark, landing):
    return Source(spark, landing)


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)
