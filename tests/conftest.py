import os
from contextlib import contextmanager

import hypothesis
import pytest

from tests.made_up import EdgeCaseTables, write_tables
from tillhouse.session import build_session

# Each Hypothesis example runs a Spark job, so use few examples with many values each.
hypothesis.settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_dir / "derby.log")
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_dir / "shared"))
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield spark
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@pytest.fixture
def as_at_scale(spark):
    """Disable automatic broadcast joins and partition coalescing so query plans match those for large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield spark


@pytest.fixture
def with_clock_changes(spark):
    """Use a session time zone with daylight saving time, which must not affect any result."""
    with session_settings(spark, {"spark.sql.session.timeZone": "Europe/London"}):
        yield spark


@pytest.fixture(scope="session")
def awkward_tables():
    return EdgeCaseTables(seed=1).all()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_tables):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
