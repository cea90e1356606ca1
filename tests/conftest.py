import os
from pathlib import Path

import pytest

from orderlens.session import build_session
from orderlens.sources.store import Store
from tests.odd_shop import EDGE_CASE_TABLES
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    # On a small heap, the parallel garbage collector runs short Spark jobs about a third faster.
    os.environ.setdefault("JAVA_TOOL_OPTIONS", "-XX:+UseParallelGC")
    # Use a time zone with daylight saving time to expose any dependence on the session time zone.
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session(
        "local[*]", {**options, "spark.ui.showConsoleProgress": "false"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_shop(data_root) -> str:
    """Path to the sample marketplace dataset, with about 8,000 sold items."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_shop(data_root) -> str:
    """Path to the marketplace dataset at 10x scale, large enough to measure model accuracy."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> str:
    """Path to a small handwritten dataset covering data quality edge cases."""
    return write_tables(tmp_path_factory.mktemp("odd_shop"), EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    """Path to a dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty_shop"), {})


@pytest.fixture(params=["sample_shop", "odd_shop", "empty_shop"])
def any_shop(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "output"))


@pytest.fixture
def configure(spark):
    """Override the Spark session configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
