from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import generate_edge_case_tables, write_tables
from tidegauge import build_session

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session in a time zone with a half-hour offset and DST, to catch time-zone-dependent results."""
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("tidegauge tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def recorded_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the recorded tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["recorded", "awkward", "empty"])
def tables(request: pytest.FixtureRequest) -> str:
    """Return a data directory, parametrized over the recorded, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_tables")
