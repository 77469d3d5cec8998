import os
from functools import partial
from pathlib import Path

import pytest

from roadflow.session import build_session, temporary_settings
from roadflow.sinks.catalog import create_scratch_database
from tests.awkward import write_edge_case_tables
from tests.streams import RestartingStream


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session that retries failed tasks and uses a DST time zone, which must not affect results."""
    session = build_session(
        "roadflow-tests",
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.sql.session.timeZone": "America/Chicago",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def database(spark) -> str:
    return create_scratch_database(spark, "test")


@pytest.fixture
def stream(spark, database, tmp_path):
    """Return a factory that sets up a streaming job from its `start_*` function, input schema and options."""
    return partial(RestartingStream, spark, database, tmp_path)


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate query plans for large data."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        yield
