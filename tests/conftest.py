import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from sensorlake.session import build_session


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd lakes (required)."""
    return os.environ["TEST_DATA_DIR"]


def lake(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("sensorlake-tests", master="local[4]", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sensorlake-tests-"))
    yield session
    session.stop()


@pytest.fixture
def workdir():
    return tempfile.mkdtemp(prefix="sensorlake-test-")
