import os
import tempfile

import pytest

from loxlake.session import build_session


def data_dir() -> str:
    """Folder holding the stored data sets (sf0.001, sf0.01, sf0.1, odd)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("loxlake-tests", master="local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        folder = tempfile.mkdtemp(prefix="loxlake-tests-")
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture()
def scratch():
    """A new, empty folder for one test."""
    return tempfile.mkdtemp(prefix="loxlake-test-")
