import os
import tempfile

import pytest

from clickflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="clickflow-tests-")
    session = build_session("clickflow-tests", master="local[4]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": f"{folder}/checkpoints",
                                   "clickflow.work.dir": f"{folder}/work"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="clickflow-case-")
