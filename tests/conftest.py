import os
import tempfile

import pytest

from reclab.session import build_session


@pytest.fixture(scope="session")
def spark():
    shared = tempfile.mkdtemp(prefix="reclab-tests-")
    session = build_session("local[4]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": shared})
    session.sparkContext.setCheckpointDir(shared)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="reclab-case-")
