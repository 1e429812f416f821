import os
import tempfile

import pytest

from herdline.session import OUTPUT_ROOT_CONF, build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", app_name="herdline-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    scratch = tempfile.mkdtemp(prefix="herdline-tests-")
    session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    session.conf.set(OUTPUT_ROOT_CONF, scratch + "/out")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")
