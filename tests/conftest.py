import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from tripline.session import local_session

    s = local_session(cores=8, shuffle_partitions=8, app="tripline-tests")
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None) and s.sparkContext.getCheckpointDir() is None:
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("ckpt")))
    yield s


@pytest.fixture(scope="session")
def small_base():
    """The smallest scale of the test tables."""
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_base():
    """A small copy of the tables with nulls, repeated rows and repeated keys, if present."""
    p = os.path.join(data_dir(), "odd")
    if not os.path.isdir(p):
        p = os.path.join(os.path.dirname(data_dir().rstrip("/")), "odd")
    if not os.path.isdir(p):
        pytest.skip("no odd tables")
    return p
