import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def tables_dir(name: str) -> str:
    """A folder of input tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    from rollcall.session import build_session

    s = build_session("local[4]", app="rollcall-tests", shuffle_partitions=4,
                      extra={"spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rollcall-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture()
def scratch():
    """A fresh scratch folder for one test."""
    return tempfile.mkdtemp(prefix="rollcall-test-")
