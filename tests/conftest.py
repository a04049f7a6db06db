import os
import sys
import tempfile

import pytest

_REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
_TESTS = os.path.dirname(os.path.abspath(__file__))
sys.path.insert(0, _REPO)
sys.path.insert(0, _TESTS)
# Python workers import test helpers (fake services) by module name.
os.environ["PYTHONPATH"] = os.pathsep.join([_REPO, _TESTS] + [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p])

from sonarch.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(master="local[*]", shuffle_partitions=8, app="sonarch-tests")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sonarch-test-ck-"))
    yield s
    s.stop()


def _root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="sonarch-test-")
