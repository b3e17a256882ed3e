import os
import tempfile

import pytest

from summitry.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    shared = tempfile.mkdtemp(prefix="summitry-test-")
    s = build_session("local[4]", 4, "summitry-tests", {"spark.checkpoint.dir": shared})
    yield s
    s.stop()
