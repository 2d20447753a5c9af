import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def _session():
    from feedlake.session import build_session
    return build_session("local[*]", shuffle_partitions=8)


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; taken from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = _session()
    if not session.conf.get("spark.checkpoint.dir", None):
        # the installation names no shared folder: use a fresh one for this test run
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="feedlake-tests-"))
    yield session
