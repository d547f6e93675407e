import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))
os.environ.setdefault("TZ", "UTC")


@pytest.fixture(scope="session")
def spark():
    from plumeline.session import build_session
    session = build_session(master="local[4]", app_name="plumeline-tests", shuffle_partitions=8,
                            extra={"spark.ui.showConsoleProgress": "false"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
