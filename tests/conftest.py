import os

import pytest

from tidemark.session import build_session


@pytest.fixture(scope="session")
def spark():
    # The work folder comes from spark.checkpoint.dir; when the session names
    # none, the library makes a temporary one for this local session.
    session = build_session("local[4]", "tidemark-tests", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
