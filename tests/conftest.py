import os

import pytest

from larder.config import build_session, shared_folder


@pytest.fixture(scope="session")
def spark():
    session = build_session("larder-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    # the session's own spark.checkpoint.dir is used; a local session without one gets a
    # temporary folder from shared_folder
    shared_folder(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
