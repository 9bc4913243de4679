import tempfile

import pytest

from starweave.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="starweave-tests", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None) and \
            session.sparkContext.getCheckpointDir() is None:
        # Tests only: a private folder stands in for the cluster's shared one.
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starweave-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
