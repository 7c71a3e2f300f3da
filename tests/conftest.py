import os

import pytest

from shoptide.session import session_settings
from tests.support import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_local_session(str(tmp_path_factory.mktemp("warehouse")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_tables(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to get the join plans used for large tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def far_time_zone(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        yield
