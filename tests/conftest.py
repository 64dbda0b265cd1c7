import os
import tempfile

import pytest

from strata.session import get_session


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[*]", app_name="strata-tests", shuffle_partitions=8,
                          conf={"spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="strata-wh-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
