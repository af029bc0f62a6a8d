import os
import tempfile

import pytest

from payrisk.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="payrisk-tests-")
    s = build_session("local[4]", "payrisk-tests", **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g",
                                                      "spark.checkpoint.dir": work})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir):
    return os.path.join(data_dir, "odd")
