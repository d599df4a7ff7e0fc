import os
import tempfile

import pytest

from tickforge.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session(
        "tickforge-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "4g",
              "spark.default.parallelism": "4"})
    s.sparkContext.setLogLevel("ERROR")
    if s.sparkContext.getCheckpointDir() is None and not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def tmp_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
