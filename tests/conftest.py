import os
import tempfile

import pytest

from tessera.session import build_session


def tables_root() -> str:
    # The folder holding sf0.001, sf0.01 and sf0.1 comes from the environment.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tessera-tests-")
    session = build_session(
        master="local[4]", app="tessera-tests",
        extra={"spark.sql.shuffle.partitions": "8",
               "spark.default.parallelism": "8",
               "spark.driver.memory": "4g"})
    # Tests set their own checkpoint folder only when none is configured.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(scratch)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(tables_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(tables_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(tables_root(), "odd")
