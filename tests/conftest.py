from __future__ import annotations

import os
import tempfile

import pytest

from salegrain.session import WAREHOUSE_CONF, build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.fail("TEST_DATA_DIR must name the folder that holds the test tables")
    return folder


@pytest.fixture(scope="session")
def spark():
    run = tempfile.mkdtemp(prefix="run-tests-", dir="/tmp")
    session = build_session("local[4]", app_name="salegrain-tests", shuffle_partitions=8,
                            extra={"spark.sql.warehouse.dir": f"{run}/warehouse",
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{run}/checkpoints")
    session.conf.set(WAREHOUSE_CONF, f"{run}/warehouse")
    yield session
    session.stop()


@pytest.fixture()
def scratch() -> str:
    """A new folder for one test's own files."""
    return tempfile.mkdtemp(prefix="run-test-", dir="/tmp")
