"""Shared fixtures for the Spark session and test data directories."""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from race_lake.operators.ordered import MIN_SLICE_ROWS_SETTING
from race_lake.session import build_session, session_settings
from tests.builders import write_tables
from tests.messy import generate_messy_tables

OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Run all cases of a test marked ``side_by_side`` concurrently, since one small job leaves most cores idle.

    All cases share the first case's fixtures, and each reports its own outcome.
    """
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    if OUTCOME_KEY not in pyfuncitem.stash:
        test_fn = pyfuncitem.function
        fixtures = {
            name: pyfuncitem.funcargs[name]
            for name in inspect.signature(test_fn).parameters
        }
        with ThreadPoolExecutor(6) as pool:
            for item in pyfuncitem.session.items:
                if item.function is test_fn:
                    item.stash[OUTCOME_KEY] = pool.submit(
                        test_fn, **(fixtures | item.callspec.params)
                    )
    pyfuncitem.stash[OUTCOME_KEY].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with a large UTC offset to expose any dependence on the session time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.host": "127.0.0.1",
            "spark.driver.bindAddress": "127.0.0.1",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy():
    return generate_messy_tables(seed=7)


@pytest.fixture(scope="session")
def messy_dir(messy, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), **messy)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    """Force the large-data code paths on small inputs by slicing groups and disabling automatic broadcast joins."""
    with session_settings(
        spark,
        {MIN_SLICE_ROWS_SETTING: "4", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield
