import os
from pathlib import Path

import pytest

from featurecast.runtime.session import build_session
from tests import builders
from tests.event_log import EventLog, find_unscalable_operators
from tests.faults import stoppable_upserts


@pytest.fixture(scope="session")
def event_folder(tmp_path_factory):
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="session")
def spark(tmp_path_factory, event_folder):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(event_folder),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            # Test jobs are too short to benefit from the optimizing (C2) JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            # Use a large UTC offset to catch jobs that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def event_log(spark, event_folder):
    return EventLog(spark, event_folder)


@pytest.fixture(autouse=True)
def only_plans_that_scale(event_log):
    """Fail any test that executes a physical operator that does not scale to large datasets."""
    yield
    assert not find_unscalable_operators(event_log.read_new())


@pytest.fixture(scope="module")
def stop_after():
    with stoppable_upserts() as fail_after_upsert:
        yield fail_after_upsert


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return builders.write_tables(
        tmp_path_factory.mktemp("awkward"), **builders.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return builders.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)
