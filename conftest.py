"""Fixtures shared by all tests."""

import json
import os
from pathlib import Path

import pytest

from tallyloom.operators import joins, windows
from tallyloom.session import build_session
from tests.odd_tables import write_tables

GENERATED_TABLES = {"built-odd": False, "built-empty": True}
SPLIT_SUFFIX = "+split"

# Tests only read task metrics from the event log, and these events would account for most of its size.
EXCLUDED_LOG_EVENTS = (
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
    "SparkListenerJobStart",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help=f"Check whole jobs on these tables: folders of TEST_DATA_DIR, {' or '.join(GENERATED_TABLES)}. "
        f"With {SPLIT_SUFFIX} they take the plans meant for huge tables.",
    )


def pytest_generate_tests(metafunc):
    """Parametrize ``data_dir`` from ``--tables``, falling back to the ``tables`` marker, then the edge-case tables."""
    if "data_dir" in metafunc.fixturenames:
        option = metafunc.config.getoption("tables")
        marker = metafunc.definition.get_closest_marker("tables")
        names = (
            option.split(",") if option else marker.args if marker else ["built-odd"]
        )
        metafunc.parametrize("data_dir", names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession in a time zone with daylight saving time, which must not affect any result."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "6g",
        "spark.eventLog.compress": "false",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.excludedPatterns": ",".join(EXCLUDED_LOG_EVENTS),
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def task_metrics(spark):
    """Return a function that runs an action and reads its task metrics from the event log."""
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()

    def collect_metrics(action):
        with log_path.open("rb") as log_file:
            listener_bus.waitUntilEmpty()
            log_file.seek(0, os.SEEK_END)
            action()
            listener_bus.waitUntilEmpty()
            events = [
                json.loads(line)
                for line in log_file
                if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
            ]
        return [event["Task Metrics"] for event in events if "Task Metrics" in event]

    return collect_metrics


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def built_dirs(sample_dir, tmp_path_factory):
    return {
        name: write_tables(tmp_path_factory.mktemp(name), sample_dir, is_empty)
        for name, is_empty in GENERATED_TABLES.items()
    }


@pytest.fixture(scope="session")
def odd_dir(built_dirs):
    return built_dirs["built-odd"]


@pytest.fixture
def data_dir(request, sample_dir, built_dirs):
    if request.param.endswith(SPLIT_SUFFIX):
        request.getfixturevalue("as_if_huge")
    name = request.param.removesuffix(SPLIT_SUFFIX)
    return built_dirs.get(name, str(Path(sample_dir).parent / name))


@pytest.fixture
def as_if_huge(monkeypatch):
    """Lower the size thresholds so that small inputs trigger range-split windows and salted joins."""
    monkeypatch.setattr(windows, "MIN_ROWS_PER_RANGE", 8)
    monkeypatch.setattr(windows, "MAX_UNCUT_BYTES", -1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
