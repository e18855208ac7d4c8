from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lobbyflow import settings
from lobbyflow.session import STARTUP_SETTINGS
from lobbyflow.streaming.runner import Run
from tests.support import awkward
from tests.support.tables import DataFolder

# Reduce fixed overhead, which dominates the runtime of thousands of tiny queries.
SHORT_QUERY_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.retainedJobs": "20",
    "spark.ui.retainedStages": "20",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config(map=STARTUP_SETTINGS | SHORT_QUERY_SETTINGS)
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark) -> SparkSession:
    """Return a session with thresholds low enough for small tables to exercise the large-table code paths.

    It also uses a non-UTC time zone, which must not affect results.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(settings.MIN_SLICE_ROWS.name, 10)
    session.conf.set(settings.MAX_SLICE_ROWS.name, 120)
    session.conf.set(settings.MAX_BROADCAST_BYTES.name, 0)
    session.conf.set(settings.MERGE_RATIO.name, 1)
    session.conf.set(settings.CROWD_SIZE.name, 1)
    return session


def get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    folder = DataFolder(tmp_path_factory.mktemp("awkward"))
    for table, rows in awkward.TABLES.items():
        folder.add(table, rows[1::2][::-1])
        folder.add(table, rows[::2])
    return folder.path


@pytest.fixture
def data(tmp_path) -> DataFolder:
    """Return a data directory whose tables are initially empty."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def run(tmp_path) -> Run:
    return Run(str(tmp_path / "output"), str(tmp_path / "checkpoint"))


@pytest.fixture(scope="module")
def for_each_job(
    request,
) -> Iterator[Callable[[Callable[[str], object]], dict[str, Future]]]:
    """Yield a function that submits a task for each distinct ``job`` parameter of the module's selected tests.

    Query planning dominates the runtime on small tables, so jobs run concurrently in a thread pool.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    jobs = dict.fromkeys(case["job"] for case in cases)
    pool = ThreadPoolExecutor(max_workers=6)
    yield lambda task: {job: pool.submit(task, job) for job in jobs}
    pool.shutdown(cancel_futures=True)
