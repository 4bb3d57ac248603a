import os
from pathlib import Path

import pytest

from playtally.session import build_session
from playtally.sources.tables import SCHEMAS
from tests.awkward import awkward_tables
from tests.support import DataFolder, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the session time zone, so test with one far from UTC.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("playtally-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of a realistic dataset just large enough to test the models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Return the directory of a small dataset with nulls, ties, hot keys and boundary values."""
    folder = DataFolder(spark, tmp_path_factory.mktemp("awkward"))
    for table, rows in awkward_tables().items():
        folder.add(table, rows)
    return folder.root


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Return a data directory in which every table is empty."""
    folder = DataFolder(spark, tmp_path_factory.mktemp("empty"))
    for table in SCHEMAS:
        folder.add(table, [])
    return folder.root


@pytest.fixture
def low_thresholds(monkeypatch):
    """Lower the thresholds so that small tables trigger skew handling and file chunking."""
    monkeypatch.setattr("playtally.operators.skew.MIN_HOT_ROWS", 20)
    monkeypatch.setattr("playtally.sources.uploads.RECORDS_PER_CHUNK", 4)


@pytest.fixture(params=["sample", "awkward"])
def any_dir(request) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    if request.param == "awkward":
        request.getfixturevalue("low_thresholds")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def data(spark, tmp_path) -> DataFolder:
    """Return an empty `DataFolder` for a single test to populate."""
    return DataFolder(spark, tmp_path)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small inputs span several tasks, like large ones."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def new_run(monkeypatch):
    """Return a function that simulates a new run by clearing the tracked output directories."""
    return lambda: monkeypatch.setattr("playtally.sources.files._own_folders", set())
