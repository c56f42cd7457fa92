from __future__ import annotations

import os
from functools import cache
from pathlib import Path

import pytest

from factorloom import FactorModel, Store, build_session
from factorloom.operators.joins import BROADCAST_THRESHOLD_KEY
from tests.helpers import LandingFolder, setting


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # On tables this small, checksum files and plan rendering cost more than the queries.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "20",
            # Use a time zone far from both UTC and New York to expose zone-dependent results.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample dataset of about 400 stocks."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="module")
def one_model_per_market():
    """Cache `FactorModel.from_archive`. Most queries share a model, so this saves minutes."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(FactorModel, "from_archive", cache(FactorModel.from_archive))
        yield


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def folder(spark, tmp_path) -> LandingFolder:
    return LandingFolder(spark, tmp_path / "landing")


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles use all partitions, like large ones."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


@pytest.fixture
def nothing_is_small(spark):
    """Disable broadcast joins so every join takes the code path for large tables."""
    with (
        setting(spark, BROADCAST_THRESHOLD_KEY, "0"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield
