import os
from pathlib import Path

import pytest

from fragboard.session import get_session
from fragboard.sources.snapshots import SnapshotStore
from tests import datasets
from tests.support import match, october, row


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """A dataset of realistic logs, large enough to fill every leaderboard."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return datasets.write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return datasets.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def lone_dir(tmp_path_factory) -> str:
    """A minimal dataset with duplicates of one log row, one snapshot entry and no log lines."""
    return datasets.write(
        tmp_path_factory.mktemp("lone"),
        match_log=[row(1, 1, kills=0, day=20)] * 30,
        match_snapshots=[(october(1), match(2), 3)],
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample dataset and the edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path) -> SnapshotStore:
    return SnapshotStore(spark, str(tmp_path / "store"))


@pytest.fixture
def tiny_shards(monkeypatch):
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code paths."""
    monkeypatch.setattr("fragboard.operators.skew.ROWS_PER_SHARD", 3)
