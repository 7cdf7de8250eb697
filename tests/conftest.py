from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ordermill.operators.ordering import GROUP_ROWS_SETTING
from ordermill.scratch import SHARED_FOLDER_SETTING
from ordermill.session import build_session
from ordermill.sources.folder import FolderStore
from tests import shops


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        # Retry failed tasks, as on a cluster.
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            # A time zone with DST exposes naive timestamps that are read in the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.driver.memory": "4g",
            # The many small test jobs are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
                f"-Dderby.stream.error.file={base_dir / 'derby.log'}"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(base_dir / "shared"))
    return session


@pytest.fixture(scope="session")
def scattered(spark: SparkSession) -> SparkSession:
    """Return a session that simulates large tables: no broadcast joins or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(GROUP_ROWS_SETTING, "12")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_shop(test_data: Path) -> str:
    return str(test_data / "sf0.001")


@pytest.fixture(scope="session")
def larger_shop(test_data: Path) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shops.write_tables(tmp_path_factory.mktemp("awkward"), shops.awkward())


@pytest.fixture(scope="session")
def refunding_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shops.write_tables(
        tmp_path_factory.mktemp("refunding"), shops.awkward(refunds=True)
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shops.write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(shops.awkward(), [])
    )


@pytest.fixture(scope="session")
def corner_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shops.write_tables(tmp_path_factory.mktemp("corner"), shops.SMALL_SHOP)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> FolderStore:
    return FolderStore(spark, str(tmp_path))
