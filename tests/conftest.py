import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cotejo import settings
from cotejo.session import session_builder
from tests.awkward_tables import write_edge_case_tables
from tests.expected import ExpectedResults


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session that retries failed tasks once, to mimic a cluster."""
    session = (
        session_builder()
        .master("local[*, 2]")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session that simulates large inputs by disabling auto-broadcast and lowering the hot key threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 4)
    session.conf.set("spark.sql.files.openCostInBytes", 1024)
    session.conf.set(settings.HOT_KEY_ROWS, 10)
    session.conf.set(settings.TABLE_BUCKETS, 3)
    session.conf.set(settings.MAX_LISTED_LOADS, 1)
    return session


@pytest.fixture(scope="session", params=["spark", "strained"])
def either(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over the `spark` and `strained` sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(data_root: str) -> ExpectedResults:
    return ExpectedResults(f"{data_root}/sf0.01")


@pytest.fixture(scope="session")
def awkward(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> ExpectedResults:
    return ExpectedResults(write_edge_case_tables(tmp_path_factory.mktemp("awkward")))
