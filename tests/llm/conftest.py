import pytest
from pyspark.sql import SparkSession

from cotejo import settings
from cotejo.llm.tasks import CHUNK_BYTES


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """Return a session without auto-broadcast where small inputs produce many blocks, oversized shards and hot keys."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 23)
    session.conf.set(settings.HOT_KEY_ROWS, 10)
    session.conf.set(CHUNK_BYTES, 1500)
    return session


@pytest.fixture(scope="session", params=["spark", "cramped"])
def any_size(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over the `spark` and `cramped` sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def corpus_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"
