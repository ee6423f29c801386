import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from winnowry.session import get_session
from winnowry.sources.tables import SCHEMAS
from winnowry.workspace import scratch_scope

pytest.register_assert_rewrite("tests.comparison")

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Hadoop dominates runtime on tiny inputs because it spawns a process per local file it creates.
_SMALL_JOB_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.stateStore.providerClass": (
        f"{_STREAMING_PACKAGE}.state.HDFSBackedStateStoreProvider"
    ),
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def session(tmp_path_factory) -> SparkSession:
    conf = {
        **_SMALL_JOB_SPARK_CONF,
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a non-UTC zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    spark = get_session("local[*]", conf)
    spark.sparkContext.setLogLevel("OFF")
    return spark


@pytest.fixture
def spark(session) -> Iterator[SparkSession]:
    with scratch_scope():
        yield session


@pytest.fixture
def set_conf(spark):
    """Override Spark configuration for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(set_conf) -> None:
    """Disable automatic broadcast joins so that joins use the same strategy as on large data."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def state_on_disk(set_conf) -> None:
    """Use the RocksDB state store for streaming, as non-test sessions do."""
    provider = f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
    set_conf("spark.sql.streaming.stateStore.providerClass", provider)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(session, tmp_path_factory) -> str:
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("odd"), odd_tables.build_table_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(session, tmp_path_factory) -> str:
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, [])
    )


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request) -> str:
    """Provide the standard tables, then the edge-case tables with broadcast joins disabled."""
    if request.param == "odd_dir":
        request.getfixturevalue("no_broadcasts")
    return request.getfixturevalue(request.param)
