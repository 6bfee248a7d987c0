import os

import pytest

from tariffmill.operators.hot_keys import SAMPLE_FRACTION_CONF_KEY
from tariffmill.operators.lookups import BROADCAST_BYTES_CONF_KEY
from tariffmill.session import build_session
from tariffmill.storage.folder import Folder
from tariffmill.warehouse.store import Warehouse
from tests import awkward, examples
from tests.support import write_dataset

# Tests run thousands of tiny jobs, for which the JVM's optimising JIT compiler costs more than it saves.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
)

# Forces small inputs through the large-scale code paths: multiple partitions, hot key handling, no broadcast joins.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "32768",
    "spark.sql.files.openCostInBytes": "1024",
    BROADCAST_BYTES_CONF_KEY: "0",
    SAMPLE_FRACTION_CONF_KEY: "0.5",
}


@pytest.fixture(scope="session")
def shared_folder(tmp_path_factory):
    return tmp_path_factory.mktemp("shared")


@pytest.fixture(scope="session")
def spark(shared_folder):
    """A session with the project's default config. Each task gets two attempts, so tests can inject one failure."""
    session = build_session(
        "local[*,2]",
        {
            "spark.checkpoint.dir": str(shared_folder),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_scale(spark):
    """A second session that behaves as if its inputs were large."""
    session = spark.newSession()
    for name, value in LARGE_SCALE_CONF.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def sample_data():
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def rules(spark):
    return examples.rules(spark)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture
def warehouse(spark, tmp_path):
    new_warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    new_warehouse.create()
    return new_warehouse
