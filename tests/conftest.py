"""Shared fixtures: one Spark session, plus a fresh warehouse and landing zone for each test."""

import pytest

from quayside import Warehouse, session_builder, storage
from quayside.operators.skew import HOT_KEY_SETTING
from tests.support import LandingZone, settings

TEST_SPARK_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
    "spark.sql.codegen.cache.maxEntries": "5000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start a session in a non-UTC time zone, chosen for its DST gap during the help desk runs."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        session_builder("quayside-tests")
        .master("local[*]")
        .config(map=TEST_SPARK_CONF)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(temp_dir / "catalog"))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(temp_dir / "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark, str(tmp_path / "warehouse"), f"test_{storage.generate_unique_name()}_"
    )


@pytest.fixture
def landing(tmp_path):
    return LandingZone(tmp_path / "landing")


@pytest.fixture
def as_if_large(spark):
    """Simulate large data by disabling auto-broadcast and setting the hot key threshold to 20 rows."""
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_SETTING: "20"}
    ):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_size(request):
    """Run a test with both the small-data and large-data query plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
