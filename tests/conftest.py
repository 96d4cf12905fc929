import os

import pytest

from tests.landing import LandingBuilder, values
from tests.odd_fleet import write_edge_case_fleet
from voltyard.plans.catalog import QUERIES
from voltyard.session import build_session
from voltyard.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Reduce per-job overhead, since the tests run many small jobs.
        "spark.buffer.pageSize": "2m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.sql.ui.explainMode": "simple",
        # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_fleet():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_fleet():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_fleet():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_fleet(tmp_path_factory):
    landing = LandingBuilder(tmp_path_factory.mktemp("odd_fleet"))
    write_edge_case_fleet(landing)
    return landing.path


@pytest.fixture
def landing(tmp_path):
    return LandingBuilder(tmp_path / "landing")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def answer(spark, landing):
    """Return a function that runs a named query and collects its sorted rows, omitting ``site_id`` by default."""

    def run_query(query_name, *columns):
        result_df = QUERIES[query_name](spark, landing.path)
        return values(result_df, *(columns or result_df.drop("site_id").columns))

    return run_query
