import os
import uuid

import pytest
from pyspark.sql import SparkSession

from factorloom.cluster import tune_session
from tests.helpers import write_tables
from tests.synthetic import make_edge_case_tables, make_synthetic_panel


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    tune_session(session)
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that tests can observe how work is distributed across tasks."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture
def count_jobs(spark):
    """Provide a function that runs an action and returns its result and the number of Spark jobs it triggered."""

    def run(action):
        job_group = uuid.uuid4().hex
        spark.sparkContext.setJobGroup(job_group, "counted by a test")
        try:
            return action(), len(
                spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)
            )
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    return run


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("planted"), stock_panel=make_synthetic_panel()
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())
