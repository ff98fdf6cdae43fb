import pytest

from ratewake.session import build_session
from tests.awkward_market import tables
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "4g",
    }
    session = build_session("ratewake-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory):
    """A small data directory whose tables cover the edge cases."""
    return write_inputs(tmp_path_factory.mktemp("awkward"), **tables())


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    """A data directory whose tables have no rows."""
    return write_inputs(tmp_path_factory.mktemp("empty"))
