"""Shared test fixtures."""

import pytest
from pyspark.sql import DataFrameWriter

from strayfinder.session import get_local_session
from strayfinder.sources.scratch import SHARED_DIR_CONF_KEY, create_literal_df
from tests.tables import build_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a shared SparkSession in a non-UTC time zone to verify that results do not depend on the time zone."""
    session = get_local_session()
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    if not session.conf.get(SHARED_DIR_CONF_KEY, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_literal_df(spark, rows, schema)


@pytest.fixture
def data_dir(tmp_path):
    """Return a factory that builds a data directory from rows keyed by table name. Omitted tables are empty."""
    return lambda **rows_by_table: write_tables(tmp_path / "data", rows_by_table)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a data directory containing the smallest sample tables, shuffled and with edge-case rows added."""
    return write_tables(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins to simulate cluster-scale tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame written during the test so that its query plan can be inspected."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def capturing_init(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capturing_init)
    return written_dfs
