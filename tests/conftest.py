import os
import tempfile

import duckdb
import pytest

from gridlens import schemas
from gridlens.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="gridlens-test-")
    session = build_session(
        "gridlens-tests",
        master="local[8]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": checkpoints,
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def duck():
    def connect(directory: str):
        con = duckdb.connect()
        for table in schemas.TABLES:
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{directory}/{table}.parquet'")
        return con

    return connect


@pytest.fixture()
def scratch(spark):
    return tempfile.mkdtemp(prefix="gridlens-scratch-")
