import os
import tempfile

import duckdb
import pytest

from aislekit.session import build_session

RAW_TABLES = ["departments", "aisles", "products", "grocery_orders", "order_products_prior",
              "order_products_train"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    extra = {"spark.ui.showConsoleProgress": "false"}
    session = build_session("local[4]", app_name="aislekit-tests", shuffle_partitions=8, extra=extra)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="aislekit-ckpt-"))
        session.conf.set("spark.checkpoint.dir", session.sparkContext.getCheckpointDir())
    session.conf.set("spark.aislekit.workspace", tempfile.mkdtemp(prefix="aislekit-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return scale_dir("sf0.01")


def duck_for(folder: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck_for(sf001)


@pytest.fixture(scope="session")
def duck01(sf01):
    return duck_for(sf01)
