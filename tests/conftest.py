import os
import sys
import tempfile
import time

import pyarrow.parquet as pq
import pytest

# Spark hands timestamps to Python as naive local times; pin local time to UTC.
os.environ["TZ"] = "UTC"
time.tzset()
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from metricguard.session import build_session

    checkpoints = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", shuffle_partitions=4, checkpoint_dir=checkpoints,
                            extra={"spark.ui.enabled": "false", "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(params=["odd", "sf0.001"], scope="session")
def tables_dir(request):
    return os.path.join(data_root(), request.param)


def arrow_rows(tables_dir: str, name: str):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
