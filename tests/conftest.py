from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ["billing_usage", "workspaces", "export_files", "list_prices", "clusters", "warehouses",
          "jobs", "pipelines", "node_timeline", "warehouse_events", "job_run_timeline", "query_history"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="tallyport-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("tallyport-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", checkpoints)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return scale_dir("odd")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tallyport-run-")
