import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _session() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="strata-test-", dir="/tmp")
    spark = (
        SparkSession.builder.master("local[*]")
        .appName("strata-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", scratch + "/checkpoints")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@pytest.fixture(scope="session")
def spark():
    s = _session()
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    # Root holding sf0.001, sf0.01, sf0.1 and odd; required, no default.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir):
    return os.path.join(data_dir, "odd")
