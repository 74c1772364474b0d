import os
from pathlib import Path

import pytest

from formtide.operators.skew import HOT_KEY_ROWS_SETTING
from formtide.session import local_session, temporary_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession with a large UTC offset to expose session time zone dependencies."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use only the C1 JIT compiler, which is fastest for the suite's thousands of tiny stages.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.shuffle.partitions": "4",
    }
    session = local_session(os.cpu_count(), settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tiny_hot_keys(spark):
    """Lower the hot key threshold to 24 rows so that small tables trigger slicing and salting."""
    with temporary_settings(spark, {HOT_KEY_ROWS_SETTING: "24"}):
        yield
