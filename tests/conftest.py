from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from farehouse.operators.ordered import MIN_GROUP_ROWS_SETTING
from farehouse.session import get_session
from farehouse.settings import SECRET_ENV_VAR
from tests.support.dataset import Dataset
from tests.support.odd_network import EdgeCaseNetwork
from tests.support.tables import SECRET, write_input_tables


@pytest.fixture(scope="session", autouse=True)
def secret():
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(SECRET_ENV_VAR, SECRET)
        yield


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        # On tables this small, full JIT optimization takes longer than running the code.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks once to mimic a cluster.
    session = get_session("local[*,2]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample(spark) -> Dataset:
    """A realistic sample dataset."""
    return Dataset(spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"))


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> Dataset:
    """An edge-case dataset, in a session that uses a DST time zone and splits even small groups."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set(MIN_GROUP_ROWS_SETTING, "20")
    return Dataset(
        session,
        write_input_tables(tmp_path_factory.mktemp("odd"), EdgeCaseNetwork(7).tables()),
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> Dataset:
    """A dataset of empty tables."""
    return Dataset(spark, write_input_tables(tmp_path_factory.mktemp("empty"), {}))


@pytest.fixture(scope="module", params=["sample", "odd"])
def data(request) -> Dataset:
    """The sample or edge-case dataset, with the test module's ``QUERIES`` already started."""
    dataset = request.getfixturevalue(request.param)
    dataset.start(getattr(request.module, "QUERIES", []))
    return dataset
