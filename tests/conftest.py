import os
from pathlib import Path

import pytest

from riskloom.session import build_session
from riskloom.sources.store import Store
from tests.odd_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a small local SparkSession. Results must not depend on the time zone, so use one far from UTC."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the generated tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(spark, data_dir)
    return str(data_dir)


@pytest.fixture(params=["odd", "generated"])
def data_dir(request) -> str:
    """Parametrize a test over the edge-case and small generated data directories."""
    if request.param == "odd":
        return request.getfixturevalue("odd_dir")
    return str(request.getfixturevalue("data_root") / "sf0.001")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"), validate=True)


@pytest.fixture
def spark_settings(spark):
    """Override Spark settings for one test and restore them on teardown."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
