import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from studyloom.session import build_session
from studyloom.sources.folders import Folder
from tests.awkward_study import generate_edge_case_study
from tests.support import LARGE_DATA_CONF, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Let sessions created by streaming queries share generated code to speed up the tests.
        "spark.sql.artifact.isolation.enabled": "false",
        # A half-hour UTC offset with daylight saving time exposes time-zone-dependent results.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("studyloom-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a Spark config setter and restore the original config after the test."""
    original_conf = spark.conf.getAll
    yield spark.conf.set
    for key, _ in spark.conf.getAll.items() - original_conf.items():
        if key in original_conf:
            spark.conf.set(key, original_conf[key])
        else:
            spark.conf.unset(key)


@pytest.fixture
def as_if_large(configure: Callable[[str, str], None]) -> None:
    for key, value in LARGE_DATA_CONF.items():
        configure(key, value)


@pytest.fixture
def output(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds sf0.01")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def programme_dir(data_root: str) -> str:
    """Return the data directory for a pooled study programme of 1,500 subjects."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_study()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["programme_dir", "awkward_dir", "empty_dir"])
def any_data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
