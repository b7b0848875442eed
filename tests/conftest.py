"""Shared fixtures for the Spark session and the landing table directories."""

from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from instep.session import build_session
from instep.sinks.warehouse import Warehouse
from tests.odd_tables import write_edge_case_tables
from tests.support import require_test_data_dir

DEFAULT_TABLES = "built,sf0.01"

# Every example triggers Spark jobs, so property tests use a few large examples, not many small ones.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


def pytest_addoption(parser: pytest.Parser) -> None:
    help_text = "comma-separated folders of TEST_DATA_DIR to try the jobs on; `built` is hand-written"
    parser.addoption("--tables", default=DEFAULT_TABLES, help=help_text)


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "data_dir" in metafunc.fixturenames:
        dir_names = metafunc.config.getoption("tables", DEFAULT_TABLES).split(",")
        metafunc.parametrize("data_dir", dir_names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def built_dir(tmp_path_factory: pytest.TempPathFactory, spark: SparkSession) -> str:
    """Return a directory with a few hand-written edge-case rows for each landing table."""
    output_dir = tmp_path_factory.mktemp("built")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def data_dir(request: pytest.FixtureRequest) -> str:
    """Return each directory of landing tables that the jobs are tested against."""
    if request.param == "built":
        return request.getfixturevalue("built_dir")
    return require_test_data_dir(request.param)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
