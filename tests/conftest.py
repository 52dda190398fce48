import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import build_session
from tallyhouse.sources.scratch import release_scratch
from tallyhouse.sources.warehouse import Warehouse
from tests.awkward import EdgeCaseTables
from tests.support import write_sources


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tallyhouse tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    release_scratch(session)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseTables(seed=1).all()
    )


@pytest.fixture(scope="session")
def finished_cases() -> dict[str, Future]:
    return {}


@pytest.fixture
def side_by_side(
    request: pytest.FixtureRequest, finished_cases: dict[str, Future]
) -> Callable[[Callable], None]:
    """Return a runner that calls a check function with the parameters of each parametrised test case.

    Small Spark jobs spend most of their time waiting, so the first case runs all selected cases concurrently.
    Each case still reports its own result.
    """

    def run(check: Callable) -> None:
        if request.node.nodeid not in finished_cases:
            with ThreadPoolExecutor(os.cpu_count()) as pool:
                for case in request.session.items:
                    if case.function is request.function:
                        finished_cases[case.nodeid] = pool.submit(
                            check, **case.callspec.params
                        )
        finished_cases[request.node.nodeid].result()

    return run


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
