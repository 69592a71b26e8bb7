import os
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables, write_tables
from tests.rows import values
from tillbook.catalog import discover_queries
from tillbook.session import session_builder
from tillbook.workspace import SHARED_FOLDER_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
        # On small test data, parallel partition discovery and full JIT optimisation cost more than they save.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
        # Limit Spark UI history: the session runs tens of thousands of jobs, and the history is never used.
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.retainedJobs": "50",
        "spark.ui.retainedStages": "50",
    }
    session = (
        session_builder("tillbook-tests")
        .master("local[*]")
        .config(map=spark_conf)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def answer(spark, tmp_path) -> Callable[..., list[tuple]]:
    """Run a catalog query on the given tables and return sorted rows of the selected columns, with dates as strings."""

    def run_query(
        name: str,
        columns: str,
        article_sales: Sequence[dict] = (),
        **tables: list[dict]
    ) -> list[tuple]:
        data_dir = write_tables(tmp_path, article_sales=list(article_sales), **tables)
        rows = values(discover_queries()[name](spark, data_dir), *columns.split())
        return [
            tuple(str(value) if isinstance(value, date) else value for value in row)
            for row in rows
        ]

    return run_query
