"""Shared fixtures for the Spark session and test datasets."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from refillbook.catalog import all_queries
from refillbook.operators.claims import CHUNK_SIZE_SETTING
from refillbook.session import build_session, session_options
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # The tests run thousands of tiny jobs; these settings reduce their startup overhead.
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 "
            "-XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(sample_tables):
    return str(sample_tables / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(sample_tables):
    return str(sample_tables / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write(dataset_dir, seed=1)
    return str(dataset_dir)


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir"])
def data_dir(request, spark):
    """Yield the sample or edge-case dataset, with a chunk size small enough to split its files."""
    chunk_size = {"medium_dir": "256", "odd_dir": "48"}[request.param]
    with session_options(spark, {CHUNK_SIZE_SETTING: chunk_size}):
        yield request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def run_queries(request, spark):
    """Return a function that concurrently runs the queries for the module's selected tests.

    The function returns one future per query, so a failure is reported by that query's own test.
    """
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    names = {item.callspec.params["name"] for item in selected_tests}
    queries = all_queries()

    def collect(name, path):
        return queries[name](spark, path).collect()

    def run(path):
        with ThreadPoolExecutor(6) as pool:
            return {
                name: pool.submit(collect, name, path)
                for name in sorted(names, reverse=True)
            }

    return run


@pytest.fixture(scope="module")
def results(run_queries, data_dir):
    return run_queries(data_dir)


@pytest.fixture
def rows(results, name):
    """Return the collected rows of the query ``name``."""
    return results[name].result()


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
