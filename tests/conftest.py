"""One Spark session and one small data set for all tests. Each job is run on that data set only once."""

import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from photolocus.catalog import JOBS, writes_outputs
from photolocus.operators.joins import BROADCAST_BYTES_CONF, SLICE_ROWS_CONF
from photolocus.session import build_session
from photolocus.sources.tables import SCHEMAS
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import read_table, run_concurrently


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.001",
        help="the folder in TEST_DATA_DIR to run the jobs on",
    )


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny stages, which never repay the JVM's optimising compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    # A task may fail once, as it does when its executor is lost.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory) -> str:
    """The given tables with the odd rows added."""
    source = Path(os.environ["TEST_DATA_DIR"], request.config.getoption("--scale"))
    folder = tmp_path_factory.mktemp("tables")
    for name in SCHEMAS:
        table = read_table(source, name)
        odd = pa.Table.from_pylist(EDGE_CASE_ROWS.get(name, []), table.schema)
        pq.write_table(pa.concat_tables([table, odd]), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def output_dir(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("outputs")


@pytest.fixture(scope="session")
def result_of(request, spark, data_dir, output_dir):
    """A job's result on the data set, as an Arrow table."""

    @cache
    def run(job) -> pa.Table:
        return (
            job(spark, data_dir, str(output_dir))
            if writes_outputs(job)
            else job(spark, data_dir)
        ).toArrow()

    # When most jobs will be needed, run them side by side. One that fails here fails again in its test.
    if (
        sum("result_of" in test.fixturenames for test in request.session.items)
        > len(JOBS) / 2
    ):
        run_concurrently(run, reversed(JOBS.values()))
    return run


@pytest.fixture(scope="session")
def outputs_of(result_of, output_dir):
    """The folder that a job wrote when it was run on the data set."""

    def folder(job) -> Path:
        result_of(job)
        return output_dir / job.__name__

    return folder


@pytest.fixture
def configure(spark):
    """Change session settings for the length of a test."""
    before = {}

    def change(name: str, value: str) -> None:
        before.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield change
    for name, value in before.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def nothing_fits(configure):
    """Make every table too large to broadcast and every sizeable key hot, as on a large cluster."""
    configure(BROADCAST_BYTES_CONF, "0")
    configure(SLICE_ROWS_CONF, "25")
