"""Shared fixtures: a local Spark session, a synthetic portfolio and its reference SQL results."""

import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from riskloom.runtime import cleanup_scratch
from riskloom.session import build_session
from tests.portfolio import write_portfolio
from tests.support import run_reference_sql


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "2g",
            # Test jobs are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    cleanup_scratch(session)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def portfolio(tmp_path_factory):
    return write_portfolio(tmp_path_factory.mktemp("portfolio"))


@pytest.fixture(scope="session")
def defined(portfolio):
    """Return a function that runs a named reference query on the portfolio and returns a pandas DataFrame."""
    run_cached = cache(lambda name: run_reference_sql(name, portfolio))
    return lambda name: run_cached(name).to_pandas()


@pytest.fixture(scope="module")
def started_jobs(request, spark, portfolio, tmp_path_factory):
    """Run the jobs for the module's selected tests concurrently, since a single job leaves most cores idle."""

    def run_job(job, options, output_dir):
        if "output_dir" in inspect.signature(job).parameters:
            options = {"output_dir": output_dir, **options}
        return job(spark, portfolio, **options).toArrow(), output_dir

    with ThreadPoolExecutor(5) as pool:
        yield {
            item: pool.submit(
                run_job, *mark.args, mark.kwargs, tmp_path_factory.mktemp("output")
            )
            for item in request.session.items
            if item.module is request.module
            and (mark := item.get_closest_marker("job"))
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def typed_result(request, started_jobs):
    """Return the Arrow table produced by the job in the test's ``@covers_jobs`` marker."""
    return started_jobs[request.node].result()[0]


@pytest.fixture
def result(typed_result):
    return typed_result.to_pandas()


@pytest.fixture
def output(request, started_jobs):
    """Return the directory where the test's job wrote its reports."""
    return started_jobs[request.node].result()[1]


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)
