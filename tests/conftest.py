import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from morada.cli import discover_jobs
from morada.session import build_session


@pytest.fixture(scope="session")
def spark():
    """A local session in a time zone that is neither UTC nor Brazilian, to catch jobs that depend on the session time zone."""
    configs = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", configs)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Look up a job's result for a data folder. One small job leaves most cores idle, so the module's jobs run concurrently."""
    job_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(6)

    def run_job(name, folder):
        return discover_jobs()[name](spark, folder).toArrow()

    @cache
    def submit_jobs(folder):
        return {
            name: pool.submit(run_job, name, folder)
            for name in dict.fromkeys(job_names)
        }

    yield lambda name, folder: submit_jobs(folder)[name].result()
    pool.shutdown(cancel_futures=True)
