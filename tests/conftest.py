from __future__ import annotations

import os

import pytest

from feedloom.session import build_session
from tests.awkward_data import write_edge_case_tables


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        action="append",
        help="what to compare the jobs on: a folder in TEST_DATA_DIR, 'awkward', 'awkward:SEED' or 'empty'",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("--data") or ["sf0.001", "awkward"]
        metafunc.parametrize("data_dir", datasets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # The tests run thousands of tiny jobs, too short to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with daylight saving time to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def data_dir(request, data_root, small_dir, tmp_path_factory):
    dataset, _, seed = request.param.partition(":")
    if dataset not in ("awkward", "empty"):
        return f"{data_root}/{dataset}"
    output_dir = tmp_path_factory.mktemp(dataset)
    write_edge_case_tables(
        output_dir, small_dir, int(seed or 0), empty=dataset == "empty"
    )
    return str(output_dir)
