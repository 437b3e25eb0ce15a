from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests import brute_force
from tests.awkward import write_edge_case_tables
from tests.support import LazyTables, collect_rows
from trackweave.session import build_session, temporary_settings

# Make Spark plan small tables like large ones: many input splits, no broadcast joins, and
# splitting of skewed join partitions.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
    "spark.sql.files.maxPartitionBytes": "64k",
}


def pytest_addoption(parser):
    parser.addoption(
        "--as-if-large",
        action="store_true",
        help="check the queries with the plans of large data",
    )
    parser.addoption(
        "--tables",
        help="check the queries on this folder of TEST_DATA_DIR, not on sf0.01 plus awkward rows",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # A zone with a half-hour offset and daylight saving exposes any time zone dependence.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set(
            "spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, data_root, tmp_path_factory) -> str:
    if dataset_name := request.config.getoption("--tables"):
        return str(data_root / dataset_name)
    output_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(data_root / "sf0.01", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def tables(data_dir) -> LazyTables:
    return LazyTables(data_dir)


@pytest.fixture(scope="session")
def result_of(request, spark, data_dir):
    """Return a function that runs a predefined query and collects its rows."""
    settings = LARGE_DATA_CONF if request.config.getoption("--as-if-large") else {}

    def run_query(query) -> list[dict]:
        with temporary_settings(spark, settings):
            return collect_rows(query(spark, data_dir))

    return run_query


@pytest.fixture
def as_if_large(spark):
    with temporary_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def filtered(tables) -> dict[int, list[dict]]:
    """Return the brute-force reference estimates for each track."""
    return brute_force.run_all_tracks(tables["readings"])


@pytest.fixture(scope="session")
def station_of(tables):
    return {row["track_id"]: row["station_id"] for row in tables["tracks"]}.get
