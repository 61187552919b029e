"""Shared fixtures: the Spark session and the datasets used by most tests."""

import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import PurePosixPath

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from keelbook.session import build_session
from tests.messy_tables import generate_messy_tables
from tests.small_club import make_small_club
from tests.support import write_tables

# These settings only reduce the startup overhead of the suite's thousands of small jobs.
FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            **FAST_STARTUP_CONF,
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with DST to expose timestamps wrongly treated as time zone aware.
            "spark.sql.session.timeZone": "Europe/Lisbon",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables, large enough to train models on."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables that violate every validation rule and have frequent key collisions."""
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1))


@pytest.fixture(scope="session")
def club_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset of six sailors and six boats, small enough to verify results by hand."""
    return write_tables(tmp_path_factory.mktemp("club"), make_small_club())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def scanned(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Record the file stem, such as `crew`, for each file scan in the plan of a Parquet write."""
    file_stems = []
    original_write = DataFrameWriter.parquet

    def record_scans_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        leaves = writer._df._jdf.queryExecution().optimizedPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName() == "LogicalRelation":
                file_stems.extend(
                    [PurePosixPath(file).stem for file in leaf.relation().inputFiles()]
                )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_scans_and_write)
    return file_stems


@pytest.fixture
def for_each(subtests: pytest.Subtests) -> Callable[[Iterable, Callable], None]:
    """Run cases concurrently, one subtest each, since a single small job leaves most cores idle."""

    def run_cases(cases: Iterable, check: Callable) -> None:
        with ThreadPoolExecutor(6) as pool:
            for case, future in [(case, pool.submit(check, case)) for case in cases]:
                with subtests.test(str(case)):
                    future.result()

    return run_cases
