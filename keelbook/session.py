"""Spark session configuration and helpers for running Spark actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from contextvars import copy_context
from graphlib import TopologicalSorter
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_GROUP_ROWS = "spark.keelbook.maxGroupRows"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

DEFAULTS = {
    # Groups with more rows than this are split across multiple tasks.
    MAX_GROUP_ROWS: "100000",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, using the `spark-submit` master if `master` is not given."""
    builder = (
        SparkSession.builder.appName("keelbook")
        .config("spark.ui.enabled", "false")
        # The UI is disabled, so detailed plan descriptions are unnecessary. The jobs load no
        # custom classes, so sessions do not need artifact isolation.
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply each setting in `DEFAULTS` that is not already configured."""
    for key, value in DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group to sort in a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS, DEFAULTS[MAX_GROUP_ROWS]))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action for each item concurrently, so small jobs do not leave the cluster idle.

    The actions inherit the caller's job group, tags and scratch scope.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [_submit(pool, spark, action, item) for item in items]
        return [future.result() for future in futures]


def run_in_dependency_order(
    spark: SparkSession,
    action: Callable[[Item], None],
    dependencies: Mapping[Item, Iterable[Item]],
) -> None:
    """Run a Spark action for each item as soon as its dependencies have completed."""
    sorter = TopologicalSorter(dependencies)
    sorter.prepare()
    running: dict[Future, Item] = {}
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        while sorter.is_active():
            running |= {
                _submit(pool, spark, action, item): item for item in sorter.get_ready()
            }
            for future in wait(running, return_when=FIRST_COMPLETED).done:
                future.result()
                sorter.done(running.pop(future))


def _submit(
    pool: ThreadPoolExecutor,
    spark: SparkSession,
    action: Callable[[Item], Result],
    item: Item,
) -> Future[Result]:
    return pool.submit(
        copy_context().run, inheritable_thread_target(spark)(action), item
    )
