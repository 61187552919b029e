"""Helpers to materialize one step of a long job and free its scratch space before the next step."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession

from keelbook.session import SHUFFLE_PARTITIONS, apply_defaults
from keelbook.sources.workspace import scratch_scope, stage

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, have Spark delete each action's shuffle files as soon as it finishes."""
    apply_defaults(spark)
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def settle(rows: DataFrame, *, bucket_by: Sequence[str] = ()) -> DataFrame:
    """Materialize `rows` to shared storage and clean up the upstream shuffle files."""
    with releasing_shuffles(rows.sparkSession):
        return stage(rows, bucket_by=bucket_by)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df`, then drop the intermediate tables it created."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(settle, build_df())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))
