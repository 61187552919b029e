"""Intermediate results in the cluster's shared scratch directory, which survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from keelbook.session import SHUFFLE_PARTITIONS
from keelbook.sources.files import FileSystemClient

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_MAX_BUCKETS_KEY = "spark.sql.sources.bucketing.maxBuckets"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder, which is
    removed when the application ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or _get_temp_dir(spark))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and truncate their lineage, preserving partitioning and ordering."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(
    rows: DataFrame,
    spark: SparkSession | None = None,
    *,
    bucket_by: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write `rows` to a scratch table and read it back, optionally in another `spark` session.

    Unlike a checkpoint, the table supports column pruning and gives Spark accurate size statistics
    for join planning. It is deleted when the enclosing `scratch_scope` exits, or otherwise when
    the application exits.

    With `bucket_by`, later aggregations and joins on those columns need no shuffle. The write
    needs none either, but each task creates one file for every bucket it has rows for.
    Alternatively, `partition_by` takes low-cardinality columns, so that filters on them benefit
    from partition pruning. Partition columns come last in the schema.
    """
    spark = spark or rows.sparkSession
    return _stage_in_dir(
        new_scratch_path(spark, "scratch"), rows, spark, bucket_by, partition_by
    )


class IterationCheckpointer:
    """Manages scratch tables for a loop in which each iteration reads only the previous result."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def stage(self, rows: DataFrame, *, bucket_by: Sequence[str] = ()) -> DataFrame:
        """Stage `rows`, then delete the table staged by the previous call."""
        spark = rows.sparkSession
        previous_path, self._folder = self._folder, new_scratch_path(spark, "scratch")
        staged_df = _stage_in_dir(self._folder, rows, spark, bucket_by)
        if previous_path:
            FileSystemClient(spark, previous_path).remove(previous_path)
        return staged_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables staged inside the block when it exits."""
    staged_paths: list[str] = []
    token = _scoped_folders.set(staged_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in staged_paths:
            FileSystemClient(spark, path).remove(path)


def get_bucket_count(spark: SparkSession) -> int:
    """Return a scratch table's bucket count: one per shuffle partition, up to Spark's limit."""
    return min(
        int(spark.conf.get(name)) for name in (SHUFFLE_PARTITIONS, _MAX_BUCKETS_KEY)
    )


def _stage_in_dir(
    path: str,
    rows: DataFrame,
    spark: SparkSession,
    bucket_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    if bucket_by:
        staged_df = _write_bucketed_table(path, rows, spark, bucket_by)
    else:
        rows.write.parquet(path, partitionBy=list(partition_by) or None)
        staged_df = spark.read.schema(rows.schema).parquet(path)
    if (scoped_paths := _scoped_folders.get()) is None:
        FileSystemClient(spark, path).remove_at_exit(path)
    else:
        scoped_paths.append(path)
    return staged_df


def _write_bucketed_table(
    path: str, rows: DataFrame, spark: SparkSession, bucket_by: Sequence[str]
) -> DataFrame:
    """Write and open a bucketed table. Bucketing needs a catalog entry, dropped once resolved."""
    name = f"scratch_{uuid.uuid4().hex}"
    rows.write.bucketBy(get_bucket_count(spark), *bucket_by).saveAsTable(
        name, "parquet", path=path
    )
    try:
        return spark.table(name).alias("scratch")
    finally:
        spark.sql(f"DROP TABLE {name}")


def _get_temp_dir(spark: SparkSession) -> str:
    path = tempfile.mkdtemp(prefix="keelbook-")
    FileSystemClient(spark, path).remove_at_exit(path)
    return path
