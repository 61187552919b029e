"""File stream sources for the input tables, and a backfill that replays an extract through one."""

import json
import math
import re
import uuid
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from keelbook.sources.files import FileSystemClient
from keelbook.sources.registry import from_storage_names
from keelbook.sources.schema import TABLES
from keelbook.sources.store import VersionedStore
from keelbook.streaming.flow import StreamingFlow

DEFAULT_BATCHES = 3
DEFAULT_BATCH_BYTES = 4 << 30

_MAX_FILE_ROWS = 1_000_000
_SOURCES_FILE = "_sources.json"


@dataclass(frozen=True)
class BatchLimits:
    """Limits that split pending rows into about `n_batches` batches, or more if they are too large.

    A batch holds at most `max_batch_bytes`, but always at least one file of up to a million rows.
    """

    n_batches: int = DEFAULT_BATCHES
    max_batch_bytes: int = DEFAULT_BATCH_BYTES


def read_file_stream(
    spark: SparkSession,
    table: str,
    path: str,
    max_batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files that arrive under `path`, using the table's declared schema.

    Files beyond `max_batch_bytes` are deferred to the next micro-batch.
    """
    reader = spark.readStream.schema(TABLES[table].stored_schema)
    reader = reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes
    )
    return from_storage_names(table, reader.parquet(path))


class Backfill:
    """Replays an extract through a file stream, one batch at a time.

    On each start, new or modified extract files are split into a new staging directory, with a
    manifest of their sources. Rows from a modified file are therefore redelivered, and the flows
    deduplicate them as usual. Staged files remain in the store until they are moved into the
    stream's input directory, so an interrupted run resumes with the remaining files.
    """

    def __init__(
        self,
        data_dir: str,
        table: str,
        columns: Sequence[str],
        store: VersionedStore,
        limits: BatchLimits,
        order_by: str | None = None,
    ):
        """Replay only `columns`, in extract order or, if given, in ascending `order_by` order."""
        self._spark = store.spark
        self._table = TABLES[table]
        self._source = f"{data_dir}/{table}.parquet"
        self._home = f"{store.root}/feeds/{table}"
        self._files = FileSystemClient(self._spark, self._home)
        self._take_in(columns, limits.n_batches, order_by)

        pending_files = self._files.data_files(f"{self._home}/waiting")
        self._waiting = deque(
            sorted(pending_files, key=lambda file: _file_sort_key(file.path))
        )
        avg_batch_bytes = sum(file.size for file in pending_files) / limits.n_batches
        self._batch_bytes = min(limits.max_batch_bytes, avg_batch_bytes)
        self._files.make_folder(f"{self._home}/arrived")
        self.stream = read_file_stream(
            self._spark, table, f"{self._home}/arrived", limits.max_batch_bytes
        )

    def deliver(self) -> bool:
        """Move the next batch of files into the input directory. Return False if none remain."""
        remaining_bytes = self._batch_bytes
        any_moved = False
        while self._waiting and (
            self._waiting[0].size <= remaining_bytes or not any_moved
        ):
            file = self._waiting.popleft()
            self._files.move(
                file.path, f"{self._home}/arrived/{file.path.rpartition('/')[2]}"
            )
            remaining_bytes = remaining_bytes - file.size
            any_moved = True
        return any_moved

    def _take_in(
        self, columns: Sequence[str], n_batches: int, order_by: str | None
    ) -> None:
        """Atomically stage the extract files that have not been ingested yet."""
        fs = self._files
        pending_dir = f"{self._home}/waiting"
        fs.make_folder(pending_dir)
        manifests = [
            fs.read_text(f"{pending_dir}/{name}/{_SOURCES_FILE}")
            for name in fs.names(pending_dir)
        ]
        ingested_files = {
            tuple(file) for manifest in manifests for file in json.loads(manifest)
        }
        source_fs = FileSystemClient(self._spark, self._source)
        new_files = [
            file
            for file in source_fs.data_files(self._source)
            if file not in ingested_files
        ]
        if manifests and not new_files:
            return

        reader = self._spark.read.schema(self._table.stored_schema)
        if source_fs.is_folder(self._source):
            reader = reader.option("basePath", self._source)
        df = reader.parquet(
            *([file.path for file in new_files] if manifests else [self._source])
        )
        rows_per_file = min(_MAX_FILE_ROWS, math.ceil(df.count() / n_batches))
        df = df.select(
            *(f.stored_name for f in self._table.fields if f.name in columns)
        )
        temp_dir = f"{self._home}/draft-{uuid.uuid4().hex}"
        writer = (df.orderBy(order_by) if order_by else df).write
        writer.option("maxRecordsPerFile", rows_per_file).parquet(temp_dir)
        fs.write_text(f"{temp_dir}/{_SOURCES_FILE}", json.dumps(new_files))
        fs.move(temp_dir, f"{pending_dir}/{len(manifests):09d}")


def run_to_completion(
    flow: StreamingFlow,
    backfills: Sequence[Backfill],
    state_partitions: int | None = None,
) -> None:
    """Run a flow until all backfills are drained, processing each batch before sending the next."""
    query = flow.start(state_partitions)
    try:
        query.processAllAvailable()
        while any([backfill.deliver() for backfill in backfills]):
            query.processAllAvailable()
    finally:
        query.stop()


def _file_sort_key(path: str) -> tuple[int, ...]:
    """Parse a path into its staging directory number, writer task number and per-task counter."""
    return tuple(
        map(int, re.search(r"/(\d+)/part-(\d+)-[^/]*c(\d+)\.[^/]*$", path).groups())
    )
