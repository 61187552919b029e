"""Exactly-once writes from a stream to a store."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelbook.operators.joins import per_key
from keelbook.session import SHUFFLE_PARTITIONS
from keelbook.sources.pruning import build_pushdown_filter
from keelbook.sources.store import VersionedStore
from keelbook.sources.workspace import scratch_scope, stage

_LAST_BATCH_KEY = "last_batch"
_QUERY_START_LOCK = Lock()

# Rows may be months late, so no watermark evicts state. RocksDB keeps it on disk, off the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# An upsert table is compacted once it spans more directories than this.
MAX_REVISIONS = 50


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table whose rows are upserted by key.

    A batch appends only its changed rows and readers take the latest revision per key, so write
    cost scales with the batch size rather than the table size. Most of the table is sorted by
    key, so a lookup scans only the data near the requested keys.
    """

    name: str
    key: Sequence[str]

    def read(self, store: VersionedStore, only: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally restricted to the keys in `only`."""
        df = store.read(self.name)
        if only is not None:
            df = df.filter(build_pushdown_filter(only, self.key[0]))
        columns = [name for name in df.columns if name != "revision"]
        latest_row = F.max_by(F.struct(*columns), "revision").alias("newest")
        return per_key(df, self.key, latest_row, only=only).select("newest.*")

    def revise(self, store: VersionedStore, df: DataFrame) -> DataFrame:
        """Tag rows (one per key) with the next commit's revision so they supersede older ones."""
        return df.withColumn("revision", F.lit(store.version + 1))

    def replace(self, store: VersionedStore, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        store.commit(replace={self.name: self.revise(store, df.orderBy(*self.key))})


@dataclass(frozen=True)
class StreamingFlow:
    """A stream and the rows each micro-batch writes to a store, which no other flow may share.

    Attributes:
        stream: The streaming DataFrame.
        store: Holds the output tables and the stream's checkpoint.
        additions: Maps a micro-batch to the rows to append to each table. If omitted, the stream
            is an aggregation whose updated rows are written directly to its single upsert table.
        keyed: The tables whose new rows are upserted by key.
    """

    stream: DataFrame
    store: VersionedStore
    additions: Callable[[DataFrame], Mapping[str, DataFrame]] | None = None
    keyed: Sequence[UpsertTable] = ()

    def start(
        self, state_partitions: int | None = None, **trigger: str | bool
    ) -> StreamingQuery:
        """Start or resume the query, passing `trigger` to `DataStreamWriter.trigger`.

        `state_partitions` cannot change after the first start. It defaults to one per core, as
        each writes files in every batch; raise it if the state will outgrow the current cluster.
        """
        writer = (
            self.stream.writeStream.outputMode("append" if self.additions else "update")
            .option("checkpointLocation", f"{self.store.root}/checkpoint")
            .foreachBatch(self._commit_batch)
        )
        spark = self.store.spark
        with _state_store_conf(
            spark, state_partitions or spark.sparkContext.defaultParallelism
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def _commit_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch atomically with its ID, so that replays are idempotent."""
        store = self.store
        if batch_id <= store.progress.get(_LAST_BATCH_KEY, -1):
            # Spark only updates its state store if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark):
            store.commit(
                append=self._rows_to_add(batch_df), progress={_LAST_BATCH_KEY: batch_id}
            )
        for table in self.keyed:
            if len(store.folders(table.name)) > MAX_REVISIONS:
                table.replace(store, table.read(store))

    def _rows_to_add(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        if self.additions:
            # Stage the batch in the store's session so that joins get adaptive execution's skew
            # handling, which is disabled in a stateful stream's session.
            tables = dict(self.additions(stage(batch_df, self.store.spark)))
        else:
            tables = {self.keyed[0].name: batch_df}
        for table in self.keyed:
            tables[table.name] = table.revise(self.store, tables[table.name])
        return tables


@contextmanager
def _state_store_conf(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily apply state store settings while a query starts and clones the session config."""
    with _QUERY_START_LOCK:
        overrides = {
            k: v
            for k, v in _STATE_STORE_DEFAULTS.items()
            if spark.conf.get(k, None) is None
        }
        overrides[SHUFFLE_PARTITIONS] = str(partitions)
        original_conf = {name: spark.conf.get(name, None) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
