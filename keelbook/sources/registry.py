"""A consistent snapshot of the registry's tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from keelbook.operators.sparse import deduplicate_sparse
from keelbook.session import apply_defaults
from keelbook.sources.schema import TABLES


class Registry:
    """The input tables by name, with canonical column names for the reservation key.

    Each table is opened lazily and its DataFrame reused, which pins its file listing: all queries
    against one `Registry` see the same snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        progress: Mapping[str, int] | None = None,
        free_of_copies: Collection[str] = (),
    ):
        """`open_table` returns a table in its storage schema, e.g. `spark.table` for a catalog.

        `progress` holds the progress markers recorded by earlier commits. `free_of_copies`
        lists the tables that are known to have no duplicates.
        """
        apply_defaults(spark)
        self.spark = spark
        self.progress = progress or {}
        self._open_table = open_table
        self._free_of_copies = free_of_copies
        self._opened: dict[str, DataFrame] = {}
        self._lock = Lock()

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Registry:
        """Read `<data_dir>/<table>.parquet`, a file or a directory, with the declared schemas."""

        def open_table(name: str) -> DataFrame:
            reader = spark.read.schema(TABLES[name].stored_schema)
            return reader.parquet(f"{data_dir}/{name}.parquet")

        return cls(spark, open_table)

    def rows(self, name: str) -> DataFrame:
        """Return all rows, including duplicates. Cheaper than `records` if those are harmless."""
        with self._lock:
            if name not in self._opened:
                self._opened[name] = from_storage_names(name, self._open_table(name))
            return self._opened[name]

    def records(self, name: str, *columns: str) -> DataFrame:
        """Return one row per key, with the key and `columns`. Pass only those needed, or `"*"`.

        Rows sharing a key are exact duplicates, so `distinct` is enough. It deduplicates map-side,
        before the shuffle, so a record sent millions of times cannot overload a single task.
        """
        df = self._with_key(name, columns)
        return df.distinct() if self._has_copies(name) else df

    def records_in_place(self, name: str, *columns: str) -> DataFrame:
        """Like `records`, for callers that need no other shuffle. Costs an extra key scan."""
        df = self._with_key(name, columns)
        return (
            deduplicate_sparse(df, TABLES[name].key) if self._has_copies(name) else df
        )

    def _with_key(self, name: str, columns: Collection[str]) -> DataFrame:
        projection = (
            columns if "*" in columns else dict.fromkeys((*TABLES[name].key, *columns))
        )
        return self.rows(name).select(*projection)

    def _has_copies(self, name: str) -> bool:
        return TABLES[name].has_copies and name not in self._free_of_copies


def from_storage_names(name: str, df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select a table's columns, renamed from storage to canonical names, plus `extra_columns`."""
    return df.selectExpr(
        *(f"{f.stored_name} AS {f.name}" for f in TABLES[name].fields), *extra_columns
    )


def to_storage_names(name: str, df: DataFrame) -> DataFrame:
    """Rename a table's columns from canonical names back to storage names."""
    return df.withColumnsRenamed({f.name: f.stored_name for f in TABLES[name].fields})
