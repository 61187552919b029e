"""The source extracts combined with the changes that jobs have committed on top of them."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelbook.operators.joins import flag_matches, matching, union_all
from keelbook.operators.ordering import deduplicate_by_range, has_large_group
from keelbook.operators.sieve import bloom_prefilter, split
from keelbook.session import Result, run_concurrently
from keelbook.sources.files import FileSystemClient
from keelbook.sources.pruning import build_pushdown_filter
from keelbook.sources.registry import Registry, to_storage_names, from_storage_names
from keelbook.sources.schema import DATE_INTERVALS, TABLES, Table
from keelbook.sources.store import PART_COLUMN, VersionedStore
from keelbook.sources.workspace import stage

EXTRACTS_DIR = "extracts_dir"


@dataclass(frozen=True)
class Delta:
    """A change to one table: delete rows matching any `removed` DataFrame, then insert `added`."""

    added: DataFrame | None = None
    removed: Sequence[DataFrame] = ()


class Ledger:
    """The current state of the registry.

    The extracts are read-only. A modified table is written to the store with the same columns and
    supersedes its extract from then on. Each commit also logs the requests it processed, so that
    a rerun can skip them.
    """

    def __init__(self, extracts: Registry, store: VersionedStore):
        self.extracts = extracts
        self.store = store

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, store_dir: str | None = None
    ) -> Ledger:
        """Open a ledger, recording the extracts' path so the store can later be read standalone."""
        store = VersionedStore(spark, store_dir)
        store.notes[EXTRACTS_DIR] = FileSystemClient(spark, str(data_dir)).qualified(
            str(data_dir)
        )
        return cls(Registry.read(spark, data_dir), store)

    def current(self) -> Registry:
        """Return a snapshot of the tables with all committed changes applied."""
        return Registry(
            self.extracts.spark, self._open_table, self.store.progress, set(self.store)
        )

    def unlogged(self, df: DataFrame, log_table: str, key: str) -> DataFrame:
        """Return the rows whose key is not yet in `log_table`."""
        return (
            df.join(self.store.read(log_table), key, "left_anti")
            if log_table in self.store
            else df
        )

    def while_copying(
        self, append_only_tables: Iterable[str], task: Callable[[], Result]
    ) -> Result:
        """Run `task` while concurrently copying the extracts that the next commit only appends to.

        A table's initial write is the expensive one, and it does not depend on the task's result.
        The copies are invisible until the commit. Tables already in the store are skipped.
        """

        def copy_extract(name: str) -> None:
            self.store.prepare(
                name, to_storage_names(name, self._rows_to_write(name, Delta(), None))
            )

        copy_tasks = [
            partial(copy_extract, name)
            for name in append_only_tables
            if name not in self.store
        ]
        return run_concurrently(self.store.spark, operator.call, [task, *copy_tasks])[0]

    def commit(
        self,
        deltas: Mapping[str, Delta],
        logs: Mapping[str, DataFrame],
        progress: Mapping[str, int] | None = None,
    ) -> None:
        """Atomically apply deltas, append to logs and record progress.

        A table is written in full only once, as part files range-partitioned by its sort key.
        After that, only part files containing deleted rows are rewritten. Raises `ValueError` for
        a delete from a table that was passed to `while_copying` as append-only.
        """
        precopied = {name: [] for name in deltas if name in self.store.prepared}
        if any(deltas[name].removed for name in precopied):
            raise ValueError(
                "a table that was copied ahead of its commit can only gain rows"
            )
        spark = self.store.spark
        stored_tables = [name for name in deltas if name in self.store]
        affected_parts = run_concurrently(
            spark, lambda name: self._parts_losing(name, deltas[name]), stored_tables
        )
        retired_parts = dict(zip(stored_tables, affected_parts)) | precopied
        append = dict(logs)
        for name, delta in deltas.items():
            if (
                df := self._rows_to_write(name, delta, retired_parts.get(name))
            ) is not None:
                append[name] = to_storage_names(name, df)
        self.store.commit(append=append, retire=retired_parts, progress=progress)

    def _parts_losing(self, name: str, delta: Delta) -> list[str]:
        """Return the part files containing a deleted key. Scans only key columns within range."""
        if not delta.removed:
            return []
        df = from_storage_names(
            name, self.store.read(name, with_part=True), PART_COLUMN
        )
        leading_column = TABLES[name].sort_key[0]

        def find_parts(keys_df: DataFrame) -> DataFrame:
            candidates_df = bloom_prefilter(
                df.filter(build_pushdown_filter(keys_df, leading_column)),
                keys_df,
                keys_df.columns,
            )
            return matching(candidates_df, keys_df, keys_df.columns).select(PART_COLUMN)

        return [
            row[PART_COLUMN]
            for row in union_all(map(find_parts, delta.removed)).distinct().collect()
        ]

    def _rows_to_write(
        self, name: str, delta: Delta, parts: list[str] | None
    ) -> DataFrame | None:
        """Return the inserts plus the rows retained from `parts`, or from the extract if None."""
        table = TABLES[name]
        dfs = [] if delta.added is None else [delta.added]
        if parts is None:
            registry = self.current()
            extract_df = (
                registry.rows(name) if table.sort_key else registry.records(name, "*")
            )
            if (
                merged_df := _merge_delta_by_range(table, extract_df, delta)
            ) is not None:
                return merged_df
            dfs.append(_without(extract_df, delta.removed))
        elif parts:
            dfs.append(
                _without(
                    from_storage_names(name, self.store.read(name, parts)),
                    delta.removed,
                )
            )
        if not dfs:
            return None
        combined_df = union_all(df.select(*table.columns) for df in dfs)
        if not table.sort_key:
            return combined_df
        if parts is None:
            return deduplicate_by_range(
                combined_df, table.sort_key, sized_by=extract_df
            )
        return combined_df.repartitionByRange(*table.sort_key).sortWithinPartitions(
            *table.sort_key
        )

    def _open_table(self, name: str) -> DataFrame:
        if name in self.store:
            return self.store.read(name)
        if name == DATE_INTERVALS.name:
            periods_df = (
                self.extracts.rows("reservations")
                .select(*DATE_INTERVALS.key)
                .distinct()
            )
            return periods_df.selectExpr("*", "bigint(NULL) AS inserted_by")
        return to_storage_names(name, self.extracts.rows(name))


def _merge_delta_by_range(
    table: Table, extract_df: DataFrame, delta: Delta
) -> DataFrame | None:
    """Merge `delta` into the extract, applying deletes within the shuffle that sorts it.

    Each deleted key becomes a tombstone row that is co-located with the rows it deletes. This
    avoids a join and the extra scan of the extract it would need. Returns None unless every
    delete key is a prefix of the sort key and the rows of any such key fit in one task.
    """
    delete_keys = [
        list(table.sort_key[: len(keys_df.columns)]) for keys_df in delta.removed
    ]
    if not delete_keys or any(
        dict(keys_df.dtypes) != dict(extract_df.select(*prefix).dtypes)
        for keys_df, prefix in zip(delta.removed, delete_keys)
    ):
        return None
    columns = list(dict.fromkeys((*table.sort_key, *table.columns)))
    existing_df = extract_df.select(*columns)
    shortest_key = min(delete_keys, key=len)
    # `_removal` is a tombstone's index in `removed`, -1 for inserts, and null for existing rows.
    tagged_dfs = [
        keys_df.dropna().withColumn("_removal", F.lit(i))
        for i, keys_df in enumerate(delta.removed)
    ]
    if delta.added is not None:
        tagged_dfs.append(delta.added.select(*columns, F.lit(-1).alias("_removal")))
    # Rebalance: with many small partitions in the union, Spark would sample the extract's
    # partitions twice to compute range bounds.
    changes_df = stage(union_all([existing_df.limit(0), *tagged_dfs]).hint("rebalance"))
    combined_df = union_all([existing_df, changes_df])
    if has_large_group(combined_df, shortest_key):
        return None

    def apply_tombstones(partitioned_df: DataFrame) -> DataFrame:
        is_deleted = F.lit(False)
        for i, key in enumerate(delete_keys):
            is_deleted |= F.expr(f"bool_or(_removal <=> {i})").over(
                Window.partitionBy(*key)
            )
        retained_df = partitioned_df.withColumn("_goes", is_deleted).filter(
            "_removal <=> -1 OR NOT _goes"
        )
        return retained_df.select(*columns)

    merged_df = deduplicate_by_range(
        combined_df, shortest_key, sized_by=combined_df.limit(0), thin=apply_tombstones
    )
    return merged_df.select(*table.columns)


def _without(df: DataFrame, removed: Sequence[DataFrame]) -> DataFrame:
    """Drop the rows matching any `removed` DataFrame, shuffling only the candidate matches."""
    if not removed:
        return df
    candidates_df, unaffected_df = split(df, removed)
    for keys_df in removed:
        # Spark would push an anti join below the Bloom filter and end up shuffling every row.
        candidates_df = (
            flag_matches(candidates_df, keys_df, keys_df.columns, "_goes")
            .filter("NOT _goes")
            .drop("_goes")
        )
    return unaffected_df.unionByName(candidates_df)
