"""Exact join and deduplication operators for large tables in which few rows are affected.

The affected keys are found first, from hashes or distinct keys. A Bloom filter then selects their
rows map-side, so the rest of the table is never shuffled. If most rows turn out to be affected,
the results are still correct and only the performance benefit is lost.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelbook.functions.rules import any_null
from keelbook.operators.joins import flag_matches, matching, union_all, anti_join
from keelbook.operators.ordering import has_large_group, find_large_groups
from keelbook.operators.sieve import BloomFilter, bloom_prefilter, split
from keelbook.session import SHUFFLE_PARTITIONS, run_concurrently
from keelbook.sources.workspace import stage


class _DuplicateSearch(NamedTuple):
    """A table, the Bloom filter of its duplicate keys, and the distinct rows that pass the filter."""

    rows: DataFrame
    keys: Sequence[str]
    repeats: BloomFilter
    repeated: DataFrame


_duplicate_searches: ContextVar[Sequence[_DuplicateSearch]] = ContextVar(
    "searched", default=()
)


def repeated_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the duplicate values of `columns` with their count, `n_rows`. Nulls compare equal."""
    values, parts = rows.select(*columns), []
    if has_large_group(values, columns):
        hot_keys = stage(find_large_groups(values, columns))
        parts.append(matching(values, hot_keys, columns))
        values = anti_join(values, hot_keys, columns)
    # AQE coalesces partitions by compressed size, which puts millions of short keys into one
    # task's hash table. An explicit partition count prevents this.
    parts.append(
        values.repartition(
            int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS)), *columns
        )
    )
    counts = (
        part.groupBy(*columns).agg(F.expr("count(*) AS n_rows")) for part in parts
    )
    return union_all(counts).filter("n_rows > 1")


def may_repeat(
    rows: DataFrame, columns: Sequence[str], among: DataFrame | None = None
) -> DataFrame:
    """Return all rows duplicated on `columns`, plus a few false positives, shuffling only hashes.

    `among` may be a table that is cheaper to scan and contains all the rows, such as the input
    before deduplication. Rows that are duplicated only in `among` are also returned.
    """
    return _build_duplicate_filter(rows if among is None else among, columns).passing(
        rows, [F.xxhash64(*columns)]
    )


@contextmanager
def searched_once(
    spark: SparkSession, tables: Sequence[tuple[DataFrame, Sequence[str]]]
) -> Iterator[None]:
    """Eagerly find each table's duplicate keys and cache them for reuse within the context.

    The candidate rows are also staged, so that no step has to rescan the table for them.
    """

    def find_duplicates(table: tuple[DataFrame, Sequence[str]]) -> _DuplicateSearch:
        (rows, keys), duplicate_filter = table, _build_duplicate_filter(*table)
        candidates = stage(
            duplicate_filter.passing(rows, [F.xxhash64(*keys)]).distinct()
        )
        return _DuplicateSearch(rows, keys, duplicate_filter, candidates)

    token = _duplicate_searches.set(run_concurrently(spark, find_duplicates, tables))
    try:
        yield
    finally:
        _duplicate_searches.reset(token)


def deduplicate_sparse(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct rows, shuffling only those whose hash of `keys` may be duplicated."""
    flagged_df = _build_duplicate_filter(rows, keys).flag(
        rows, [F.xxhash64(*keys)], "_may_repeat"
    )
    unique_df, candidates = (
        flagged_df.filter(f"_may_repeat = {value}") for value in ("false", "true")
    )
    for search in _duplicate_searches.get():
        if tuple(search.keys) == tuple(keys) and _is_projection(rows, search.rows):
            candidates = search.repeated
    return unique_df.drop("_may_repeat").union(
        candidates.select(*rows.columns).distinct()
    )


def sparse_anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an `anti_join` optimized for mostly matching rows. Each task shuffles each key once."""
    left_keys = rows.selectExpr(*keys, "false AS _is_known")
    right_keys = other.dropna(subset=list(keys)).selectExpr(*keys, "true AS _is_known")
    all_keys = (
        left_keys.union(right_keys)
        .groupBy(*keys)
        .agg(F.expr("bool_or(_is_known) AS _is_known"))
    )
    unmatched_keys = stage(all_keys.filter("NOT _is_known").select(*keys))
    candidates = flag_matches(
        bloom_prefilter(rows, unmatched_keys, keys), unmatched_keys, keys, "_is_unknown"
    )
    return candidates.filter(f"_is_unknown OR {any_null(*keys)}").drop("_is_unknown")


def sparse_left_join(
    rows: DataFrame, lookups: Sequence[tuple[DataFrame, list[str]]]
) -> DataFrame:
    """Left-join `rows` to each lookup table on its keys. Stage the tables: each is read three times."""
    candidates, unmatched_df = split(
        rows, [table.select(*keys) for table, keys in lookups]
    )
    for table, keys in lookups:
        candidates = candidates.join(table, keys, "left")
    return union_all([unmatched_df, candidates])


def _build_duplicate_filter(rows: DataFrame, columns: Sequence[str]) -> BloomFilter:
    """Return a Bloom filter of the duplicate hashes of `columns`, reusing a cached one if possible."""
    hashes = _hash_columns(rows, columns)
    for search in _duplicate_searches.get():
        if _is_same_query(_hash_columns(search.rows, search.keys), hashes):
            return search.repeats
    return BloomFilter(stage(repeated_values(hashes, ["digest"]).select("digest")))


def _hash_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.select(F.xxhash64(*columns).alias("digest"))


def _is_projection(rows: DataFrame, table: DataFrame) -> bool:
    """Return whether `rows` is a plain column projection of `table`."""
    has_all_columns = set(rows.columns) <= set(table.columns)
    return has_all_columns and _is_same_query(table.select(*rows.columns), rows)


def _is_same_query(left: DataFrame, right: DataFrame) -> bool:
    """Compare optimized plans. Unlike `sameSemantics`, this ignores unused intermediate columns."""
    left_plan, right_plan = (
        df._jdf.queryExecution().optimizedPlan() for df in (left, right)
    )
    return left_plan.sameResult(right_plan)
