"""Key lookups that tolerate skew on either side of the join.

The lookup side is first reduced to one row per key, mostly before its shuffle. Adaptive query
execution then splits any skewed key on the other side. Apart from a Bloom filter of bounded size,
nothing here forces a broadcast: Spark chooses one only for a side that it finds small enough.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelbook.operators.sieve import bloom_prefilter


def skew_join_grouping_column(keys: Sequence[str]) -> Column:
    """Return an extra grouping column for a table that is about to be joined on `keys`.

    Spark splits a skewed join key only if both sides come directly from a shuffle. An aggregation
    or window on just the join key would pass its partitioning on to the join and prevent that.
    Adding a hash of the key leaves the groups unchanged and gives the join its own shuffle.
    """
    return F.expr(f"xxhash64({', '.join(keys)}) AS _spread")


def per_key(
    rows: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    only: DataFrame | None = None,
) -> DataFrame:
    """Aggregate to one row per key, in a form suitable for joining to a skewed table.

    If `only` is given, keep just the keys that occur in it. When Spark knows that table is small,
    it filters out the other keys' rows as it reads them, so they are never shuffled.
    """

    def distinct_keys(table: DataFrame) -> DataFrame:
        return table.select(skew_join_grouping_column(keys), *keys).distinct()

    if aggregates:
        grouped_df = rows.groupBy(skew_join_grouping_column(keys), *keys).agg(
            *aggregates
        )
    else:
        grouped_df = distinct_keys(rows)
    if only is not None:
        grouped_df = grouped_df.join(
            distinct_keys(only), ["_spread", *keys], "left_semi"
        )
    return grouped_df.drop("_spread")


def matching(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in `other` (a left semi join)."""
    return rows.join(per_key(other, keys), list(keys), "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in `other`, including those with a null key part."""
    return rows.join(per_key(other, keys), list(keys), "left_anti")


def flag_matches(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], flag: str
) -> DataFrame:
    """Add a non-null boolean column `flag` indicating whether each row's key occurs in `other`."""
    return _flag_matches(rows, per_key(other, keys), flag)


def flag_stored(
    batch: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    flag: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Like `flag_matches`, for a small batch and a large table, which is Bloom-filtered first.

    This scans the batch three times, unless `keys_from` gives a cheaper source of the same keys.
    """
    prefiltered_df = bloom_prefilter(
        table, batch if keys_from is None else keys_from, keys
    )
    return flag_matches(batch, prefiltered_df, keys, flag)


def find_duplicate_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the duplicated non-null values of `columns`, with their row count as `n_sharing`."""
    counts_df = per_key(
        rows.dropna(subset=list(columns)), columns, F.count("*").alias("n_sharing")
    )
    return counts_df.filter("n_sharing > 1")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _flag_matches(rows: DataFrame, keys_df: DataFrame, flag: str) -> DataFrame:
    flagged_keys_df = keys_df.withColumn(flag, F.lit(True))
    return rows.join(flagged_keys_df, keys_df.columns, "left").withColumn(
        flag, F.isnotnull(flag)
    )
