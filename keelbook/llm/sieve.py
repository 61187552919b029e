"""Bloom filter pruning that drops most non-matching rows at scan time, before any shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from keelbook.operators.sieve import MAX_BLOCKS, BloomFilter


def sieve(
    df: DataFrame,
    keys: Sequence[Column | str],
    lookup_df: DataFrame,
    *,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Keep all rows whose `keys` match a row of `lookup_df`, with about a 1% false positive rate."""
    return BloomFilter(lookup_df, max_blocks).passing(df, keys)
