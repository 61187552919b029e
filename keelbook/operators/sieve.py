"""Map-side Bloom filtering by key, so that most rows are never shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BLOCKS = 1 << 20

_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 48
_BIT_MASK_EXPRS = [
    f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
    for n in range(_WORDS_PER_BLOCK)
]


class BloomFilter:
    """Blocked Bloom filter over the rows of `keys_df`, with a false positive rate of about 1%.

    `keys_df` needs one column of matching type per key, and is read twice. The filter is a table of
    at most `max_blocks` rows of 512 bits, which bounds the broadcast size. Above 48 keys per block
    the false positive rate rises, but there are never false negatives.
    """

    def __init__(self, keys_df: DataFrame, max_blocks: int = MAX_BLOCKS):
        hashes = keys_df.select(F.xxhash64(*keys_df.columns).alias("_hash"))
        num_keys = hashes.agg(F.approx_count_distinct("_hash", rsd=0.1)).first()[0]
        # Add headroom, since the estimate may be 20% too low.
        num_blocks = min(num_keys * 5 // 4 // _KEYS_PER_BLOCK + 1, max_blocks)
        block_sql = f"pmod(xxhash64(_hash), {num_blocks})"
        word_aggs = (
            F.expr(f"bit_or({mask}) AS _word_{i}")
            for i, mask in enumerate(_BIT_MASK_EXPRS)
        )
        self._blocks = F.broadcast(
            hashes.groupBy(F.expr(f"{block_sql} AS _block")).agg(*word_aggs)
        )
        bit_checks = (
            f"(_word_{i} & {mask}) != 0" for i, mask in enumerate(_BIT_MASK_EXPRS)
        )
        self._passes = " AND ".join([f"{block_sql} = _block", *bit_checks])

    def passing(self, df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._join(df, keys, "left_semi").drop("_hash")

    def flag(
        self, df: DataFrame, keys: Sequence[Column | str], flag_col: str
    ) -> DataFrame:
        """Add a non-null boolean `flag_col` indicating whether the row's key may be in the filter."""
        might_contain = F.isnotnull("_block").alias(flag_col)
        return self._join(df, keys, "left").select(*df.columns, might_contain)

    def _join(self, df: DataFrame, keys: Sequence[Column | str], how: str) -> DataFrame:
        hashed_df = df.withColumn("_hash", F.xxhash64(*keys))
        return hashed_df.join(self._blocks, F.expr(self._passes), how)


def bloom_prefilter(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key may occur in `other`. False positives remain, so still do the exact join."""
    keys_df = other.select(*keys)
    return (
        BloomFilter(keys_df).passing(df, keys) if _key_types_match(df, keys_df) else df
    )


def flag_bloom_matches(
    df: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` that is true for the rows `bloom_prefilter` would keep."""
    keys_df = other.select(*keys)
    if not _key_types_match(df, keys_df):
        return df.withColumn(flag_col, F.lit(True))
    return BloomFilter(keys_df).flag(df, keys, flag_col)


def split(
    df: DataFrame, key_tables: Sequence[DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match some key table on all its columns, and rows that cannot."""
    if not key_tables or not all(
        _key_types_match(df, keys_df) for keys_df in key_tables
    ):
        return df, df.limit(0)
    flag_cols = [f"_passes_{i}" for i in range(len(key_tables))]
    for flag_col, keys_df in zip(flag_cols, key_tables):
        df = BloomFilter(keys_df).flag(df, keys_df.columns, flag_col)
    may_match = F.expr(" OR ".join(flag_cols))
    return df.filter(may_match).drop(*flag_cols), df.filter(~may_match).drop(*flag_cols)


def _key_types_match(df: DataFrame, keys_df: DataFrame) -> bool:
    """Check that key types match, since equal values of different types join but hash differently."""
    return set(keys_df.dtypes) <= set(df.dtypes)
