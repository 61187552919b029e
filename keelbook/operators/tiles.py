"""Salted join for many-to-many hot keys, whose output is far larger than their input.

AQE detects skew by size in bytes, so it leaves a few thousand rows that produce millions of pairs
in one task. This join salts both sides of such a key, splitting its pairs into tiles (one per
combination of salts) that are distributed across all tasks.
"""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelbook.operators.joins import union_all
from keelbook.session import SHUFFLE_PARTITIONS, max_group_rows
from keelbook.sources.workspace import stage

# Maximum number of pairs per tile, as a multiple of `spark.keelbook.maxGroupRows`.
_PAIRS_PER_ROW = 10
# Expected number of rows sampled from one side of a full tile.
_SAMPLE_ROWS_PER_TILE = 50
_MAX_COLLECTED_HASHES = 10_000


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    bounded_by: DataFrame | None = None,
) -> DataFrame:
    """Inner-join on `keys`, salting hot keys. Size estimates affect partitioning, never the result.

    `bounded_by` is a cheaper table with a subset of the key columns, whose groups are at least as
    large as those of either side. If given, the sides are sampled only when it has a hot key.
    """
    keys = list(keys)
    if bounded_by is not None and not has_hot_key(bounded_by):
        return left.join(right, keys)
    hot_keys = stage(_find_hot_keys(keys, left=left, right=right))
    if hot_keys.isEmpty():
        return left.join(right, keys)
    salted_keys = [*keys, "_left_band", "_right_band"]
    num_partitions = int(left.sparkSession.conf.get(SHUFFLE_PARTITIONS))

    def add_salts(df: DataFrame, side: str, other_side: str) -> DataFrame:
        """Assign each row one salt for its own side and replicate it for every salt of the other."""
        salt = F.pmod(F.xxhash64(*df.columns), F.expr(f"coalesce(_n_{side}, 1)"))
        other_salts = F.expr(
            f"explode(sequence(0L, coalesce(_n_{other_side}, 1) - 1)) AS _{other_side}_band"
        )
        with_salt_counts = df.join(hot_keys, keys, "left")
        salted_df = with_salt_counts.select(
            *df.columns, salt.alias(f"_{side}_band"), other_salts
        )
        # An explicit partition count prevents AQE from coalescing the small tiles again.
        return salted_df.repartition(num_partitions, *salted_keys)

    joined_df = add_salts(left, "left", "right").join(
        add_salts(right, "right", "left"), salted_keys
    )
    return joined_df.drop("_left_band", "_right_band")


def has_hot_key(keys: DataFrame) -> bool:
    """Estimate whether any row of `keys` is frequent enough for its pairs to need multiple tiles.

    A sample of at most `_MAX_COLLECTED_HASHES` hashes is counted on the driver to avoid a shuffle.
    """
    fraction, threshold = _sampling_params(keys)
    sample_df = keys.sample(fraction, seed=0).selectExpr("xxhash64(*) AS key")
    collected_hashes = sample_df.take(_MAX_COLLECTED_HASHES + 1)
    if len(collected_hashes) <= _MAX_COLLECTED_HASHES:
        return max(Counter(collected_hashes).values(), default=0) > threshold
    return (
        not sample_df.groupBy("key").count().filter(f"count > {threshold}D").isEmpty()
    )


def _sampling_params(df: DataFrame) -> tuple[float, float]:
    """Return the sampling fraction and the expected sample count for one side of a full tile."""
    rows_per_salt = math.isqrt(_PAIRS_PER_ROW * max_group_rows(df.sparkSession))
    fraction = min(1.0, _SAMPLE_ROWS_PER_TILE / rows_per_salt)
    return fraction, fraction * rows_per_salt


def _find_hot_keys(keys: list[str], **sides: DataFrame) -> DataFrame:
    """Return the keys that need multiple tiles, with each side's number of salts in `_n_<side>`."""
    tagged_keys = union_all(
        df.selectExpr(*keys, f"'{side}' AS _side") for side, df in sides.items()
    )
    fraction, threshold = _sampling_params(tagged_keys)
    salt_count_aggs = (
        F.expr(
            f"greatest(1, ceil(count_if(_side = '{side}') / {threshold}D)) AS _n_{side}"
        )
        for side in sides
    )
    salt_counts = (
        tagged_keys.sample(fraction, seed=0).groupBy(*keys).agg(*salt_count_aggs)
    )
    return salt_counts.filter(" OR ".join(f"_n_{side} > 1" for side in sides))
