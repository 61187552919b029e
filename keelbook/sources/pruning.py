"""Predicate pushdown that skips files and row groups that cannot contain a batch's keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_LISTED_VALUES = 32


def build_pushdown_filter(batch_df: DataFrame, column: str) -> Column:
    """Build a predicate that matches every `column` value in `batch_df` and can be pushed down.

    Uses an IN list when there are few distinct values, and a min/max range otherwise. Parquet
    statistics then prune the rest of a table sorted by that column. The exact join is still needed.
    """
    data_type = batch_df.schema[column].dataType
    col = F.col(column)
    # Collect as strings so that even dates Python cannot represent survive the round trip.
    distinct_values = (
        batch_df.select(col.cast("string"))
        .distinct()
        .limit(_MAX_LISTED_VALUES + 1)
        .collect()
    )
    if len(distinct_values) <= _MAX_LISTED_VALUES:
        return col.isin([F.lit(value).cast(data_type) for (value,) in distinct_values])
    bounds = batch_df.agg(F.min(col).cast("string"), F.max(col).cast("string")).first()
    return col.between(*(F.lit(value).cast(data_type) for value in bounds))
