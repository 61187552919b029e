"""Skew-safe row numbers and running aggregates that never send a whole table or large group to one task."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from keelbook.session import SHUFFLE_PARTITIONS, max_group_rows
from keelbook.sources.workspace import checkpoint

Order = Sequence[Column | str]

# Expected number of rows sampled from a group whose size is exactly at the limit.
_SAMPLE_ROWS_AT_LIMIT = 1000


def has_large_group(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any group must be split. Uses row counts, since a hot key takes few bytes."""
    return not find_large_groups(df, keys).isEmpty()


def find_large_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose estimated row count exceeds `spark.keelbook.maxGroupRows`.

    Sizes are estimated from a sample to keep the shuffle small. They only affect the execution
    strategy, so a group near the limit gives the same result whether or not it counts as large.
    """
    max_rows = max_group_rows(df.sparkSession)
    fraction = min(1.0, _SAMPLE_ROWS_AT_LIMIT / max_rows)
    sample_counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return sample_counts.filter(F.col("count") > max_rows * fraction).drop("count")


class GroupSizes:
    """Cached skew check for a table, reusable by any step whose groups are no larger."""

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._has_large_group = has_large_group(df, keys)

    def to_measure(self, df: DataFrame) -> DataFrame:
        """Return a step's `sized_by` input: `df`, emptied if the full table has no large group."""
        return df if self._has_large_group else df.limit(0)


def repartition_unless_skewed(
    df: DataFrame, keys: Sequence[str], sized_by: DataFrame | None = None
) -> DataFrame:
    """Repartition by `keys` so that downstream aggregations and joins on them share one shuffle.

    If a group is too large for one task, `df` is returned unchanged and each downstream step
    handles the skew itself. See `with_running_aggregates` for `sized_by`.
    """
    if has_large_group(df if sized_by is None else sized_by, keys):
        return df
    return df.repartition(*keys)


def range_bounds(df: DataFrame, column: str, num_ranges: int) -> list:
    """Return ascending, inclusive upper bounds that split a column into roughly equal ranges."""
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    return (
        (df.agg(F.percentile_approx(column, quantiles)).first()[0] or [])
        if quantiles
        else []
    )


def deduplicate_by_range(
    df: DataFrame,
    keys: Sequence[str],
    sized_by: DataFrame | None = None,
    thin: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return the distinct rows, range-partitioned by `keys` and sorted within partitions.

    Duplicates land in the same partition, so deduplication reuses the range partitioning's shuffle
    and sort. Only if a group is too large for one task are they removed up front, at the cost of a
    second shuffle. See `with_running_aggregates` for `sized_by`.

    `thin` may drop rows and trailing columns first. Its input is sorted by `keys` and then by the
    other columns, so a window over the leading columns needs no extra shuffle or sort.
    """

    def non_key_columns(table: DataFrame) -> list[str]:
        return [name for name in table.columns if name not in keys]

    num_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    if has_large_group(df if sized_by is None else sized_by, keys):
        df = df.distinct()
    pruned_df = thin(
        df.repartitionByRange(num_partitions, *keys).sortWithinPartitions(
            *keys, *non_key_columns(df)
        )
    )
    key_window = Window.partitionBy(*keys).orderBy(
        *(non_key_columns(pruned_df) or keys)
    )
    is_first_occurrence = F.row_number().over(key_window) == F.rank().over(key_window)
    return (
        pruned_df.withColumn("_is_first", is_first_occurrence)
        .filter("_is_first")
        .drop("_is_first")
    )


def with_row_number(
    df: DataFrame, order_by: Order, output_col: str = "row_no"
) -> DataFrame:
    """Sort the rows and add a consecutive row number starting at 1.

    Each sorted partition numbers its own rows, offset by the row count of the preceding partitions.
    Only one summary row per partition is collected to the driver.
    """
    sorted_df = _materialize_order(df.orderBy(*order_by))
    partition_stats = sorted_df.groupBy("_slice").agg(
        F.count("*").alias("n"), F.min("_position").alias("first")
    )
    offsets, num_preceding = {}, 0
    for stats in sorted(partition_stats.collect()):
        offsets[stats["_slice"]] = num_preceding + 1 - stats["first"]
        num_preceding += stats["n"]
    offset_list = [
        offsets.get(index, 0) for index in range(max(offsets, default=0) + 1)
    ]
    offset = F.get(F.from_json(F.lit(str(offset_list)), "array<bigint>"), "_slice")
    return sorted_df.select(
        *df.columns, (F.col("_position") + offset).alias(output_col)
    )


def with_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    output_col: str = "row_no",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Number the rows of each group from 1. See `with_running_aggregates` for `sized_by`."""
    counted_df = with_running_aggregates(
        df, keys, order_by, totals={output_col: F.lit(1)}, sized_by=sized_by
    )
    return counted_df.withColumn(output_col, F.col(output_col) + 1)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    totals: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, excluding the current row.

    Each column in `totals` holds the sum of the preceding values, or 0 if there are none. Each
    column in `latest` holds the last preceding non-null value, or null if there is none.

    Without skew this is a single window. Otherwise the rows are range-partitioned and each
    partition is combined with the carry-over from earlier ones. Group sizes are estimated from
    `sized_by`, which defaults to `df`; pass a table that is cheaper to scan and has groups at least
    as large.
    """
    totals, latest = dict(totals or {}), dict(latest or {})
    values_df = df.withColumns(totals | latest)
    if not has_large_group(df if sized_by is None else sized_by, keys):
        group_window = Window.partitionBy(*keys).orderBy(*order_by)
        return values_df.withColumns(
            _preceding_aggregates(group_window, totals, latest)
        )

    num_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    sorted_df = values_df.repartitionByRange(
        num_partitions, *keys, *order_by
    ).sortWithinPartitions(*keys, *order_by)
    partitioned_df = _materialize_order(sorted_df).withColumn("_group", F.struct(*keys))
    partition_window = Window.partitionBy("_slice", "_group").orderBy("_position")
    # At most one group spans each partition boundary, so each partition has at most one carry-over row.
    carry_over_df = F.broadcast(_compute_carry_over(partitioned_df, totals, latest))
    return (
        partitioned_df.withColumns(
            _preceding_aggregates(partition_window, totals, latest)
        )
        .join(carry_over_df, ["_slice", "_group"], "left")
        .withColumns(
            {name: F.expr(f"{name} + coalesce(_carried.{name}, 0)") for name in totals}
        )
        .withColumns({name: F.coalesce(name, f"_carried.{name}") for name in latest})
        .select(*values_df.columns)
    )


def _materialize_order(sorted_df: DataFrame) -> DataFrame:
    """Add each sorted row's partition ID and position, then checkpoint to keep both stable."""
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    return checkpoint(sorted_df.withColumns(position_cols))


def _preceding_aggregates(
    window: WindowSpec, totals: Iterable[str], latest: Iterable[str]
) -> dict[str, Column]:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        **{
            name: F.coalesce(F.sum(name).over(preceding_window), F.lit(0))
            for name in totals
        },
        **{
            name: F.last(name, ignorenulls=True).over(preceding_window)
            for name in latest
        },
    }


def _compute_carry_over(
    partitioned_df: DataFrame, totals: Iterable[str], latest: Iterable[str]
) -> DataFrame:
    """Return the running aggregates that each group carries into a partition from earlier ones."""
    partial_aggregates = partitioned_df.groupBy("_slice", "_group").agg(
        *(F.sum(name).alias(name) for name in totals),
        *(
            F.expr(f"max_by({name}, if({name} IS NULL, NULL, _position)) AS {name}")
            for name in latest
        ),
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    return (
        partial_aggregates.withColumns(
            _preceding_aggregates(group_window, totals, latest)
        )
        .withColumn("_continues", F.row_number().over(group_window) > 1)
        .filter("_continues")
        .select("_slice", "_group", F.struct(*totals, *latest).alias("_carried"))
    )
