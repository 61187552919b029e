"""Operators on date periods.

A key may have any number of periods, but every window here runs after aggregating to one row per
key and day, so its size is bounded by the number of distinct days.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelbook.operators.joins import matching, skew_join_grouping_column
from keelbook.operators.ordering import repartition_unless_skewed
from keelbook.operators.sieve import bloom_prefilter
from keelbook.operators.tiles import tiled_join
from keelbook.sources.workspace import stage

# Sizes in days of the aligned blocks that cover a period, so even centuries explode to few rows.
_BLOCK_DAYS = (1, 64, 4096)


def build_timeline(
    periods: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    counters: Mapping[str, str],
) -> DataFrame:
    """Split each key's timeline into segments at every period boundary.

    Periods are inclusive at both ends; those with null or reversed bounds are ignored. `counters`
    maps a name to a SQL expression for a period's weight. The result has one row per segment
    `[day, next_day)`, in days since the Unix epoch; `next_day` is null after the last period. Each
    counter yields `<name>`, the total weight of active periods, `<name>_begun`, that of periods
    starting on `day`, and `<name>_ended`, that of periods that ended the day before.
    """
    boundaries = periods.filter(f"{start_col} <= {end_col}").selectExpr(
        *keys,
        *(f"{weight} AS {name}" for name, weight in counters.items()),
        f"stack(2, unix_date({start_col}), 1, unix_date({end_col}) + 1, 0) AS (day, begins)",
    )
    daily_changes = boundaries.groupBy(*keys, "day").agg(
        *(F.expr(f"sum(begins * {name}) AS {name}_begun") for name in counters),
        *(F.expr(f"sum((1 - begins) * {name}) AS {name}_ended") for name in counters),
    )
    day_window = Window.partitionBy(*keys).orderBy("day")
    running_totals = {
        name: F.expr(f"sum({name}_begun - {name}_ended)").over(day_window)
        for name in counters
    }
    return daily_changes.withColumns(
        {"next_day": F.lead("day").over(day_window), **running_totals}
    )


def running_max_end(
    periods: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Compute, for any day, the latest end date among a key's periods that have started by then.

    Returns a step function with one row per step: the value is `reach` over `[since, until)`, and
    `until` is null for the last step. A key's steps do not overlap, and a period that does not
    raise the running maximum adds no step.
    """
    day_window = Window.partitionBy(*keys, "_spread").orderBy("since")
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    steps = (
        periods.dropna(subset=[*keys, start_col, end_col])
        .groupBy(
            *keys, skew_join_grouping_column(keys), F.col(start_col).alias("since")
        )
        .agg(F.max(end_col).alias("reach"))
        .withColumn("earlier_reach", F.max("reach").over(preceding_window))
        .filter("earlier_reach IS NULL OR reach > earlier_reach")
    )
    return steps.select(
        *keys, "since", F.lead("since").over(day_window).alias("until"), "reach"
    )


def overlapping_pairs(
    first_df: DataFrame,
    second_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    same_start: bool = False,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Return pairs of periods with the same key where each starts strictly before the other ends.

    The period from `first_df` starts earlier or, with `same_start`, starts on the same day and ends
    earlier. Non-key columns are prefixed `first_` and `second_`. The join key includes the day
    blocks covering the first period, so periods that are far apart are never compared.

    The join strategy depends on period lengths and counts. `sized_by` may be a table that is
    cheaper to scan and contains all rows of both sides, such as the input before deduplication.
    """
    sizing_df = first_df if sized_by is None else sized_by
    max_days = sizing_df.agg(F.max(F.datediff(end_col, start_col))).first()[0] or 0
    block_sizes = [size for size in _BLOCK_DAYS if size == 1 or size <= max_days]
    period_blocks = _covering_blocks(
        f"unix_date({start_col}) + {0 if same_start else 1}",
        f"unix_date({end_col})",
        block_sizes,
    )
    start_blocks = F.array(
        *(
            F.expr(_block_id_sql(f"floor(unix_date({start_col}) / {s})", s))
            for s in block_sizes
        )
    )

    def explode_blocks(df: DataFrame, prefix: str, blocks: Column) -> DataFrame:
        prefixed_cols = (
            F.col(c).alias(f"{prefix}_{c}") for c in df.columns if c not in keys
        )
        return df.select(*keys, *prefixed_cols, F.explode(blocks).alias("_block"))

    first_exploded = explode_blocks(
        first_df.filter(f"{start_col} < {end_col}"), "first", period_blocks
    )
    bounded_by = None if sized_by is None else sized_by.select(*keys)
    return (
        tiled_join(
            first_exploded,
            explode_blocks(second_df, "second", start_blocks),
            [*keys, "_block"],
            bounded_by,
        )
        .filter(f"first_{start_col} < second_{end_col}")
        .filter(
            f"first_{start_col} < second_{start_col} OR first_{end_col} < second_{end_col}"
        )
        .drop("_block")
    )


def find_overlap_candidates(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return the distinct periods that share a key and start date with a possibly overlapping one.

    The result includes every overlapping period and, in typical data, few false positives, so it
    greatly reduces the input to the exact checks. Only per-day aggregates are sorted.
    """
    periods = df.filter(f"{end_col} IS NOT NULL").select(*keys, start_col, end_col)
    day_keys = [*keys, start_col]
    end_aggs = (F.min(end_col).alias("_near"), F.max(end_col).alias("_far"))
    daily_df = (
        repartition_unless_skewed(periods, keys).groupBy(*day_keys).agg(*end_aggs)
    )
    day_window = Window.partitionBy(*keys).orderBy(start_col)
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    window_cols = {
        "_reach": F.max("_far").over(preceding_window),
        "_next": F.lead(start_col).over(day_window),
    }
    overlap_days = daily_df.withColumns(window_cols).filter(
        f"{start_col} < _reach OR least(_next, _near) < _far"
    )
    candidate_keys = stage(overlap_days.select(*day_keys))
    return matching(
        bloom_prefilter(periods, candidate_keys, day_keys), candidate_keys, day_keys
    ).distinct()


def overlapping_periods(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    is_entangled: bool = False,
) -> DataFrame:
    """Return each period in `overlapping_pairs` once or twice, without generating the pairs.

    A period `a` pairs with a later `b` if and only if `a.start < least(b.start, b.end)` and
    `b.start < a.end`. Each distinct period therefore emits two sweep-line events: as `a` at its
    start and as `b` at that minimum. A forward running maximum and a backward running minimum over
    one row per day then detect the overlaps. Set `is_entangled` if `df` is already the staged
    output of `find_overlap_candidates`.
    """
    candidates = (
        df
        if is_entangled
        else stage(find_overlap_candidates(df, keys, start_col, end_col))
    )
    events = candidates.selectExpr(
        "*",
        f"stack(2, {start_col}, true, least({start_col}, {end_col}), false) AS (_day, _is_first)",
    )
    daily_df = events.groupBy(*keys, skew_join_grouping_column(keys), "_day").agg(
        F.expr(f"max(if(_is_first, {end_col}, NULL)) AS _end"),
        F.expr(f"min(if(_is_first, NULL, {start_col})) AS _start"),
    )
    sweep_window = Window.partitionBy(*keys, "_spread").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_bounds = daily_df.select(
        *keys,
        "_day",
        F.max("_end").over(sweep_window.orderBy("_day")).alias("_latest_end"),
        F.min("_start").over(sweep_window.orderBy(F.desc("_day"))).alias("_next_start"),
    )
    has_overlap = f"if(_is_first, _next_start < {end_col}, {start_col} < _latest_end)"
    return (
        events.join(running_bounds, [*keys, "_day"])
        .filter(has_overlap)
        .select(*keys, start_col, end_col)
    )


def _block_id_sql(index: str, size: int) -> str:
    """Return SQL for the unique ID of the `index`th block of `size` days."""
    return f"({index}) * {len(_BLOCK_DAYS)} + {_BLOCK_DAYS.index(size)}"


def _covering_blocks(low: str, high: str, block_sizes: Sequence[int]) -> Column:
    """Return the IDs of the largest blocks that cover each day in `[low, high)` exactly once."""

    def block_range_sql(start: str, stop: str, size: int) -> str:
        sequence_args = f"{_block_id_sql(start, size)}, {_block_id_sql(f'{stop} - 1', size)}, {len(_BLOCK_DAYS)}"
        return f"if({start} < {stop}, sequence({sequence_args}), array())"

    block_ranges = []
    for size, next_size in zip(block_sizes, [*block_sizes[1:], None]):
        start, stop = f"ceil(({low}) / {size})", f"floor(({high}) / {size})"
        if next_size is None:
            block_ranges.append(block_range_sql(start, stop, size))
        else:
            head_stop = (
                f"least({stop}, ceil(({low}) / {next_size}) * {next_size // size})"
            )
            tail_start = f"greatest({head_stop}, floor(({high}) / {next_size}) * {next_size // size})"
            block_ranges += [
                block_range_sql(start, head_stop, size),
                block_range_sql(tail_start, stop, size),
            ]
    return F.expr(f"concat({', '.join(block_ranges)})")
