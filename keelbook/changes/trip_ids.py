"""Allocate ids for new trips from a persisted free range, so that no id is reused."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelbook.operators.ordering import with_row_number
from keelbook.operators.presence import accepted_inserts
from keelbook.sources.registry import Registry

_FIRST_FREE = "first_free_trip_id"
_LAST_FREE = "last_free_trip_id"
_BIGINT_UPPER_BOUND = 2**63


def find_free_id_range(registry: Registry) -> dict[str, int]:
    """Return a range of never-used trip ids. It must be persisted before any trip is deleted.

    The range lies above all stored ids or, if they approach the `bigint` limit, in a large gap.
    """
    if _FIRST_FREE in registry.progress:
        return {name: registry.progress[name] for name in (_FIRST_FREE, _LAST_FREE)}
    # Grouping by the top eight bits yields at most 256 buckets.
    buckets = registry.rows("trips").groupBy(F.shiftright("trip_id", 56))
    bucket_ranges = buckets.agg(F.min("trip_id"), F.max("trip_id")).collect()
    used_bounds = sorted(trip_id for row in bucket_ranges for trip_id in row[1:])
    gap = max([0, *used_bounds]), _BIGINT_UPPER_BOUND
    if gap[0] > _BIGINT_UPPER_BOUND // 2:
        gaps = zip(
            [-_BIGINT_UPPER_BOUND, *used_bounds[1::2]],
            [*used_bounds[::2], _BIGINT_UPPER_BOUND],
        )
        gap = max(gaps, key=lambda bounds: bounds[1] - bounds[0])
    return {_FIRST_FREE: gap[0] + 1, _LAST_FREE: gap[1] - 1}


def with_trip_ids(
    validated: DataFrame, registry: Registry
) -> tuple[DataFrame, dict[str, int]]:
    """Assign a `trip_id` to each accepted trip in request order; also return the remaining range.

    Ids are derived from request ids to avoid a sort, unless those are so sparse that this would
    waste the range. Raises `OverflowError` when the range is exhausted.
    """
    free_range = find_free_id_range(registry)
    accepted = accepted_inserts(validated).select("request_id")
    agg_exprs = (
        "coalesce(min(request_id), 0)",
        "coalesce(max(request_id), -1)",
        "count(*)",
    )
    min_request_id, max_request_id, n_trips = accepted.selectExpr(*agg_exprs).first()
    n_available = free_range[_LAST_FREE] - free_range[_FIRST_FREE] + 1
    if n_trips > n_available:
        raise OverflowError(f"there is no room for {n_trips} more trip ids")
    if (n_allocated := max_request_id - min_request_id + 1) <= n_available >> 16:
        offset = F.expr(
            f"if(reason IS NULL AND adds, request_id - ({min_request_id}L) + 1, NULL)"
        )
        numbered = validated.withColumn("trip_id", offset)
    else:
        row_numbers = with_row_number(accepted, ["request_id"], "trip_id")
        numbered = validated.join(row_numbers, "request_id", "left")
        n_allocated = n_trips
    result = numbered.withColumn(
        "trip_id", F.col("trip_id") + (free_range[_FIRST_FREE] - 1)
    )
    return result, free_range | {_FIRST_FREE: free_range[_FIRST_FREE] + n_allocated}
