"""Approximate aggregates that trade a small, known error for a much smaller shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelbook.functions.geo import distance_km
from keelbook.sources.registry import Registry
from keelbook.sources.schema import BOAT_KEY, DESTINATION, ORIGIN

ROUTE = [*ORIGIN, *DESTINATION]
DEFAULT_ROUTE_SHARE = 0.001

# 2^14 registers give a standard error of 0.8% and near-exact counts for small groups.
_SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000


def approx_active_sailors(registry: Registry) -> DataFrame:
    """Estimate the distinct sailors per boat country and year, and per country over `all` years.

    Each task shuffles one HyperLogLog sketch per country and year; the totals merge those sketches.
    """
    # Hash each email first, because the sketch ignores empty strings.
    yearly_sketches = (
        registry.rows("crew")
        .groupBy(
            F.expr("country AS boat_country"),
            F.expr("string(year(start_date)) AS year"),
        )
        .agg(F.hll_sketch_agg(F.xxhash64("sailor"), _SKETCH_BITS).alias("sketch"))
    )
    return (
        yearly_sketches.withColumn("period", F.expr("explode(array(year, 'all'))"))
        .groupBy("boat_country", "period")
        .agg(F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS n_sailors"))
    )


def approx_trip_distance_quantiles(registry: Registry) -> DataFrame:
    """Return the trip count and approximate p50, p90 and p99 distance for each boat class."""
    boats = registry.records("boats", "boat_class").filter("boat_class IS NOT NULL")
    trips_with_coords = registry.rows("trips").dropna(subset=ROUTE)
    trips = trips_with_coords.select(
        "trip_id", *BOAT_KEY, distance_km(ORIGIN, DESTINATION).alias("km")
    )
    return (
        trips.distinct()
        .join(boats, list(BOAT_KEY))
        .groupBy("boat_class")
        .agg(
            F.count("*").alias("n_trips"),
            F.percentile_approx("km", [0.5, 0.9, 0.99], _RANK_ACCURACY).alias("km"),
        )
        .selectExpr(
            "boat_class",
            "n_trips",
            "km[0] AS p50_km",
            "km[1] AS p90_km",
            "km[2] AS p99_km",
        )
    )


def frequent_routes(
    registry: Registry, min_share: float = DEFAULT_ROUTE_SHARE
) -> DataFrame:
    """Return the routes that account for at least `min_share` of the trips with known coordinates.

    The counts are exact. A frequent-items sketch would count duplicate trips, and after the shuffle
    to deduplicate them, counting per route is cheaper than a second pass to verify its candidates.
    """
    trips = registry.records("trips", *ROUTE).dropna(subset=ROUTE)
    route_counts = trips.groupBy(*ROUTE).agg(F.count("*").alias("n_trips"))
    return route_counts.filter(
        F.col("n_trips") / route_counts.agg(F.sum("n_trips")).scalar() >= min_share
    )
