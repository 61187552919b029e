"""Checks that skippers were certified for the boats, waters, countries and dates of their trips.

Certificate validity is evaluated by calendar day. A skipper may have many certificates and many
trips, so joining them directly would be many-to-many. Certificates are first merged into
non-overlapping intervals, so that each trip joins only to the interval in effect at takeoff.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelbook.operators.ordering import repartition_unless_skewed
from keelbook.operators.periods import running_max_end
from keelbook.sources.registry import Registry
from keelbook.sources.schema import BOAT_KEY, DESTINATION, ORIGIN

CERTIFICATION_KEY = ("skipper", "boat_class")


def with_last_expiry(trips: DataFrame, registry: Registry) -> DataFrame:
    """Add `boat_class` and `last_expiry`, the skipper's latest expiry for that class as of takeoff.

    `last_expiry` is null if the boat is unknown or no certificate for its class had been issued
    by takeoff.
    """
    trips_with_class = _with_boat_class(trips, registry)
    intervals = _build_validity_intervals(
        _get_certificates(registry), CERTIFICATION_KEY
    )
    return trips_with_class.join(
        intervals, _is_valid_at_takeoff(CERTIFICATION_KEY), "left"
    ).selectExpr(*trips_with_class.columns, "step_reach AS last_expiry")


def find_trips_after_expiry(registry: Registry) -> DataFrame:
    """Find trips that arrive after their `last_expiry`, keeping duplicate rows."""
    return with_last_expiry(registry.rows("trips"), registry).filter(
        "last_expiry < arrival"
    )


def expired_certificates(registry: Registry) -> DataFrame:
    """Find trips whose skipper had certificates for the class that all expired before arrival."""
    trips_after_expiry = find_trips_after_expiry(registry)
    return trips_after_expiry.select(
        "trip_id", *CERTIFICATION_KEY, "arrival", "last_expiry"
    ).distinct()


def uncovered_crossings(registry: Registry) -> DataFrame:
    """Find crossings where no single certificate covers the class, jurisdiction and trip dates."""
    join_keys = (*CERTIFICATION_KEY, "jurisdiction_code")
    certificates = repartition_unless_skewed(_get_certificates(registry), ["skipper"])
    coverage = certificates.withColumn("jurisdiction_code", F.explode("valid_in"))
    crossings = _with_boat_class(registry.rows("trips"), registry).selectExpr(
        "*", "posexplode(crosses) AS (place, jurisdiction_code)"
    )
    is_covered = _is_valid_at_takeoff(join_keys) & F.expr("arrival <= step_reach")
    return (
        crossings.join(
            _build_validity_intervals(coverage, join_keys), is_covered, "left_anti"
        )
        .selectExpr(
            "trip_id", "place + 1 AS sequence_no", "jurisdiction_code", "skipper"
        )
        .distinct()
    )


def find_country_length_violations(registry: Registry) -> DataFrame:
    """Find trips to or from a country where no certificate valid at takeoff allows the boat length."""
    ports = registry.records("locations", "country_name")
    boats = registry.records("boats", "boat_length").filter("boat_length IS NOT NULL")
    trip_countries = (
        registry.rows("trips")
        .join(boats, list(BOAT_KEY))
        .join(ports.toDF(*ORIGIN, "from_country"), list(ORIGIN), "left")
        .join(ports.toDF(*DESTINATION, "to_country"), list(DESTINATION), "left")
        .selectExpr(
            "*",
            "stack(2, from_country, nullif(to_country, from_country)) AS country_name",
        )
        .filter("country_name IS NOT NULL")
    )
    join_keys = ("skipper", "country_name")
    length_limits = _get_certificates(registry).selectExpr("*", "inline(valid_for)")
    is_valid = _is_valid_at_takeoff(join_keys) & F.expr("takeoff <= step_reach")
    return (
        trip_countries.join(
            _build_validity_intervals(length_limits, (*join_keys, "max_length")),
            is_valid,
            "left",
        )
        .groupBy("trip_id", "country_name", "boat_length")
        .agg(F.max("step_max_length").alias("allowed_length"))
        .filter("allowed_length IS NULL OR allowed_length < boat_length")
    )


def find_certificate_lapses(registry: Registry) -> DataFrame:
    """Find certification gaps per sailor and boat class, and count the takeoffs in each gap."""
    certificates = _get_certificates(registry).filter("expiry_date > issue_date")
    lapses = (
        running_max_end(certificates, CERTIFICATION_KEY, "issued", "expires")
        .filter("datediff(until, reach) > 1")
        .selectExpr(*CERTIFICATION_KEY, "reach + 1", "until - 1")
        .toDF("sailor", "boat_class", "lapse_start", "lapse_end")
    )
    takeoff_counts = (
        _with_boat_class(
            registry.records("trips", "skipper", *BOAT_KEY, "takeoff"), registry
        )
        .groupBy("skipper", F.col("boat_class").alias("sailed_class"), "takeoff")
        .agg(F.count("*").alias("n_takeoffs"))
    )
    join_condition = """sailor = skipper AND boat_class = sailed_class
                AND takeoff BETWEEN lapse_start AND lapse_end"""
    return (
        lapses.join(takeoff_counts, F.expr(join_condition), "left")
        .groupBy(*lapses.columns)
        .agg(F.expr("coalesce(sum(n_takeoffs), 0) AS n_trips"))
    )


def _get_certificates(registry: Registry) -> DataFrame:
    return registry.rows("certificates").selectExpr(
        "*",
        "sailor AS skipper",
        "date(issue_date) AS issued",
        "date(expiry_date) AS expires",
    )


def _with_boat_class(trips: DataFrame, registry: Registry) -> DataFrame:
    return trips.join(registry.records("boats", "boat_class"), list(BOAT_KEY), "left")


def _build_validity_intervals(
    certificates: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    """Merge certificates into validity intervals per key and prefix all columns with `step_`."""
    intervals = running_max_end(certificates, partition_keys, "issued", "expires")
    return intervals.toDF(*(f"step_{name}" for name in intervals.columns))


def _is_valid_at_takeoff(join_keys: Sequence[str]) -> Column:
    """Build the condition that joins a trip to the interval in effect on its takeoff date."""
    keys_match = " AND ".join(f"{name} = step_{name}" for name in join_keys)
    return F.expr(
        f"{keys_match} AND step_since <= takeoff AND (step_until IS NULL OR takeoff < step_until)"
    )
