"""Monthly trip compliance summary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelbook.audits.bookings import ENDS_AFTER_RESERVATION, STARTS_BEFORE_RESERVATION
from keelbook.audits.certificates import with_last_expiry
from keelbook.operators.joins import flag_matches
from keelbook.operators.periods import overlapping_periods
from keelbook.sources.registry import Registry
from keelbook.sources.schema import RESERVATION_KEY

_VIOLATION_CONDITIONS = {
    "n_unauthorised": "NOT is_authorised",
    "n_outside": f"{STARTS_BEFORE_RESERVATION} OR {ENDS_AFTER_RESERVATION}",
    "n_overlapping": "is_overlapping",
    "n_uncertified": "(arrival <= last_expiry) IS NOT TRUE",
}


def build_trip_compliance_scorecard(registry: Registry) -> DataFrame:
    """Count trips violating crew, period, overlap or certificate rules by boat country and month."""
    period_key = [*RESERVATION_KEY, "takeoff", "arrival"]
    crew = registry.rows("crew").withColumnRenamed("sailor", "skipper")
    overlaps = overlapping_periods(
        registry.rows("trips"), RESERVATION_KEY, "takeoff", "arrival"
    )

    trips = registry.records("trips", *period_key, "skipper")
    trips = flag_matches(trips, crew, [*RESERVATION_KEY, "skipper"], "is_authorised")
    trips = flag_matches(trips, overlaps, period_key, "is_overlapping")
    return (
        with_last_expiry(trips, registry)
        .selectExpr(
            "*", "country AS boat_country", "trunc(takeoff, 'month') AS takeoff_month"
        )
        .groupBy("boat_country", "takeoff_month")
        .agg(
            F.expr("count(*) AS n_trips"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in _VIOLATION_CONDITIONS.items()
            ),
            F.expr(
                f"count_if(NOT ({' OR '.join(_VIOLATION_CONDITIONS.values())})) AS n_clean"
            ),
        )
    )
