"""Boat and sailor utilisation over time, and boat position changes with no logged trip."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelbook.functions.geo import distance_km
from keelbook.operators.joins import matching
from keelbook.operators.ordering import with_running_aggregates
from keelbook.operators.periods import build_timeline
from keelbook.sources.registry import Registry
from keelbook.sources.schema import BOAT_KEY, DESTINATION, ORIGIN


def sailor_peak_bookings(registry: Registry) -> DataFrame:
    """Return each sailor's total and peak concurrent reservations, and the first peak date."""
    timeline = build_timeline(
        registry.records("crew"), ["sailor"], "start_date", "end_date", {"booked": "1"}
    )
    return timeline.groupBy("sailor").agg(
        F.expr("sum(booked_begun) AS n_reservations"),
        F.expr("max(booked) AS peak"),
        F.expr(
            "date_from_unix_date(min_by(day, struct(-booked, day))) AS first_peak_date"
        ),
    )


def boat_utilisation(registry: Registry) -> DataFrame:
    """Count reserved, sailed and idle (reserved, not sailed) days per known boat and year."""
    reserved = registry.rows("reservations").selectExpr(
        *BOAT_KEY, "start_date AS first_day", "end_date AS last_day", "0 AS is_trip"
    )
    sailed = registry.rows("trips").selectExpr(*BOAT_KEY, "takeoff", "arrival", "1")
    counters = {"reserved": "1 - is_trip", "sailed": "is_trip"}
    intervals = build_timeline(
        reserved.union(sailed), BOAT_KEY, "first_day", "last_day", counters
    )

    years = "sequence(year(date_from_unix_date(day)), year(date_from_unix_date(next_day - 1)))"
    days_in_year = """least(next_day, unix_date(make_date(calendar_year, 12, 31)) + 1)
                      - greatest(day, unix_date(make_date(calendar_year, 1, 1)))"""
    totals = (
        intervals.filter("reserved > 0 OR sailed > 0")
        .withColumn("calendar_year", F.explode(F.expr(years)))
        .withColumn("days", F.expr(days_in_year))
        .groupBy(*BOAT_KEY, "calendar_year")
        .agg(
            F.expr("sum(if(reserved > 0, days, 0)) AS reserved_days"),
            F.expr("sum(if(sailed > 0, days, 0)) AS sailed_days"),
            F.expr("sum(if(sailed = 0, days, 0)) AS idle_days"),
        )
    )
    return matching(totals, registry.rows("boats"), BOAT_KEY)


def boats_at_sea_daily(registry: Registry) -> DataFrame:
    """Count boats at sea, takeoffs and arrivals per flag country and day with an active trip.

    To avoid exploding each trip into days, only departure and return events are aggregated per
    country. The days between events are filled in as the last step.
    """
    trips = registry.records("trips", *BOAT_KEY, "takeoff", "arrival")
    deltas = (
        build_timeline(trips, BOAT_KEY, "takeoff", "arrival", {"trips": "1"})
        .groupBy("country", "day")
        .agg(
            F.expr(
                "count_if(trips > 0) - count_if(trips > trips_begun - trips_ended) AS n_left"
            ),
            F.expr("sum(trips_begun) AS n_begun"),
            F.expr("sum(trips_ended) AS n_ended"),
        )
    )
    country_window = Window.partitionBy("country").orderBy("day")
    intervals = deltas.withColumns(
        {
            "n_boats": F.sum("n_left").over(country_window),
            "last_day": F.lead("day").over(country_window) - 1,
            "n_ending": F.lead("n_ended").over(country_window),
        }
    )
    return (
        intervals.filter("n_boats > 0")
        .withColumn("sea_day", F.explode(F.sequence("day", "last_day")))
        .selectExpr(
            "country AS boat_country",
            "date_from_unix_date(sea_day) AS sea_date",
            "n_boats",
            "if(sea_day = day, n_begun, 0) AS n_takeoffs",
            "if(sea_day = last_day, n_ending, 0) AS n_arrivals",
        )
    )


def boat_position_breaks(registry: Registry) -> DataFrame:
    """Return trips whose origin differs from the destination of the boat's previous trip."""
    trips = with_running_aggregates(
        registry.records("trips", *BOAT_KEY, "takeoff", *ORIGIN, *DESTINATION),
        BOAT_KEY,
        ["takeoff", "trip_id"],
        latest={"previous": F.struct("trip_id", *DESTINATION)},
        sized_by=registry.rows("trips"),
    )
    prev_destination = ("previous.to_latitude", "previous.to_longitude")
    return (
        trips.filter(
            " OR ".join(
                f"{curr} != {prev}" for curr, prev in zip(ORIGIN, prev_destination)
            )
        )
        .withColumn("gap_km", distance_km(prev_destination, ORIGIN))
        .filter("gap_km IS NOT NULL")
        .selectExpr(
            "trip_id",
            "previous.trip_id AS previous_trip_id",
            "country AS boat_country",
            "cni",
            "gap_km",
        )
    )
