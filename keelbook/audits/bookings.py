"""Integrity checks for reservations, crews and trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelbook.functions.rules import all_violations
from keelbook.functions.sailors import IS_SENIOR
from keelbook.operators.joins import (
    flag_matches,
    matching,
    find_duplicate_values,
    union_all,
)
from keelbook.operators.periods import (
    find_overlap_candidates,
    overlapping_pairs,
    overlapping_periods,
)
from keelbook.operators.sieve import bloom_prefilter
from keelbook.operators.sparse import sparse_anti_join, may_repeat
from keelbook.sources.registry import Registry
from keelbook.sources.schema import BOAT_KEY, CREW_KEY, RESERVATION_KEY
from keelbook.sources.workspace import stage

STARTS_BEFORE_RESERVATION = "takeoff < start_date"
ENDS_AFTER_RESERVATION = "(arrival > end_date) IS TRUE"

_NAMED_RESPONSIBLE_CHECKS = {
    "responsible_not_in_crew": "NOT is_in_crew",
    "responsible_not_senior": "NOT is_senior",
}
RESPONSIBLE_CHECKS = {
    "not_one_flagged": "n_flagged IS DISTINCT FROM 1",
    "flagged_not_senior": "n_flagged = 1 AND NOT flagged_is_senior",
    **_NAMED_RESPONSIBLE_CHECKS,
}


def responsible_sailor_problems(registry: Registry) -> DataFrame:
    """Find reservations that lack exactly one senior, authorised responsible sailor.

    Returns one row per reservation and failed check. The responsible sailor is stored both on the
    reservation and as a flag in the crew table, so both are validated.
    """
    flagged_crew = registry.records("crew", "is_responsible").filter("is_responsible")
    flag_stats = (
        flag_matches(
            flagged_crew, _get_senior_sailors(registry), ["sailor"], "is_senior"
        )
        .groupBy(*RESERVATION_KEY)
        .agg(
            F.expr("count(*) AS n_flagged"),
            F.expr("bool_and(is_senior) AS flagged_is_senior"),
        )
    )
    responsibles = _get_named_responsibles(registry)
    return responsibles.join(flag_stats, list(RESERVATION_KEY), "left").select(
        *RESERVATION_KEY,
        F.explode(all_violations(**RESPONSIBLE_CHECKS)).alias("problem"),
    )


def find_ineligible_responsibles(registry: Registry) -> DataFrame:
    """Find reservations whose `responsible` sailor is not in the crew or is not senior."""
    problem = F.explode(all_violations(**_NAMED_RESPONSIBLE_CHECKS)).alias("problem")
    return _get_named_responsibles(registry).select(*RESERVATION_KEY, problem)


def unauthorised_skippers(registry: Registry) -> DataFrame:
    """Find trips whose skipper is null or not in the reservation's crew."""
    crew = registry.rows("crew").withColumnRenamed("sailor", "skipper")
    trips = registry.rows("trips")
    join_keys = [*RESERVATION_KEY, "skipper"]
    unmatched_trips = sparse_anti_join(
        trips, bloom_prefilter(crew, trips, join_keys), join_keys
    )
    return unmatched_trips.select(
        "trip_id", *RESERVATION_KEY, "takeoff", "skipper"
    ).distinct()


def trips_outside_reservation(registry: Registry) -> DataFrame:
    """Find trips that start before or end after their reservation, ignoring orphan trips."""
    trips = registry.rows("trips").selectExpr(
        *("trip_id", *RESERVATION_KEY, "takeoff", "arrival"),
        f"{STARTS_BEFORE_RESERVATION} AS starts_early",
        f"{ENDS_AFTER_RESERVATION} AS ends_late",
    )
    out_of_range = trips.filter("starts_early OR ends_late").distinct()
    return matching(
        out_of_range, registry.rows("reservations"), RESERVATION_KEY
    ).select(*trips.columns)


def find_overlapping_trips(registry: Registry) -> DataFrame:
    """Find pairs of trips in a reservation where each takes off strictly before the other arrives.

    Trips with the same takeoff violate a unique constraint instead and are not paired here.
    """
    trips = registry.records("trips", *RESERVATION_KEY, "takeoff", "arrival")
    raw_trips = registry.rows("trips")
    pairs = overlapping_pairs(
        trips, trips, RESERVATION_KEY, "takeoff", "arrival", sized_by=raw_trips
    )
    return pairs.select(
        *("first_trip_id", "second_trip_id", *RESERVATION_KEY),
        *("first_takeoff", "first_arrival", "second_takeoff", "second_arrival"),
    )


def find_double_bookings(registry: Registry) -> DataFrame:
    """Find pairs of overlapping reservations for the same boat. Same-day handovers are allowed."""
    valid_periods = registry.rows("reservations").filter("start_date <= end_date")
    candidates = stage(
        find_overlap_candidates(valid_periods, BOAT_KEY, "start_date", "end_date")
    )
    pairs = overlapping_pairs(
        candidates, candidates, BOAT_KEY, "start_date", "end_date", same_start=True
    )
    return pairs.selectExpr(
        *BOAT_KEY,
        "first_start_date AS first_start",
        "first_end_date AS first_end",
        "second_start_date AS second_start",
        "second_end_date AS second_end",
        "datediff(least(first_end_date, second_end_date), second_start_date) AS overlap_days",
    )


def find_double_booked_reservations(registry: Registry) -> DataFrame:
    """Return the reservation keys in `find_double_bookings` without generating the pairs.

    The result may contain duplicates.
    """
    valid_periods = registry.rows("reservations").filter("start_date <= end_date")
    candidates = stage(
        find_overlap_candidates(valid_periods, BOAT_KEY, "start_date", "end_date")
    )
    staggered_overlaps = overlapping_periods(
        candidates, BOAT_KEY, "start_date", "end_date", is_entangled=True
    )
    multi_day = candidates.filter("start_date < end_date").select(*RESERVATION_KEY)
    start_key = [*BOAT_KEY, "start_date"]
    possible_duplicates = may_repeat(multi_day, start_key).distinct()
    same_start_overlaps = matching(
        possible_duplicates,
        find_duplicate_values(possible_duplicates, start_key),
        start_key,
    )
    return union_all([staggered_overlaps, same_start_overlaps]).select(*RESERVATION_KEY)


def _get_senior_sailors(registry: Registry) -> DataFrame:
    return registry.rows("sailors").filter(IS_SENIOR).selectExpr("email AS sailor")


def _get_named_responsibles(registry: Registry) -> DataFrame:
    responsibles = registry.records("reservations", "responsible").toDF(*CREW_KEY)
    crew = bloom_prefilter(
        registry.rows("crew"), registry.rows("reservations").toDF(*CREW_KEY), CREW_KEY
    )
    responsibles = flag_matches(responsibles, crew, CREW_KEY, "is_in_crew")
    return flag_matches(
        responsibles, _get_senior_sailors(registry), ["sailor"], "is_senior"
    )
