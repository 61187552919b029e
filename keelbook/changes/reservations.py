"""Handle the reservations page: create bookings, and cancel them with their crews and trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelbook.changes.forms import (
    CREATE_RESERVATION,
    DELETE_RESERVATION,
    Form,
    get_submissions,
)
from keelbook.changes.outcomes import Change, compute_net_delta, with_removed_count
from keelbook.functions.conversion import convert
from keelbook.functions.keys import split_boat_key
from keelbook.functions.rules import any_empty, any_null, first_violation
from keelbook.functions.sailors import IS_SENIOR
from keelbook.operators.joins import flag_stored, matching, union_all, anti_join
from keelbook.operators.presence import accepted_inserts, validate_by_existence
from keelbook.sources.ledger import Delta
from keelbook.sources.registry import Registry
from keelbook.sources.schema import (
    BOAT_KEY,
    CREW_KEY,
    DATE_INTERVALS,
    RESERVATION_KEY,
    RESERVATIONS,
)
from keelbook.sources.workspace import stage

PERIOD_KEY = DATE_INTERVALS.key

# A reservation key can be cancelled and rebooked. `booking_no` versions the key by counting its
# cancellations so far, and crews and trips belong to one version.
BOOKING_KEY = (*RESERVATION_KEY, "booking_no")

CREATE_CHECKS = {"unknown_boat": "NOT has_boat", "not_senior": "NOT is_senior"}


def with_first_booking_no(df: DataFrame) -> DataFrame:
    """Add a `booking_no` of 0, for stored rows or requests with no preceding cancellation."""
    return df.selectExpr("*", "0L AS booking_no")


def parse_creates(requests: DataFrame) -> DataFrame:
    """Parse booking requests. Bookings of a boat may overlap; only the key must be unique."""
    reason = first_violation(
        missing_field="has_empty_field",
        bad_key="boat IS NULL",
        bad_interval="start_date > end_date",
        bad_value=f"{any_null(*PERIOD_KEY)} OR {RESERVATIONS.too_long(*BOAT_KEY, 'responsible')}",
    )
    return (
        _with_period(requests, CREATE_RESERVATION)
        .withColumn("boat", split_boat_key("boat_key"))
        .selectExpr("*", "boat[0] AS country", "boat[1] AS cni")
        .withColumn("reason", reason)
        .drop("has_empty_field", "boat_key", "boat")
    )


def parse_deletes(requests: DataFrame) -> DataFrame:
    """Parse cancellation requests into reservation keys. No constraint blocks a cancellation."""
    reason = first_violation(
        missing_field="has_empty_field", bad_value=any_null(*PERIOD_KEY)
    )
    return (
        _with_period(requests, DELETE_RESERVATION)
        .withColumns({"reason": reason, "objection": first_violation()})
        .drop("has_empty_field")
    )


def get_requested_periods(requests: DataFrame) -> DataFrame:
    """Return the booking requests with a valid period, regardless of their other fields."""
    return _with_period(requests, CREATE_RESERVATION).filter("start_date <= end_date")


def get_new_periods(requested_periods: DataFrame, registry: Registry) -> Delta:
    """Return a delta inserting the missing date intervals, each with its earliest request id."""
    first_requests = requested_periods.groupBy(*PERIOD_KEY).agg(
        F.min("request_id").alias("inserted_by")
    )
    return Delta(
        first_requests.join(
            registry.rows(DATE_INTERVALS.name), list(PERIOD_KEY), "left_anti"
        )
    )


def change(registry: Registry, requests: DataFrame, forms: Sequence[Form]) -> Change:
    """Validate submissions of the given reservation forms and compute the table deltas.

    A booking also inserts its period and a crew row for the responsible sailor. A cancellation
    permanently deletes the crew and trips, but keeps the period.
    """
    parsed = []
    if CREATE_RESERVATION in forms:
        parsed.append(_validate_create_requests(requests, registry))
    if DELETE_RESERVATION in forms:
        parsed.append(parse_deletes(requests))
    existing = registry.rows("reservations")
    validated = validate_by_existence(
        union_all(parsed), existing, RESERVATION_KEY, "request_id"
    )

    reservation_delta = compute_net_delta(validated, RESERVATION_KEY, forms)
    deltas = {"reservations": reservation_delta}
    if DELETE_RESERVATION in forms:
        deltas["crew"] = deltas["trips"] = Delta(removed=reservation_delta.removed)
    if CREATE_RESERVATION in forms:
        deltas["crew"] = Delta(
            _build_responsible_crew_rows(reservation_delta, registry),
            reservation_delta.removed,
        )
        deltas["date_intervals"] = get_new_periods(
            accepted_inserts(validated), registry
        )
    else:
        for table in ("crew", "trips"):
            validated = with_removed_count(validated, registry, table, RESERVATION_KEY)
    return Change(validated, deltas)


def _with_period(requests: DataFrame, form: Form) -> DataFrame:
    has_empty_field = F.expr(any_empty(*form.fields))
    flagged = get_submissions(requests, form).withColumn(
        "has_empty_field", has_empty_field
    )
    return flagged.withColumns({name: convert(name, "date") for name in PERIOD_KEY})


def _validate_create_requests(requests: DataFrame, registry: Registry) -> DataFrame:
    seniors = (
        registry.rows("sailors").filter(IS_SENIOR).selectExpr("email AS responsible")
    )
    creates = stage(parse_creates(requests))
    flagged = flag_stored(creates, registry.rows("boats"), BOAT_KEY, "has_boat")
    flagged = flag_stored(
        flagged, seniors, ["responsible"], "is_senior", keys_from=creates
    )
    return flagged.withColumn("objection", first_violation(**CREATE_CHECKS))


def _build_responsible_crew_rows(booked: Delta, registry: Registry) -> DataFrame:
    """Build a crew row for each new reservation's responsible sailor, unless one still exists."""
    required_crew = booked.added.selectExpr(
        *RESERVATION_KEY, "responsible AS sailor", "true AS is_responsible"
    )
    existing_crew = matching(registry.records("crew"), required_crew, CREW_KEY)
    for cancelled_keys in booked.removed:
        existing_crew = anti_join(existing_crew, cancelled_keys, RESERVATION_KEY)
    return required_crew.join(existing_crew, list(CREW_KEY), "left_anti")
