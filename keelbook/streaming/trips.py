"""Streaming flows for trips. Results do not depend on arrival order or micro-batch boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelbook.operators.copies import deduplicate_by_key
from keelbook.operators.joins import matching, union_all
from keelbook.operators.periods import overlapping_pairs
from keelbook.operators.tiles import tiled_join
from keelbook.plans import trip_view
from keelbook.session import run_concurrently
from keelbook.sources.pruning import build_pushdown_filter
from keelbook.sources.registry import Registry
from keelbook.sources.schema import RESERVATION_KEY
from keelbook.sources.store import VersionedStore
from keelbook.sources.workspace import stage
from keelbook.streaming.flow import StreamingFlow, UpsertTable

TRIP_INFO = "trip_info"
OVERLAP_ALERTS = "overlap_alerts"
SEEN_TRIPS = "seen_trips"
RESERVATION_USAGE = UpsertTable("reservation_usage", RESERVATION_KEY)

# Trip columns required by the flows.
VIEW_COLUMNS = ("trip_id", *trip_view.TRIP_COLUMNS)
PERIOD_COLUMNS = ("trip_id", *RESERVATION_KEY, "takeoff", "arrival")


def build_trip_info_flow(
    trips: DataFrame, registry: Registry, store: VersionedStore
) -> StreamingFlow:
    """Build a flow that deduplicates trips and appends them to the materialised trip view."""
    staged_dimensions = run_concurrently(
        store.spark, stage, trip_view.dimensions(registry)
    )
    dimensions = trip_view.Dimensions(*staged_dimensions)
    new_trips = deduplicate_by_key(trips.select(*VIEW_COLUMNS), "trip_id")
    return StreamingFlow(
        new_trips,
        store,
        lambda batch: {TRIP_INFO: trip_view.enrich_trips(batch, dimensions)},
    )


def build_overlap_alert_flow(trips: DataFrame, store: VersionedStore) -> StreamingFlow:
    """Build a flow that writes an alert for each pair of conflicting trips in a reservation.

    The alert is written as soon as both trips have arrived. Previous trips are stored in a table
    rather than in per-reservation state, so that a skewed reservation with many trips is joined
    by day across many tasks.
    """

    def process_batch(batch: DataFrame) -> dict[str, DataFrame]:
        previous_trips = batch.limit(0)
        if SEEN_TRIPS in store:
            candidates = store.read(SEEN_TRIPS).filter(
                build_pushdown_filter(batch, "start_date")
            )
            previous_trips = stage(matching(candidates, batch, RESERVATION_KEY))
        sorted_batch = batch.sortWithinPartitions("start_date")
        return {
            OVERLAP_ALERTS: find_new_overlaps(batch, previous_trips),
            SEEN_TRIPS: sorted_batch,
        }

    return StreamingFlow(
        deduplicate_by_key(trips.select(*PERIOD_COLUMNS), "trip_id"),
        store,
        process_batch,
    )


def find_new_overlaps(new_trips: DataFrame, previous_trips: DataFrame) -> DataFrame:
    """Return pairs of trips that overlap or share a takeoff and include at least one new trip.

    Each pair appears once, with the lower id first.
    """
    all_trips = new_trips.unionByName(previous_trips)
    join_keys = [*RESERVATION_KEY, "takeoff"]
    candidates = union_all(
        [new_trips.withColumn("is_new", F.lit(True)), previous_trips]
    )
    same_takeoff = tiled_join(
        new_trips.selectExpr(*join_keys, "trip_id AS first_trip_id"),
        candidates.selectExpr(*join_keys, "trip_id AS second_trip_id", "is_new"),
        join_keys,
    ).filter("is_new IS NULL OR first_trip_id < second_trip_id")
    overlaps = union_all(
        overlapping_pairs(left, right, RESERVATION_KEY, "takeoff", "arrival")
        for left, right in ((new_trips, all_trips), (previous_trips, new_trips))
    )
    return union_all(
        pairs.selectExpr(
            "least(first_trip_id, second_trip_id) AS low_trip_id",
            "greatest(first_trip_id, second_trip_id) AS high_trip_id",
            *RESERVATION_KEY,
            f"'{alert}' AS alert",
        )
        for alert, pairs in (("same_takeoff", same_takeoff), ("overlap", overlaps))
    )


def build_reservation_usage_flow(
    reservations: DataFrame, trips: DataFrame, store: VersionedStore
) -> StreamingFlow:
    """Build a flow that tracks each reservation's trip count, first takeoff and last arrival.

    Both streams feed a single aggregation, so the state holds one row per reservation key. Trips
    that arrive before their reservation are aggregated in that state until it arrives.
    """
    bookings = reservations.withColumn("is_booked", F.lit(True))
    usage = (
        union_all(
            [bookings, deduplicate_by_key(trips.select(*PERIOD_COLUMNS), "trip_id")]
        )
        .groupBy(*RESERVATION_KEY)
        .agg(
            F.expr("max(responsible) AS responsible"),
            F.expr("count(trip_id) AS n_trips"),
            F.expr("min(takeoff) AS first_takeoff"),
            F.expr("max(arrival) AS last_arrival"),
            F.expr("bool_or(is_booked) AS is_booked"),
        )
    )
    booked_usage = usage.filter("is_booked").drop("is_booked")
    return StreamingFlow(booked_usage, store, keyed=[RESERVATION_USAGE])
