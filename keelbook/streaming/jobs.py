"""Entry points that run a streaming flow over the tables in `data_dir` and return its output.

Given the `store_dir` of a previous run, a job resumes that run and processes only the data added
since. See `feeds.BatchLimits` for `n_batches` and `max_batch_bytes`, and `StreamingFlow.start` for
`state_partitions`. For a live source, build the flow on `feeds.read_file_stream` or any other
stream, and call its `start` method.
"""

from pyspark.sql import DataFrame, SparkSession

from keelbook.sources.registry import Registry
from keelbook.sources.schema import LOAD_ROWS, RESERVATIONS
from keelbook.sources.store import VersionedStore
from keelbook.streaming import locations, requests, trips
from keelbook.streaming.feeds import (
    DEFAULT_BATCH_BYTES,
    DEFAULT_BATCHES,
    Backfill,
    BatchLimits,
    run_to_completion,
)


def stream_trip_info(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
    max_batch_bytes: int = DEFAULT_BATCH_BYTES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Incrementally update the materialised trip view as trips arrive."""
    store = VersionedStore(spark, store_dir)
    limits = BatchLimits(n_batches, max_batch_bytes)
    feed = Backfill(data_dir, "trips", trips.VIEW_COLUMNS, store, limits)
    flow = trips.build_trip_info_flow(
        feed.stream, Registry.read(spark, data_dir), store
    )
    run_to_completion(flow, [feed], state_partitions)
    return store.read(trips.TRIP_INFO)


def stream_overlap_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
    max_batch_bytes: int = DEFAULT_BATCH_BYTES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Emit an alert when an incoming trip conflicts with another trip in the same reservation."""
    store = VersionedStore(spark, store_dir)
    limits = BatchLimits(n_batches, max_batch_bytes)
    feed = Backfill(data_dir, "trips", trips.PERIOD_COLUMNS, store, limits)
    run_to_completion(
        trips.build_overlap_alert_flow(feed.stream, store), [feed], state_partitions
    )
    return store.read(trips.OVERLAP_ALERTS)


def stream_reservation_usage(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
    max_batch_bytes: int = DEFAULT_BATCH_BYTES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Combine the reservation and trip streams to track which reservations have been used."""
    store = VersionedStore(spark, store_dir)
    limits = BatchLimits(n_batches, max_batch_bytes)
    reservation_feed = Backfill(
        data_dir, "reservations", RESERVATIONS.columns, store, limits
    )
    trip_feed = Backfill(data_dir, "trips", trips.PERIOD_COLUMNS, store, limits)
    flow = trips.build_reservation_usage_flow(
        reservation_feed.stream, trip_feed.stream, store
    )
    run_to_completion(flow, [reservation_feed, trip_feed], state_partitions)
    return trips.RESERVATION_USAGE.read(store)


def stream_request_traffic(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
    max_batch_bytes: int = DEFAULT_BATCH_BYTES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain hourly counts of page views, change requests and unknown actions."""
    store = VersionedStore(spark, store_dir)
    limits = BatchLimits(n_batches, max_batch_bytes)
    feed = Backfill(data_dir, "form_requests", requests.TRAFFIC_COLUMNS, store, limits)
    run_to_completion(
        requests.build_request_traffic_flow(feed.stream, store),
        [feed],
        state_partitions,
    )
    return requests.REQUEST_TRAFFIC.read(store)


def stream_sailor_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
    max_batch_bytes: int = DEFAULT_BATCH_BYTES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Apply incoming form requests to the sailor register and return the changed records."""
    store = VersionedStore(spark, store_dir)
    limits = BatchLimits(n_batches, max_batch_bytes)
    feed = Backfill(
        data_dir, "form_requests", requests.SAILOR_COLUMNS, store, limits, "request_id"
    )
    flow = requests.build_sailor_change_flow(
        feed.stream, Registry.read(spark, data_dir), store
    )
    run_to_completion(flow, [feed], state_partitions)
    return requests.read_sailor_changes(store)


def stream_crew_authorisations(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
    max_batch_bytes: int = DEFAULT_BATCH_BYTES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Validate incoming requests to join a crew and insert each new authorisation once."""
    store = VersionedStore(spark, store_dir)
    limits = BatchLimits(n_batches, max_batch_bytes)
    feed = Backfill(data_dir, "form_requests", requests.CREW_COLUMNS, store, limits)
    flow = requests.build_crew_authorisation_flow(
        feed.stream, Registry.read(spark, data_dir), store
    )
    run_to_completion(flow, [feed], state_partitions)
    return requests.read_crew_authorisations(store)


def stream_location_loads(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
    max_batch_bytes: int = DEFAULT_BATCH_BYTES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Load incoming raw location rows into the typed table and quarantine invalid rows."""
    store = VersionedStore(spark, store_dir)
    limits = BatchLimits(n_batches, max_batch_bytes)
    feed = Backfill(data_dir, "load_rows", LOAD_ROWS.columns, store, limits)
    flow = locations.build_location_load_flow(
        feed.stream, Registry.read(spark, data_dir), store
    )
    run_to_completion(flow, [feed], state_partitions)
    return locations.LOADED_LOCATIONS.read(store)
