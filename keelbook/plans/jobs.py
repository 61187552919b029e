"""Entry points for the query jobs. Each reads the tables in `data_dir` and returns a DataFrame."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keelbook.functions.geo import NAUTICAL_MILE_METRES
from keelbook.opening import open_registry
from keelbook.plans import (
    estimates,
    fleet_usage,
    listings,
    lookups,
    networks,
    occupancy,
    sailing_records,
    trip_view,
)
from keelbook.plans.sailing_records import DEFAULT_COUNTRY
from keelbook.sources.store import VersionedStore


def trip_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the view of trips with their origin, destination, boat and the country of each."""
    return trip_view.register_view(open_registry(spark, data_dir))


def trip_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the origin and destination countries, boat and start date of every trip in the view."""
    return trip_view.trip_routes(trip_info(spark, data_dir))


def country_traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips and boats per country pair, with origin, destination and grand totals."""
    return trip_view.country_traffic_totals(
        trip_view.trip_info(open_registry(spark, data_dir))
    )


def boats_used_in_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names of boats with at least one trip."""
    return fleet_usage.boats_used_in_trips(open_registry(spark, data_dir))


def boats_idle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each boat's name once per reservation without a trip, or once if never reserved."""
    return fleet_usage.boats_idle_rows(open_registry(spark, data_dir))


def boats_never_sailed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the boats with no trips."""
    return fleet_usage.boats_never_sailed(open_registry(spark, data_dir))


def boats_by_flag_and_responsible(
    spark: SparkSession,
    data_dir: str,
    *,
    iso_code: str = fleet_usage.DEFAULT_ISO_CODE,
    surname_ending: str = fleet_usage.DEFAULT_SURNAME_ENDING,
) -> DataFrame:
    """List boat names, filtered by flag country and the responsible sailor's surname suffix."""
    registry = open_registry(spark, data_dir)
    return fleet_usage.boats_by_flag_and_responsible(registry, iso_code, surname_ending)


def skippers_without_class_certificate(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the skippers who sailed a boat class for which they hold no certificate."""
    return fleet_usage.skippers_without_class_certificate(
        open_registry(spark, data_dir)
    )


def fleet_usage_report(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Run the four fleet usage queries and overwrite the stored report with the results."""
    report = fleet_usage.report(open_registry(spark, data_dir))
    return _save_result(VersionedStore(spark, store_dir), "fleet_usage_report", report)


def countries_with_most_boats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the country with the most registered boats, including ties."""
    return sailing_records.countries_with_most_boats(open_registry(spark, data_dir))


def sailors_with_min_certificates(
    spark: SparkSession,
    data_dir: str,
    *,
    minimum: int = sailing_records.DEFAULT_MIN_CERTIFICATES,
) -> DataFrame:
    """Find the sailors who hold at least a given number of certificates."""
    return sailing_records.sailors_with_min_certificates(
        open_registry(spark, data_dir), minimum
    )


def skippers_covering_all_locations(
    spark: SparkSession, data_dir: str, *, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Find the sailors who have skippered a trip to or from every location in a country."""
    return sailing_records.skippers_covering_all_locations(
        open_registry(spark, data_dir), country
    )


def skipper_country_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visited and total locations for each skipper and country."""
    return sailing_records.skipper_country_coverage(open_registry(spark, data_dir))


def sailors_with_most_tripless_reservations(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Find the sailors authorised on the most reservations without a trip."""
    return sailing_records.sailors_with_most_tripless_reservations(
        open_registry(spark, data_dir)
    )


def longest_total_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the skipper and reservation pairs with the longest total trip duration."""
    longest = sailing_records.longest_total_trip_duration(
        open_registry(spark, data_dir)
    )
    return longest.withColumnsRenamed(
        {
            "start_date": "reservation_start_date",
            "end_date": "reservation_end_date",
            "country": "boat_country",
        }
    )


def sailing_records_report(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Run the five sailing record queries and overwrite the stored report with the results."""
    report = sailing_records.report(open_registry(spark, data_dir))
    return _save_result(
        VersionedStore(spark, store_dir), "sailing_records_report", report
    )


def list_sailors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all sailors with their type, sorted by name."""
    return listings.list_sailors(open_registry(spark, data_dir))


def list_seniors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sailors who may be responsible for a reservation, with labels, sorted by name."""
    return listings.list_seniors(open_registry(spark, data_dir))


def list_boats(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all boats in sorted order, each with its selection key and display label."""
    return listings.list_boats(open_registry(spark, data_dir))


def list_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all locations in sorted order, each with its selection key and display label."""
    return listings.list_locations(open_registry(spark, data_dir))


def list_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all reservations, newest first, with boat, responsible sailor, key and label."""
    return listings.list_reservations(open_registry(spark, data_dir))


def latest_reservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest listed reservation, which the web pages select by default."""
    return listings.latest_reservation(open_registry(spark, data_dir))


def reservation_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every reservation's authorised sailors with their type, sorted by name."""
    return lookups.reservation_crew(open_registry(spark, data_dir))


def eligible_skippers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the eligible skippers for each reservation, sorted by name."""
    return lookups.eligible_skippers(open_registry(spark, data_dir))


def reservation_responsible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the responsible sailor of every reservation."""
    return lookups.reservation_responsible(open_registry(spark, data_dir))


def crew_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the authorised sailors of every reservation."""
    return lookups.crew_size(open_registry(spark, data_dir))


def reservation_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every reservation's trips, latest first, with skipper name, origin and destination."""
    return lookups.reservation_trips(open_registry(spark, data_dir))


def crew_candidates(
    spark: SparkSession, data_dir: str, *, reservation: Sequence | None = None
) -> DataFrame:
    """List the sailors who can still be added to a reservation (the latest by default)."""
    return lookups.crew_candidates(open_registry(spark, data_dir), reservation)


def skipper_is_authorised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each skipper proposed on the trips page is in the reservation's crew."""
    registry = open_registry(spark, data_dir)
    return lookups.skipper_is_authorised(registry, lookups.proposed_skippers(registry))


def reservation_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the responsible sailor and crew size for each authorisation page view."""
    return lookups.reservation_lookups(open_registry(spark, data_dir))


def sailor_peak_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sailor's peak number of concurrent reservations and the date it first occurs."""
    return occupancy.sailor_peak_bookings(open_registry(spark, data_dir))


def boat_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days reserved, sailed, and reserved but unused, for each boat and year."""
    return occupancy.boat_utilisation(open_registry(spark, data_dir))


def boats_at_sea_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boats at sea, takeoffs and arrivals per flag country and day."""
    return occupancy.boats_at_sea_daily(open_registry(spark, data_dir))


def boat_position_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose origin differs from the destination of the boat's previous trip."""
    return occupancy.boat_position_breaks(open_registry(spark, data_dir))


def crew_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sailors into connected components based on shared crew membership."""
    return networks.crew_communities(open_registry(spark, data_dir))


def location_merge_groups(
    spark: SparkSession, data_dir: str, *, metres: float = NAUTICAL_MILE_METRES
) -> DataFrame:
    """Cluster nearby locations transitively and pick a canonical location for each cluster."""
    return networks.location_merge_groups(open_registry(spark, data_dir), metres)


def location_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score locations by their PageRank in the trip graph."""
    return networks.location_rank(open_registry(spark, data_dir))


def fewest_legs_from_country(
    spark: SparkSession, data_dir: str, *, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Compute the shortest path length, in trip legs, from a country's ports to each location."""
    return networks.fewest_legs_from_country(open_registry(spark, data_dir), country)


def approx_active_sailors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of authorised sailors per flag country, by year and overall."""
    return estimates.approx_active_sailors(open_registry(spark, data_dir))


def approx_trip_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of trip distance for each boat class."""
    return estimates.approx_trip_distance_quantiles(open_registry(spark, data_dir))


def approx_frequent_routes(
    spark: SparkSession, data_dir: str, *, share: float = estimates.DEFAULT_ROUTE_SHARE
) -> DataFrame:
    """Find the routes that account for at least a given share of all trips (0.001 by default)."""
    return estimates.frequent_routes(open_registry(spark, data_dir), share)


def _save_result(store: VersionedStore, name: str, df: DataFrame) -> DataFrame:
    store.commit(replace={name: df}, partition_by={name: "section"})
    return store.read(name)
