"""Denormalised view of trips with their origin, destination, boat and the country of each."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelbook.sources.registry import Registry
from keelbook.sources.schema import BOAT_KEY, DESTINATION, ORIGIN, POINT

VIEW_NAME = "trip_info"
TRIP_COLUMNS = (*BOAT_KEY, *ORIGIN, *DESTINATION, "takeoff")

# SQL definition of the same view, for persisting in a store. Stored tables have no duplicates.
STORED_TABLES = ("trips", "locations", "boats", "countries")
STORED_SQL = """
    WITH ports AS (SELECT * FROM locations JOIN countries USING (country_name)),
    fleet AS (
        SELECT country AS boat_country, cni, iso_code
        FROM boats JOIN countries ON country_name = country
    )
    SELECT origin.iso_code AS country_iso_origin, origin.country_name AS country_name_origin,
        dest.iso_code AS country_iso_dest, dest.country_name AS country_name_dest,
        origin.location_name AS loc_name_origin, dest.location_name AS loc_name_dest,
        cni AS cni_boat, fleet.iso_code AS country_iso_boat, boat_country AS country_name_boat,
        takeoff AS trip_start_date
    FROM trips
    JOIN fleet USING (boat_country, cni)
    JOIN ports origin ON origin.latitude = from_latitude AND origin.longitude = from_longitude
    JOIN ports dest ON dest.latitude = to_latitude AND dest.longitude = to_longitude"""


class Dimensions(NamedTuple):
    """Deduplicated locations and boats that have a known country, with that country's ISO code."""

    ports: DataFrame
    boats: DataFrame


def dimensions(registry: Registry) -> Dimensions:
    """Join countries to the smaller dimension tables first, so trips need three joins, not six."""
    countries = registry.records("countries", "iso_code")
    ports = registry.records("locations", "*").join(countries, "country_name")
    boats = registry.rows("boats").join(
        countries.toDF("country", "country_iso_boat"), "country"
    )
    return Dimensions(
        ports.select(*POINT, "iso_code", "country_name", "location_name"),
        boats.select(*BOAT_KEY, "country_iso_boat").distinct(),
    )


def enrich_trips(trips: DataFrame, dims: Dimensions) -> DataFrame:
    """Inner-join trips to the dimension tables and return `trip_id` plus the view's columns."""

    def alias_ports(point_cols: tuple[str, str], role: str) -> DataFrame:
        aliases = (f"country_iso_{role}", f"country_name_{role}", f"loc_name_{role}")
        return dims.ports.toDF(*point_cols, *aliases)

    return (
        trips.join(dims.boats, list(BOAT_KEY))
        .join(alias_ports(ORIGIN, "origin"), list(ORIGIN))
        .join(alias_ports(DESTINATION, "dest"), list(DESTINATION))
        .selectExpr(
            "trip_id",
            "country_iso_origin",
            "country_name_origin",
            "country_iso_dest",
            "country_name_dest",
            "loc_name_origin",
            "loc_name_dest",
            "cni AS cni_boat",
            "country_iso_boat",
            "country AS country_name_boat",
            "takeoff AS trip_start_date",
        )
    )


def trip_info(registry: Registry) -> DataFrame:
    """Return one row per trip that matches all dimensions, even if trips yield identical rows."""
    return enrich_trips(
        registry.records("trips", *TRIP_COLUMNS), dimensions(registry)
    ).drop("trip_id")


def register_view(registry: Registry) -> DataFrame:
    """Create or replace the `trip_info` temporary view and return its DataFrame."""
    view = trip_info(registry)
    view.createOrReplaceTempView(VIEW_NAME)
    return view


def trip_routes(view: DataFrame) -> DataFrame:
    """Select the origin and destination countries, boat and start date, keeping duplicates."""
    return view.select(
        "country_name_origin", "country_name_dest", "cni_boat", "trip_start_date"
    )


def country_traffic_totals(view: DataFrame) -> DataFrame:
    """Count trips, boats and foreign-flag trips by country pair, origin, destination and overall.

    Trips are pre-aggregated per boat and country pair, so the cube expands only those counts
    across its four grouping levels.
    """
    group_cols = ("country_name_origin", "country_name_dest")
    is_foreign = "country_name_boat NOT IN (country_name_origin, country_name_dest)"
    per_boat = view.groupBy(*group_cols, "country_name_boat", "cni_boat").agg(
        F.expr("count(*) AS n_trips"),
        F.expr(f"count_if({is_foreign}) AS n_foreign_flag"),
    )
    totals = per_boat.cube(*group_cols).agg(
        F.expr(
            "array('pair', 'origin', 'destination', 'all')[int(grouping_id())] AS level"
        ),
        F.expr("sum(n_trips) AS n_trips"),
        F.expr("count(DISTINCT country_name_boat, cni_boat) AS n_boats"),
        F.expr("sum(n_foreign_flag) AS n_foreign_flag"),
    )
    return totals.select("level", *group_cols, "n_trips", "n_boats", "n_foreign_flag")
