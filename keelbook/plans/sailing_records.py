"""Sailing record queries: largest fleets, longest trip durations and location coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelbook.operators.joins import matching, per_key, union_all
from keelbook.operators.relational import relational_divide, top_with_ties
from keelbook.operators.sparse import sparse_anti_join
from keelbook.sources.registry import Registry
from keelbook.sources.schema import DESTINATION, ORIGIN, POINT, RESERVATION_KEY
from keelbook.sources.workspace import stage

DEFAULT_COUNTRY = "Portugal"
DEFAULT_MIN_CERTIFICATES = 2


def countries_with_most_boats(registry: Registry) -> DataFrame:
    """Return the country with the most registered boats, including ties."""
    boat_counts = registry.records("boats").groupBy("country").count()
    return top_with_ties(boat_counts, "count").select("country")


def sailors_with_min_certificates(
    registry: Registry, minimum: int = DEFAULT_MIN_CERTIFICATES
) -> DataFrame:
    """Return sailors with at least `minimum` certificates, regardless of class or expiry."""
    certificate_counts = (
        registry.records("certificates", "sailor").groupBy("sailor").count()
    )
    return certificate_counts.filter(F.col("count") >= minimum).select("sailor")


def skippers_covering_all_locations(
    registry: Registry, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Return sailors who skippered a trip to or from every location in `country`.

    If the country has no locations, all sailors are returned.
    """
    ports = registry.rows("locations").filter(F.col("country_name") == country)
    visits = _visits(registry).withColumnRenamed("skipper", "email")
    return relational_divide(
        registry.rows("sailors"), visits, ports, subject="email", item=POINT
    )


def skipper_country_coverage(registry: Registry) -> DataFrame:
    """Count visited and total locations for each skipper and each country they have visited."""
    ports = registry.records("locations", "country_name")
    visited = _visits(registry).distinct().join(ports, list(POINT))
    counts = visited.groupBy("skipper", "country_name").agg(
        F.count("*").alias("n_visited")
    )
    totals = per_key(ports, ["country_name"], F.count("*").alias("n_locations"))
    sailors = registry.rows("sailors").selectExpr("email AS skipper")
    return matching(
        counts.join(totals, "country_name"), sailors, ["skipper"]
    ).selectExpr(
        "skipper",
        "country_name",
        "n_visited",
        "n_locations",
        "n_visited = n_locations AS is_complete",
    )


def sailors_with_most_tripless_reservations(registry: Registry) -> DataFrame:
    """Return the sailor authorised on the most reservations without a trip, including ties."""
    tripless_crew = sparse_anti_join(
        registry.rows("crew"), registry.rows("trips"), RESERVATION_KEY
    )
    counts = (
        tripless_crew.select(*RESERVATION_KEY, "sailor")
        .distinct()
        .groupBy("sailor")
        .count()
    )
    return top_with_ties(stage(counts), "count").select("sailor")


def longest_total_trip_duration(registry: Registry) -> DataFrame:
    """Return the skipper and reservation pair with the most total trip days, including ties."""
    trips = registry.records("trips", "skipper", *RESERVATION_KEY, "takeoff", "arrival")
    totals = (
        trips.filter("skipper IS NOT NULL AND arrival IS NOT NULL")
        .groupBy("skipper", *RESERVATION_KEY)
        .agg(F.expr("sum(datediff(arrival, takeoff)) AS total_duration"))
    )
    return top_with_ties(totals, "total_duration")


def report(registry: Registry) -> DataFrame:
    """Combine the five sailing record queries into one report with `section` and `subject` columns.

    Only the `longest_duration` section populates the reservation key and `total_duration`.
    """
    queries = {
        "most_boats": countries_with_most_boats,
        "two_certificates": sailors_with_min_certificates,
        "all_locations": skippers_covering_all_locations,
        "most_tripless": sailors_with_most_tripless_reservations,
        "longest_duration": longest_total_trip_duration,
    }
    section_dfs = []
    for section, query in queries.items():
        df = query(registry)
        subject_col, *detail_cols = df.columns
        tagged = df.selectExpr(
            f"'{section}' AS section", f"{subject_col} AS subject", *detail_cols
        )
        section_dfs.append(tagged)
    return union_all(section_dfs)


def _visits(registry: Registry) -> DataFrame:
    """Unpivot each trip's origin and destination into skipper rows, so one equi-join finds both."""
    stack_expr = (
        f"stack(2, {', '.join((*ORIGIN, *DESTINATION))}) AS (latitude, longitude)"
    )
    return registry.rows("trips").selectExpr("skipper", stack_expr)
