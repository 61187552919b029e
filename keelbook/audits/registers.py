"""Integrity checks for sailors, boats, locations and jurisdictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelbook.functions.geo import NAUTICAL_MILE_METRES
from keelbook.functions.rules import first_violation
from keelbook.functions.sailors import IS_JUNIOR, IS_SENIOR
from keelbook.operators.joins import matching, anti_join
from keelbook.operators.proximity import nearby_pairs
from keelbook.sources.registry import Registry

INTERNATIONAL_WATERS = "International Waters"

SUBTYPE_CHECKS = {
    "both": f"{IS_JUNIOR} AND {IS_SENIOR}",
    "neither": f"NOT {IS_JUNIOR} AND NOT {IS_SENIOR}",
}
JURISDICTION_CHECKS = {
    "has_country": f"jurisdiction_type = '{INTERNATIONAL_WATERS}' AND country_name IS NOT NULL",
    "lacks_country": f"jurisdiction_type != '{INTERNATIONAL_WATERS}' AND country_name IS NULL",
}


def sailors_without_one_subtype(registry: Registry) -> DataFrame:
    """Find sailors who are `both` junior and senior, or `neither`."""
    problem = first_violation(**SUBTYPE_CHECKS).alias("problem")
    return (
        registry.rows("sailors")
        .select("email", problem)
        .filter("problem IS NOT NULL")
        .distinct()
    )


def boats_over_class_limit(registry: Registry) -> DataFrame:
    """Find boats that exceed the maximum length for their class."""
    class_limits = registry.rows("boat_classes").withColumnRenamed(
        "class_name", "boat_class"
    )
    return (
        registry.rows("boats")
        .join(class_limits, "boat_class")
        .filter("boat_length > max_length")
        .select("country", "cni", "boat_class", "boat_length", "max_length")
        .distinct()
    )


def flags_without_location(registry: Registry) -> DataFrame:
    """Find countries that have registered boats but no location, with their boat counts."""
    unmatched_countries = anti_join(
        registry.rows("countries"), registry.rows("locations"), ["country_name"]
    )
    boats = registry.rows("boats").selectExpr("country AS country_name", "cni")
    affected_boats = matching(boats, unmatched_countries, ["country_name"]).distinct()
    return affected_boats.groupBy("country_name").agg(F.count("*").alias("n_boats"))


def find_close_location_pairs(
    registry: Registry, metres: float = NAUTICAL_MILE_METRES
) -> DataFrame:
    """Find pairs of locations that are less than `metres` apart."""
    return nearby_pairs(registry.rows("locations"), metres)


def misassigned_jurisdictions(registry: Registry) -> DataFrame:
    """International waters that have a country, and other waters that lack one."""
    problem = first_violation(**JURISDICTION_CHECKS).alias("problem")
    check_results = registry.rows("jurisdictions").select("jurisdiction_code", problem)
    return check_results.filter("problem IS NOT NULL")
