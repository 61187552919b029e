"""The 13-table model whose records use natural keys: names, emails, coordinates and dates."""

from pyspark.sql import DataFrame

from keelbook.functions.sailors import IS_JUNIOR, IS_SENIOR
from keelbook.loads.rebuild import (
    Model,
    ModelTable,
    ParentReference,
    extract_source,
    extract_source_in_place,
)
from keelbook.operators.ordering import repartition_unless_skewed
from keelbook.operators.periods import overlapping_periods
from keelbook.sources import schema
from keelbook.sources.registry import Registry
from keelbook.sources.schema import (
    BOAT_KEY,
    DESTINATION,
    ORIGIN,
    POINT,
    RESERVATION_KEY,
)

NAMESPACE = "natural_key_model"

_RESERVATION = ParentReference(
    "reservation", dict(zip(RESERVATION_KEY, RESERVATION_KEY))
)
_TRIP_VALUES = ("arrival", "insurance", *ORIGIN, *DESTINATION, "skipper")


def _subtype_table(name: str, condition: str) -> ModelTable:
    return ModelTable(
        name,
        lambda registry: registry.rows("sailors")
        .filter(condition)
        .select("email")
        .distinct(),
        columns=["email"],
        parents={"sailor": ParentReference("sailor", {"email": "email"})},
    )


def _certificate_countries(registry: Registry) -> DataFrame:
    inline_sql = "inline(array_distinct(array_compact(valid_for)))"
    certificates = registry.rows("certificates").select("certificate_id", "valid_for")
    return (
        repartition_unless_skewed(certificates, ["certificate_id"])
        .distinct()
        .selectExpr("certificate_id", inline_sql)
    )


def _distinct_periods(registry: Registry, reservations: DataFrame) -> DataFrame:
    return reservations.select("start_date", "end_date").distinct()


def _find_overlapping_trips(registry: Registry) -> DataFrame:
    return overlapping_periods(
        registry.rows("trips"), RESERVATION_KEY, "takeoff", "arrival"
    )


_TABLES = (
    ModelTable(
        "country",
        extract_source("countries"),
        columns=["iso_code", "flag", "country_name AS name"],
        required=["iso_code", "flag"],
        widths=schema.COUNTRIES.widths,
        unique=[["iso_code"]],
    ),
    ModelTable(
        "location",
        extract_source("locations"),
        columns=[*POINT, "location_name AS name", "country_name"],
        required=["location_name", "country_name"],
        widths=schema.LOCATIONS.widths,
        parents={"country": ParentReference("country", {"country_name": "name"})},
    ),
    ModelTable(
        "sailor",
        extract_source("sailors"),
        columns=["firstname", "surname", "email"],
        required=["firstname", "surname"],
        widths=schema.SAILORS.widths,
        checks={"one_subtype": f"{IS_JUNIOR} != {IS_SENIOR}"},
    ),
    _subtype_table("junior", IS_JUNIOR),
    _subtype_table("senior", IS_SENIOR),
    ModelTable(
        "boat_class",
        extract_source("boat_classes"),
        columns=["class_name AS name", "max_length"],
        required=["max_length"],
        widths=schema.BOAT_CLASSES.widths,
    ),
    ModelTable(
        "sailing_certificate",
        extract_source(
            "certificates", "sailor", "boat_class", "issue_date", "expiry_date"
        ),
        columns=["issue_date", "expiry_date", "sailor", "boat_class"],
        required=["boat_class", "expiry_date"],
        widths=schema.CERTIFICATES.widths,
        unique=[["sailor", "issue_date"]],
        parents={
            "sailor": ParentReference("sailor", {"sailor": "email"}),
            "boat_class": ParentReference("boat_class", {"boat_class": "name"}),
        },
        link_columns=["certificate_id"],
    ),
    ModelTable(
        "valid_for",
        _certificate_countries,
        columns=["country_name", "max_length", "sailor", "issue_date"],
        required=["country_name", "max_length"],
        widths={"country_name": schema.COUNTRIES.widths["country_name"]},
        unique=[["certificate_id", "country_name"]],
        parents={
            "certificate": ParentReference(
                "sailing_certificate",
                on={"certificate_id": "certificate_id"},
                takes={"sailor": "sailor", "issue_date": "issue_date"},
            ),
            "country": ParentReference("country", {"country_name": "name"}),
        },
    ),
    ModelTable(
        "boat",
        extract_source(
            "boats", "boat_name", "boat_class", "boat_length", "year_of_registr"
        ),
        columns=[
            "country",
            "year_of_registr AS year",
            "cni",
            "boat_name AS name",
            "boat_length AS length",
            "boat_class",
        ],
        required=["boat_name", "boat_class", "boat_length", "year_of_registr"],
        widths={
            name: width
            for name, width in schema.BOATS.widths.items()
            if name != "picture_url"
        },
        parents={
            "country": ParentReference("country", {"country": "name"}),
            "boat_class": ParentReference("boat_class", {"boat_class": "name"}),
        },
    ),
    ModelTable(
        "date_interval",
        _distinct_periods,
        columns=["start_date", "end_date"],
        after=["reservation"],
    ),
    ModelTable(
        "reservation",
        extract_source_in_place("reservations"),
        columns=[*RESERVATION_KEY, "responsible"],
        required=["responsible"],
        widths=schema.RESERVATIONS.widths,
        parents={
            "boat": ParentReference("boat", dict(zip(BOAT_KEY, BOAT_KEY))),
            "senior": ParentReference("senior", {"responsible": "email"}),
        },
        in_place=True,
        keys_from="reservations",
    ),
    ModelTable(
        "authorised",
        extract_source_in_place("crew", "sailor"),
        columns=["start_date", "end_date", "country AS boat_country", "cni", "sailor"],
        widths=schema.CREW.widths,
        parents={
            "reservation": _RESERVATION,
            "sailor": ParentReference("sailor", {"sailor": "email"}),
        },
        in_place=True,
        keys_from="crew",
    ),
    ModelTable(
        "trip",
        extract_source_in_place("trips", *RESERVATION_KEY, "takeoff", *_TRIP_VALUES),
        columns=[
            "takeoff",
            *_TRIP_VALUES,
            "start_date AS reservation_start_date",
            "end_date AS reservation_end_date",
            "country AS boat_country",
            "cni",
        ],
        required=_TRIP_VALUES,
        widths=schema.TRIPS.widths,
        flags={"is_overlapping": _find_overlapping_trips},
        checks={
            "takeoff_from_start": "takeoff >= start_date",
            "no_overlap": "NOT is_overlapping",
        },
        unique=[[*RESERVATION_KEY, "takeoff"]],
        parents={
            "reservation": _RESERVATION,
            "skipper": ParentReference("sailor", {"skipper": "email"}),
            "origin": ParentReference("location", dict(zip(ORIGIN, POINT))),
            "destination": ParentReference("location", dict(zip(DESTINATION, POINT))),
        },
        link_columns=["trip_id"],
        in_place=True,
        keys_from="trips",
    ),
)

_EXTRACT_QUERIES = {
    "countries": "SELECT *, name AS country_name FROM {country}",
    "boat_classes": "SELECT *, name AS class_name FROM {boat_class}",
    "locations": "SELECT *, name AS location_name FROM {location}",
    "sailors": """
        SELECT s.*, array(if(j.email IS NULL, 'Senior', 'Junior')) AS subtypes
        FROM {sailor} s LEFT JOIN {junior} j ON j.email = s.email""",
    "boats": """
        SELECT *, name AS boat_name, length AS boat_length, year AS year_of_registr FROM {boat}""",
    "certificates": """
        SELECT * FROM {sailing_certificate} LEFT JOIN (
            SELECT sailor, issue_date,
                sort_array(collect_list(struct(country_name, max_length))) AS valid_for
            FROM {valid_for} GROUP BY ALL
        ) USING (sailor, issue_date)""",
    "reservations": "SELECT * FROM {reservation}",
    "crew": """
        SELECT *, sailor = responsible AS is_responsible
        FROM (SELECT *, boat_country AS country FROM {authorised})
        JOIN {reservation} USING (start_date, end_date, country, cni)""",
    "trips": """
        SELECT *, reservation_start_date AS start_date, reservation_end_date AS end_date,
            boat_country AS country
        FROM {trip}""",
}

# Every loaded trip references an existing boat, so no join to the boat table is needed.
_TRIP_INFO_SQL = """
    WITH ports AS (
        SELECT l.*, c.iso_code
        FROM {namespace}.location l JOIN {namespace}.country c ON c.name = l.country_name
    )
    SELECT origin.iso_code AS country_iso_origin, origin.country_name AS country_name_origin,
        dest.iso_code AS country_iso_dest, dest.country_name AS country_name_dest,
        origin.name AS loc_name_origin, dest.name AS loc_name_dest, cni AS cni_boat,
        home.iso_code AS country_iso_boat, boat_country AS country_name_boat,
        takeoff AS trip_start_date
    FROM {namespace}.trip
    JOIN {namespace}.country home ON home.name = boat_country
    JOIN ports origin ON origin.latitude = from_latitude AND origin.longitude = from_longitude
    JOIN ports dest ON dest.latitude = to_latitude AND dest.longitude = to_longitude"""

MODEL = Model(NAMESPACE, _TABLES, _EXTRACT_QUERIES, views={"trip_info": _TRIP_INFO_SQL})
