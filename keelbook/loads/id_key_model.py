"""The twelve-table model keyed by surrogate ids, ISO codes and registration numbers.

Ids are unique within one load and are generated without a sort. Sailor, location and reservation
ids are hashes of their natural keys, so crews and trips can derive them without a join. On a hash
collision, records get generated ids instead, which child tables read from the persisted parent
table so that a task retry cannot break referential integrity. Coordinates and certificate
timestamps keep the precision of the extracts, so distinct values never become duplicates.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from keelbook.functions.sailors import IS_JUNIOR, IS_SENIOR
from keelbook.loads.rebuild import (
    Model,
    ModelTable,
    ParentReference,
    extract_source,
    extract_source_in_place,
    usual_id,
)
from keelbook.operators.ordering import repartition_unless_skewed
from keelbook.sources import schema
from keelbook.sources.registry import Registry
from keelbook.sources.schema import (
    BOAT_KEY,
    DESTINATION,
    ORIGIN,
    POINT,
    RESERVATION_KEY,
)

NAMESPACE = "id_key_model"

_NEW_ID = "monotonically_increasing_id() + 1"
_SURROGATE_KEY_SQL = f"if(_n_alike = 1, _usual_id, {_NEW_ID})"
_TRIP_VALUES = ("arrival", "insurance", *ORIGIN, *DESTINATION, "skipper")

_BOAT_CLASS = ParentReference("boat_class", {"boat_class": "class_name"})
_SAILOR = ParentReference(
    "sailor", {"sailor": "email"}, takes={"sailor_id": "sailor_id"}
)
_JURISDICTION = ParentReference(
    "jurisdiction",
    on={"jurisdiction_code": "jurisdiction_code"},
    takes={"jurisdict_id": "jurisdict_id"},
)
_RESERVATION = ParentReference(
    "reservation",
    on=dict(zip(RESERVATION_KEY, ("start_date", "end_date", "country", "boat_cni"))),
    takes={"reservation_id": "reservation_id"},
)


def _country_reference(column: str, optional: bool = False) -> ParentReference:
    return ParentReference(
        "country", {column: "name"}, takes={"iso_code": "iso_code"}, optional=optional
    )


def _location(point_columns: tuple[str, str], id_column: str) -> ParentReference:
    return ParentReference(
        "location", dict(zip(point_columns, POINT)), takes={id_column: "location_id"}
    )


def _source_with_ids(name: str, *columns: str) -> Callable[[Registry], DataFrame]:
    """Build a source that deduplicates an extract and adds `_SURROGATE_KEY_SQL` inputs in one shuffle."""

    def read_source(registry: Registry) -> DataFrame:
        hash_id_expr = f"{usual_id(schema.TABLES[name].key)} AS _usual_id"
        hashed_df = registry.rows(name).selectExpr(*(columns or "*"), hash_id_expr)
        deduped_df = repartition_unless_skewed(hashed_df, ["_usual_id"]).distinct()
        return deduped_df.selectExpr(
            "*", "count(*) OVER (PARTITION BY _usual_id) AS _n_alike"
        )

    return read_source


def _distinct_lists(registry: Registry, name: str, column: str) -> DataFrame:
    """Return the distinct key and array pairs, partitioned for the join with the parent table."""
    key_columns = schema.TABLES[name].key
    return repartition_unless_skewed(
        registry.rows(name).select(*key_columns, column), key_columns
    ).distinct()


def _explode_crossings(registry: Registry) -> DataFrame:
    explode_expr = "posexplode(crosses) AS (place, jurisdiction_code)"
    return (
        _distinct_lists(registry, "trips", "crosses")
        .selectExpr("trip_id", explode_expr)
        .selectExpr("trip_id", "place + 1 AS sequence_no", "jurisdiction_code")
    )


def _explode_certificate_jurisdictions(registry: Registry) -> DataFrame:
    explode_expr = "explode(array_distinct(valid_in)) AS jurisdiction_code"
    return _distinct_lists(registry, "certificates", "valid_in").selectExpr(
        "certificate_id", explode_expr
    )


_TABLES = (
    ModelTable(
        "country",
        extract_source("countries"),
        columns=["iso_code", "country_name AS name", "flag"],
        required=["iso_code", "flag"],
        widths={"country_name": 70, "iso_code": 3, "flag": 200},
        unique=[["iso_code"], ["flag"]],
    ),
    ModelTable(
        "boat_class",
        extract_source("boat_classes"),
        columns=["class_name", "CAST(max_length AS decimal(6,2)) AS max_length"],
        required=["max_length"],
        widths={"class_name": 30},
        checks=schema.BOAT_CLASSES.checks,
    ),
    ModelTable(
        "boat",
        extract_source("boats"),
        columns=[
            "cni",
            "boat_name AS name",
            "CAST(boat_length AS decimal(6,2)) AS length",
            "year_of_registr",
            "boat_class AS class_name",
            "iso_code AS flag_iso_code",
            "picture_url",
        ],
        required=["boat_name", "boat_class", "boat_length", "year_of_registr"],
        widths={"cni": 40, "boat_name": 80, "picture_url": 300},
        checks=schema.BOATS.checks,
        unique=[["cni"]],
        parents={"country": _country_reference("country"), "boat_class": _BOAT_CLASS},
        link_columns=["country"],
    ),
    ModelTable(
        "sailor",
        _source_with_ids("sailors"),
        columns=[
            f"{_SURROGATE_KEY_SQL} AS sailor_id",
            "firstname AS first_name",
            "surname",
            "email",
            f"if({IS_JUNIOR}, 'Junior', 'Senior') AS category",
        ],
        required=["firstname", "surname"],
        widths={"email": 254, "firstname": 80, "surname": 80},
        checks={"one_subtype": f"{IS_JUNIOR} != {IS_SENIOR}"},
    ),
    ModelTable(
        "location",
        _source_with_ids("locations"),
        columns=[
            f"{_SURROGATE_KEY_SQL} AS location_id",
            "location_name AS name",
            *POINT,
            "iso_code",
        ],
        required=["location_name", "country_name"],
        widths={"location_name": 80},
        parents={"country": _country_reference("country_name")},
    ),
    ModelTable(
        "jurisdiction",
        extract_source("jurisdictions"),
        columns=[
            f"{_NEW_ID} AS jurisdict_id",
            "jurisdiction_name AS name",
            "jurisdiction_type AS type",
            "iso_code",
        ],
        required=["jurisdiction_name", "jurisdiction_type"],
        widths={"jurisdiction_name": 80, "jurisdiction_type": 30},
        parents={"country": _country_reference("country_name", optional=True)},
        link_columns=["jurisdiction_code"],
    ),
    ModelTable(
        "reservation",
        _source_with_ids("reservations", *RESERVATION_KEY),
        columns=[
            f"{_SURROGATE_KEY_SQL} AS reservation_id",
            "cni AS boat_cni",
            "start_date",
            "end_date",
        ],
        checks=schema.RESERVATIONS.checks,
        parents={"boat": ParentReference("boat", dict(zip(BOAT_KEY, BOAT_KEY)))},
        link_columns=["country"],
    ),
    ModelTable(
        "participates",
        extract_source_in_place("crew"),
        columns=["reservation_id", "sailor_id", "is_responsible"],
        required=["is_responsible"],
        parents={"reservation": _RESERVATION, "sailor": _SAILOR},
        in_place=True,
        keys_from="crew",
    ),
    ModelTable(
        "trip",
        extract_source_in_place("trips", *RESERVATION_KEY, "takeoff", *_TRIP_VALUES),
        columns=[
            *(
                "trip_id",
                "reservation_id",
                "skipper_id",
                "start_location",
                "end_location",
            ),
            "takeoff AS takeoff_date",
            "arrival AS arrival_date",
            "insurance AS insurance_ref",
        ],
        required=_TRIP_VALUES,
        widths={"insurance": 60},
        checks={"period_order": "arrival >= takeoff"},
        parents={
            "reservation": _RESERVATION,
            "skipper": ParentReference(
                "sailor", {"skipper": "email"}, takes={"skipper_id": "sailor_id"}
            ),
            "origin": _location(ORIGIN, "start_location"),
            "destination": _location(DESTINATION, "end_location"),
        },
        in_place=True,
        keys_from="trips",
    ),
    ModelTable(
        "crosses",
        _explode_crossings,
        columns=["trip_id", "sequence_no", "jurisdict_id"],
        required=["jurisdiction_code"],
        parents={
            "trip": ParentReference("trip", {"trip_id": "trip_id"}),
            "jurisdiction": _JURISDICTION,
        },
    ),
    ModelTable(
        "certificate",
        extract_source(
            "certificates", "sailor", "boat_class", "issue_date", "expiry_date"
        ),
        columns=[
            "certificate_id",
            "sailor_id",
            "boat_class AS class_name",
            "issue_date",
            "expiry_date",
        ],
        required=["boat_class", "expiry_date"],
        checks=schema.CERTIFICATES.checks,
        parents={"sailor": _SAILOR, "boat_class": _BOAT_CLASS},
    ),
    ModelTable(
        "valid_in",
        _explode_certificate_jurisdictions,
        columns=["certificate_id", "jurisdict_id"],
        required=["jurisdiction_code"],
        parents={
            "certificate": ParentReference(
                "certificate", {"certificate_id": "certificate_id"}
            ),
            "jurisdiction": _JURISDICTION,
        },
    ),
)

_EXTRACT_QUERIES = {
    "countries": "SELECT *, name AS country_name FROM {country}",
    "boat_classes": "SELECT * FROM {boat_class}",
    "jurisdictions": """
        SELECT jurisdiction_code, j.name AS jurisdiction_name, type AS jurisdiction_type,
            c.name AS country_name
        FROM {jurisdiction} j LEFT JOIN {country} c USING (iso_code)""",
    "locations": """
        SELECT latitude, longitude, l.name AS location_name, c.name AS country_name
        FROM {location} l JOIN {country} c USING (iso_code)""",
    "sailors": "SELECT *, first_name AS firstname, array(category) AS subtypes FROM {sailor}",
    "boats": """
        SELECT *, name AS boat_name, class_name AS boat_class, length AS boat_length FROM {boat}""",
    "certificates": """
        SELECT *, email AS sailor, class_name AS boat_class
        FROM {certificate} JOIN {sailor} USING (sailor_id) LEFT JOIN (
            SELECT certificate_id, sort_array(collect_list(jurisdiction_code)) AS valid_in
            FROM {valid_in} JOIN {jurisdiction} USING (jurisdict_id) GROUP BY ALL
        ) USING (certificate_id)""",
    "reservations": """
        SELECT *, boat_cni AS cni FROM {reservation} LEFT JOIN (
            SELECT reservation_id, min(email) AS responsible
            FROM {participates} JOIN {sailor} USING (sailor_id) WHERE is_responsible GROUP BY ALL
        ) USING (reservation_id)""",
    "crew": """
        SELECT *, boat_cni AS cni, email AS sailor
        FROM {participates}
        JOIN {reservation} USING (reservation_id) JOIN {sailor} USING (sailor_id)""",
    "trips": """
        SELECT trip_id, start_date, end_date, country, boat_cni AS cni, takeoff_date AS takeoff,
            arrival_date AS arrival, email AS skipper, insurance_ref AS insurance, crosses,
            origin.latitude AS from_latitude, origin.longitude AS from_longitude,
            dest.latitude AS to_latitude, dest.longitude AS to_longitude
        FROM {trip} JOIN {reservation} USING (reservation_id)
        JOIN {sailor} ON sailor_id = skipper_id
        JOIN {location} origin ON origin.location_id = start_location
        JOIN {location} dest ON dest.location_id = end_location
        LEFT JOIN (
            SELECT trip_id,
                sort_array(collect_list((sequence_no, jurisdiction_code AS code))).code AS crosses
            FROM {crosses} JOIN {jurisdiction} USING (jurisdict_id) GROUP BY trip_id
        ) USING (trip_id)""",
}

MODEL = Model(NAMESPACE, _TABLES, _EXTRACT_QUERIES)
