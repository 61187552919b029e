"""Schemas of the twelve input tables: columns, keys and declared constraints.

The extracts are not validated. There are only two guarantees: key columns are not null, and rows
with the same key are exact duplicates. Any other constraint declared here may be violated; the
audits report such rows and the loaders reject them.

Each extract names the reservation key columns differently. The library always uses the canonical
names in `RESERVATION_KEY`, and `Field.stored_as` holds the name used in the files.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

RESERVATION_KEY = ("start_date", "end_date", "country", "cni")
CREW_KEY = (*RESERVATION_KEY, "sailor")
BOAT_KEY = ("country", "cni")
POINT = ("latitude", "longitude")
ORIGIN = ("from_latitude", "from_longitude")
DESTINATION = ("to_latitude", "to_longitude")

LATITUDE = "decimal(8,6)"
LONGITUDE = "decimal(9,6)"
METRES = "decimal(5,2)"


@dataclass(frozen=True)
class Field:
    """A column. `width` is its max length in code points; `default` is loaded if it is omitted."""

    name: str
    type: str = "string"
    width: int | None = None
    required: bool = True
    default: str | None = None
    stored_as: str | None = None

    @property
    def stored_name(self) -> str:
        return self.stored_as or self.name


@dataclass(frozen=True)
class ForeignKey:
    """Columns that reference the key of `parent`; with `in_list`, each array element does."""

    columns: tuple[str, ...]
    parent: str
    in_list: bool = False


@dataclass(frozen=True)
class Table:
    """An input table. Constraints are keyed by name; a check is a SQL predicate that must hold.

    A table that supports deletes is stored sorted by its `sort_key`.
    """

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    second_keys: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    foreign_keys: Mapping[str, ForeignKey] = field(default_factory=dict)
    checks: Mapping[str, str] = field(default_factory=dict)
    has_copies: bool = True
    sort_key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def stored_columns(self) -> list[str]:
        return [column.stored_name for column in self.fields]

    @property
    def stored_schema(self) -> str:
        return ", ".join(
            f"{column.stored_name} {column.type}" for column in self.fields
        )

    @property
    def widths(self) -> dict[str, int]:
        return {column.name: column.width for column in self.fields if column.width}

    def too_long(self, *columns: str) -> str:
        """Return a SQL predicate that is true if any of `columns` exceeds its maximum length."""
        return " OR ".join(f"length({name}) > {self.widths[name]}" for name in columns)


COUNTRIES = Table(
    "countries",
    key=("country_name",),
    fields=(
        Field("country_name", width=70),
        Field("iso_code", width=3),
        Field("flag", width=100),
    ),
    second_keys={"iso_code": ("iso_code",), "flag": ("flag",)},
    has_copies=False,
)

BOAT_CLASSES = Table(
    "boat_classes",
    key=("class_name",),
    fields=(Field("class_name", width=50), Field("max_length", METRES)),
    checks={"max_length_positive": "max_length > 0"},
    has_copies=False,
)

JURISDICTIONS = Table(
    "jurisdictions",
    key=("jurisdiction_code",),
    fields=(
        Field("jurisdiction_code"),
        Field("jurisdiction_name", width=80),
        Field("jurisdiction_type", width=30),
        Field("country_name", width=70, required=False),
    ),
    foreign_keys={"country": ForeignKey(("country_name",), "countries")},
    has_copies=False,
)

LOCATIONS = Table(
    "locations",
    key=POINT,
    fields=(
        Field("latitude", LATITUDE),
        Field("longitude", LONGITUDE),
        Field("location_name", width=80),
        Field("country_name", width=70),
    ),
    foreign_keys={"country": ForeignKey(("country_name",), "countries")},
)

SAILORS = Table(
    "sailors",
    key=("email",),
    sort_key=("email",),
    fields=(
        Field("email", width=100),
        Field("firstname", width=60),
        Field("surname", width=60),
        Field("subtypes", "array<string>", required=False),
    ),
    checks={
        "known_subtype": "forall(subtypes, subtype -> subtype IN ('Junior', 'Senior'))"
    },
)

BOATS = Table(
    "boats",
    key=BOAT_KEY,
    sort_key=BOAT_KEY,
    fields=(
        Field("country", width=70),
        Field("cni", width=17),
        Field("boat_name", width=30),
        Field("boat_class", width=20),
        Field("boat_length", METRES),
        Field("year_of_registr", "int"),
        Field("picture_url", width=300, required=False),
    ),
    foreign_keys={
        "country": ForeignKey(("country",), "countries"),
        "boat_class": ForeignKey(("boat_class",), "boat_classes"),
    },
    checks={
        "length_positive": "boat_length > 0",
        "year_from_1900": "year_of_registr >= 1900",
    },
)

CERTIFICATES = Table(
    "certificates",
    key=("certificate_id",),
    fields=(
        Field("certificate_id", "bigint"),
        Field("sailor", width=100),
        Field("boat_class", width=50),
        Field("issue_date", "timestamp_ntz"),
        Field("expiry_date", "timestamp_ntz"),
        Field(
            "valid_for",
            f"array<struct<country_name:string,max_length:{METRES}>>",
            required=False,
        ),
        Field("valid_in", "array<string>", required=False),
    ),
    second_keys={"sailor_issue_date": ("sailor", "issue_date")},
    foreign_keys={
        "sailor": ForeignKey(("sailor",), "sailors"),
        "boat_class": ForeignKey(("boat_class",), "boat_classes"),
        "valid_for": ForeignKey(("valid_for.country_name",), "countries", in_list=True),
        "valid_in": ForeignKey(("valid_in",), "jurisdictions", in_list=True),
    },
    checks={"expiry_after_issue": "expiry_date > issue_date"},
)

RESERVATIONS = Table(
    "reservations",
    key=RESERVATION_KEY,
    sort_key=RESERVATION_KEY,
    fields=(
        Field("start_date", "date"),
        Field("end_date", "date"),
        Field("country", width=70),
        Field("cni", width=17),
        Field("responsible", width=50),
    ),
    foreign_keys={
        "boat": ForeignKey(BOAT_KEY, "boats"),
        "responsible": ForeignKey(("responsible",), "sailors"),
    },
    checks={"period_order": "end_date >= start_date"},
)

CREW = Table(
    "crew",
    key=CREW_KEY,
    sort_key=CREW_KEY,
    fields=(
        Field("start_date", "date"),
        Field("end_date", "date"),
        Field("country", width=70, stored_as="boat_country"),
        Field("cni", width=17),
        Field("sailor", width=50),
        Field("is_responsible", "boolean", default="false"),
    ),
    foreign_keys={
        "reservation": ForeignKey(RESERVATION_KEY, "reservations"),
        "sailor": ForeignKey(("sailor",), "sailors"),
    },
)

TRIPS = Table(
    "trips",
    key=("trip_id",),
    sort_key=(*RESERVATION_KEY, "takeoff", "trip_id"),
    fields=(
        Field("trip_id", "bigint"),
        Field("start_date", "date", stored_as="reservation_start_date"),
        Field("end_date", "date", stored_as="reservation_end_date"),
        Field("country", width=70, stored_as="boat_country"),
        Field("cni", width=17),
        Field("takeoff", "date"),
        Field("arrival", "date"),
        Field("skipper", width=50),
        Field("insurance", width=50),
        Field("from_latitude", LATITUDE),
        Field("from_longitude", LONGITUDE),
        Field("to_latitude", LATITUDE),
        Field("to_longitude", LONGITUDE),
        Field("crosses", "array<string>", required=False),
    ),
    second_keys={"reservation_takeoff": (*RESERVATION_KEY, "takeoff")},
    foreign_keys={
        "reservation": ForeignKey(RESERVATION_KEY, "reservations"),
        "skipper": ForeignKey(("skipper",), "sailors"),
        "origin": ForeignKey(ORIGIN, "locations"),
        "destination": ForeignKey(DESTINATION, "locations"),
        "crosses": ForeignKey(("crosses",), "jurisdictions", in_list=True),
    },
    checks={
        "period_order": "arrival >= takeoff",
        "takeoff_from_start": "takeoff >= start_date",
    },
)

# Input fields of the four form pages; each is either submitted as a string or omitted.
_FORM_FIELDS = (
    "form_action",
    *("email", "firstname", "surname", "stype"),
    *("start_date", "end_date", "boat_key", "responsible", "country", "cni"),
    *("rkey", "sailor"),
    *("takeoff", "arrival", "insurance", "skipper", "from_loc", "to_loc"),
)

FORM_REQUESTS = Table(
    "form_requests",
    key=("request_id",),
    fields=(
        Field("request_id", "bigint"),
        Field("submitted_at", "timestamp_ntz"),
        Field("page"),
        *(Field(name, required=False) for name in _FORM_FIELDS),
    ),
)

LOAD_ROWS = Table(
    "load_rows",
    key=("load_id",),
    fields=(
        Field("load_id", "bigint"),
        Field("batch_date", "date"),
        Field("target_table", required=False),
        Field("column_names", "array<string>", required=False),
        Field("column_values", "array<string>", required=False),
    ),
)

# Derived, not an input: the periods of all reservations ever made, maintained by the change jobs.
DATE_INTERVALS = Table(
    "date_intervals",
    key=("start_date", "end_date"),
    fields=(
        Field("start_date", "date"),
        Field("end_date", "date"),
        Field("inserted_by", "bigint", required=False),
    ),
    has_copies=False,
)

EXTRACTS = (
    COUNTRIES,
    BOAT_CLASSES,
    JURISDICTIONS,
    LOCATIONS,
    SAILORS,
    BOATS,
    CERTIFICATES,
    RESERVATIONS,
    CREW,
    TRIPS,
)

TABLES = {
    table.name: table for table in (*EXTRACTS, FORM_REQUESTS, LOAD_ROWS, DATE_INTERVALS)
}
