"""Clean sailing club dataset: the small fixture described in FIXTURES.md, with synthetic names."""

from datetime import date, datetime
from decimal import Decimal

from tests.support import Tables

COUNTRIES = {
    "Portugal": "PRT",
    "Spain": "ESP",
    "United Kingdom": "GBR",
    "Romania": "ROU",
    "Switzerland": "CHE",
    "Russia": "RUS",
}
BOAT_CLASSES = {"small": Decimal(10), "medium": Decimal(15), "large": Decimal(30)}
LOCATIONS = {
    "l1": ("Portugal", Decimal(38), Decimal(-9)),
    "l2": ("Portugal", Decimal(41), Decimal(-8)),
    "l3": ("Spain", Decimal(42), Decimal(-8)),
    "l4": ("United Kingdom", Decimal(50), Decimal("-0.5")),
    "l5": ("Romania", Decimal(44), Decimal(28)),
    "l6": ("Switzerland", Decimal(46), Decimal(6)),
}
SAILORS = {
    "s1": ("Ana", "Reis", "Senior"),
    "s2": ("Bo", "Lund", "Senior"),
    "s3": ("Cy", "Marr", "Junior"),
    "s4": ("Di", "Santos", "Senior"),
    "s5": ("Ed", "Santos", "Junior"),
    "s6": ("Flo", "Vega", "Senior"),
}
BOATS = {
    "b1": ("Portugal", "small", "8.5"),
    "b2": ("Portugal", "medium", "12"),
    "b3": ("Spain", "medium", "11.2"),
    "b4": ("Portugal", "large", "24"),
    "b5": ("United Kingdom", "small", "9.8"),
    "b6": ("Romania", "small", "7"),
}
# Boat -> (month, start day, end day, crew). The responsible sailor is listed first.
RESERVATIONS = {
    "b1": (6, 1, 5, ["s4", "s3"]),
    "b2": (7, 10, 15, ["s1", "s2"]),
    "b3": (8, 1, 5, ["s6", "s5"]),
    "b4": (9, 1, 3, ["s2", "s1"]),
    "b5": (10, 1, 2, ["s6", "s4"]),
}
# Boat -> (origin, destination, duration in days, jurisdictions crossed).
TRIPS = {
    "b1": ("l1", "l2", 3, ["PRT", "INT"]),
    "b2": ("l2", "l1", 4, ["PRT"]),
    "b3": ("l3", "l2", 3, ["PRT", "ESP"]),
    "b4": ("l1", "l3", 2, ["INT"]),
}
CERTIFICATES = [
    ("s4", "small", ["Portugal", "Spain"], ["PRT"]),
    ("s4", "medium", ["Portugal"], ["PRT"]),
    ("s1", "medium", ["Portugal", "Spain", "Romania"], ["PRT", "ESP"]),
    ("s2", "small", ["Switzerland"], ["INT"]),
]


def get_reservation_key(boat: str) -> dict:
    month, start_day, end_day, _ = RESERVATIONS[boat]
    return {
        "start_date": date(2025, month, start_day),
        "end_date": date(2025, month, end_day),
        "country": BOATS[boat][0],
        "cni": boat,
    }


def make_small_club() -> Tables:
    return {
        "countries": [
            {"country_name": name, "iso_code": code, "flag": f"{code}.svg"}
            for name, code in COUNTRIES.items()
        ],
        "boat_classes": [
            {"class_name": name, "max_length": length}
            for name, length in BOAT_CLASSES.items()
        ],
        "jurisdictions": [
            _make_jurisdiction("PRT", "Territorial Sea", "Portugal"),
            _make_jurisdiction("ESP", "Territorial Sea", "Spain"),
            _make_jurisdiction("INT", "International Waters", None),
        ],
        "locations": [
            {
                "latitude": lat,
                "longitude": lon,
                "location_name": name,
                "country_name": country,
            }
            for name, (country, lat, lon) in LOCATIONS.items()
        ],
        "sailors": [
            {
                "email": email,
                "firstname": firstname,
                "surname": surname,
                "subtypes": [subtype],
            }
            for email, (firstname, surname, subtype) in SAILORS.items()
        ],
        "boats": [_boat(name) for name in BOATS],
        "certificates": [
            _certificate(n, *values) for n, values in enumerate(CERTIFICATES)
        ],
        "reservations": [
            get_reservation_key(b) | {"responsible": RESERVATIONS[b][3][0]}
            for b in RESERVATIONS
        ],
        "crew": [
            {
                **get_reservation_key(boat),
                "sailor": sailor,
                "is_responsible": index == 0,
            }
            for boat, (*_, crew) in RESERVATIONS.items()
            for index, sailor in enumerate(crew)
        ],
        "trips": [_trip(trip_id, boat) for trip_id, boat in enumerate(TRIPS, 1)],
    }


def _make_jurisdiction(code: str, jurisdiction_type: str, country: str | None) -> dict:
    identifiers = {"jurisdiction_code": code, "jurisdiction_name": code}
    return {
        **identifiers,
        "jurisdiction_type": jurisdiction_type,
        "country_name": country,
    }


def _boat(name: str) -> dict:
    country, boat_class, length = BOATS[name]
    size_fields = {"boat_class": boat_class, "boat_length": Decimal(length)}
    return {
        "country": country,
        "cni": name,
        "boat_name": name,
        "year_of_registr": 2020,
        **size_fields,
    }


def _certificate(
    certificate_id: int,
    sailor: str,
    boat_class: str,
    countries: list,
    jurisdictions: list,
) -> dict:
    return {
        "certificate_id": certificate_id,
        "sailor": sailor,
        "boat_class": boat_class,
        "issue_date": datetime(2024, 1, 1 + certificate_id),
        "expiry_date": datetime(2027, 1, 1),
        "valid_for": [
            {"country_name": c, "max_length": BOAT_CLASSES[boat_class]}
            for c in countries
        ],
        "valid_in": jurisdictions,
    }


def _trip(trip_id: int, boat: str) -> dict:
    origin, destination, duration_days, jurisdictions = TRIPS[boat]
    month, start_day, _, crew = RESERVATIONS[boat]
    return {
        "trip_id": trip_id,
        **get_reservation_key(boat),
        "takeoff": date(2025, month, start_day),
        "arrival": date(2025, month, start_day + duration_days),
        "skipper": crew[0],
        "insurance": f"policy {trip_id}",
        **dict(zip(("from_latitude", "from_longitude"), LOCATIONS[origin][1:])),
        **dict(zip(("to_latitude", "to_longitude"), LOCATIONS[destination][1:])),
        "crosses": jurisdictions,
    }
