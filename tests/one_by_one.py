"""In-memory reference registry that processes requests sequentially to verify the batch jobs."""

import re
from collections.abc import Iterable
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

from tests.support import Tables

JOBS_BY_PAGE_ACTION = {
    ("sailors", "create"): "create_sailors",
    ("sailors", "delete"): "delete_sailors",
    ("reservations", "create"): "create_reservations",
    ("reservations", "delete"): "delete_reservations",
    ("authorised", "add"): "authorise_sailors",
    ("authorised", "remove"): "deauthorise_sailors",
    ("trips", "create"): "register_trips",
    ("trips", "delete"): "delete_trips",
}
TRIP_VALUE_COLUMNS = (
    *("takeoff", "arrival", "skipper", "insurance"),
    *("from_latitude", "from_longitude", "to_latitude", "to_longitude"),
)


def parse_date(text: str) -> date | None:
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.A)
            else None
        )
    except ValueError:
        return None


def parse_degrees(text: str, limit: int) -> Decimal | None:
    if not re.fullmatch(r"[+-]?\d+(\.\d+)?", text, re.A):
        return None
    value = Decimal(text).quantize(
        Decimal("0.000001"), ROUND_HALF_UP, Context(prec=999)
    )
    return value if abs(value) < limit else None


def pieces(text: str, expected_count: int) -> list[str] | None:
    parts = [part.strip() for part in text.split("||")]
    return parts if len(parts) == expected_count and all(parts) else None


def parse_reservation_key(text: str) -> tuple | None:
    parts = pieces(text, 4)
    return parts and (parse_date(parts[0]), parse_date(parts[1]), parts[2], parts[3])


def parse_point(text: str) -> tuple | None:
    parts = pieces(text, 2)
    return parts and (parse_degrees(parts[0], 100), parse_degrees(parts[1], 1000))


def key_of(row: dict) -> tuple:
    return row["start_date"], row["end_date"], row["country"], row["cni"]


class OneByOne:
    """Sequential request processor. Each form handler returns a rejection reason, or None."""

    def __init__(self, tables: Tables):
        self.requests = {row["request_id"]: row for row in tables["form_requests"]}
        self.boats = {(row["country"], row["cni"]) for row in tables["boats"]}
        self.points = {
            (row["latitude"], row["longitude"]) for row in tables["locations"]
        }
        self.certified = {row["sailor"] for row in tables["certificates"]}
        self.sailors = {
            row["email"]: (row["firstname"], row["surname"], row["subtypes"])
            for row in tables["sailors"]
        }
        self.reservations = {
            key_of(row): row["responsible"] for row in tables["reservations"]
        }
        self.intervals = {key[:2]: None for key in self.reservations}
        self.crews: dict[tuple, dict] = {}
        for row in tables["crew"]:
            self.crews.setdefault(key_of(row), {})[row["sailor"]] = row[
                "is_responsible"
            ]
        self.trips: dict[tuple, list[dict]] = {}
        for row in {row["trip_id"]: row for row in tables["trips"]}.values():
            self.trips.setdefault(key_of(row), []).append(row)
        self.outcomes: list[tuple] = []

    def run(self, jobs: Iterable[str] = JOBS_BY_PAGE_ACTION.values()) -> "OneByOne":
        for request_id, request in sorted(self.requests.items()):
            form = {
                name: (value or "").strip()
                for name, value in request.items()
                if name not in ("request_id", "submitted_at")
            }
            job = JOBS_BY_PAGE_ACTION.get(
                (request["page"], form["form_action"].lower())
            )
            if job in jobs:
                reason = getattr(self, job)({**form, "request_id": request_id})
                status = {None: "ok", "not_found": "warn"}.get(reason, "err")
                self.outcomes.append((request_id, job, status, reason))
        return self

    def table(self, table_name: str) -> list[tuple]:
        """Return a table's rows. Trips omit `crosses`, and newly registered trips have a null ID."""
        return {
            "sailors": [(email, *values) for email, values in self.sailors.items()],
            "reservations": [
                (*key, responsible) for key, responsible in self.reservations.items()
            ],
            "date_intervals": [
                (*interval, request_id)
                for interval, request_id in self.intervals.items()
            ],
            "crew": [
                (*key, *row) for key, crew in self.crews.items() for row in crew.items()
            ],
            "trips": [
                (
                    trip["trip_id"],
                    *key,
                    *(trip[column] for column in TRIP_VALUE_COLUMNS),
                )
                for key, trips in self.trips.items()
                for trip in trips
            ],
        }[table_name]

    def create_sailors(self, form: dict) -> str | None:
        email = form["email"]
        names = (form["firstname"], form["surname"])
        if not (email and all(names)):
            return "missing_field"
        if form["stype"].lower() not in ("junior", "senior"):
            return "bad_type"
        if len(email) > 100 or max(map(len, names)) > 60:
            return "bad_value"
        if email in self.sailors:
            return "duplicate"
        self.sailors[email] = (*names, [form["stype"].title()])
        return None

    def delete_sailors(self, form: dict) -> str | None:
        email = form["email"]
        if not email:
            return "missing_field"
        if email not in self.sailors:
            return "not_found"
        if (
            email in self.certified
            or any(email in crew for crew in self.crews.values())
            or email in self.reservations.values()
            or any(
                trip["skipper"] == email
                for trips in self.trips.values()
                for trip in trips
            )
        ):
            return "referenced"
        del self.sailors[email]
        return None

    def create_reservations(self, form: dict) -> str | None:
        responsible = form["responsible"]
        start = parse_date(form["start_date"])
        end = parse_date(form["end_date"])
        country, separator, cni = form["boat_key"].partition("||")
        key = (start, end, country, cni)
        violations = {
            "missing_field": ""
            in (form["start_date"], form["end_date"], form["boat_key"], responsible),
            "bad_key": not separator,
            "bad_interval": start and end and start > end,
            "bad_value": None in key
            or len(country) > 70
            or len(cni) > 17
            or len(responsible) > 50,
            "duplicate": key in self.reservations,
            "unknown_boat": (country, cni) not in self.boats,
            "not_senior": responsible not in self.sailors
            or "Senior" not in (self.sailors[responsible][2] or []),
        }
        if not any(violations.values()):
            self.reservations[key] = responsible
            self.intervals.setdefault((start, end), form["request_id"])
            self.crews.setdefault(key, {}).setdefault(responsible, True)
        return _first_failed_check(violations)

    def delete_reservations(self, form: dict) -> str | None:
        key = (
            parse_date(form["start_date"]),
            parse_date(form["end_date"]),
            form["country"],
            form["cni"],
        )
        violations = {
            "missing_field": "" in key_of(form),
            "bad_value": None in key,
            "not_found": key not in self.reservations,
        }
        if not any(violations.values()):
            for table in (self.reservations, self.crews, self.trips):
                table.pop(key, None)
        return _first_failed_check(violations)

    def authorise_sailors(self, form: dict) -> str | None:
        key = parse_reservation_key(form["rkey"])
        sailor = form["sailor"]
        if not key:
            return "bad_key"
        violations = {
            "missing_field": not sailor,
            "bad_value": None in key
            or len(key[2]) > 70
            or len(key[3]) > 17
            or len(sailor) > 50,
            "duplicate": sailor in self.crews.get(key, {}),
            "unknown_reservation": key not in self.reservations,
            "unknown_sailor": sailor not in self.sailors,
        }
        if not any(violations.values()):
            self.crews.setdefault(key, {})[sailor] = False
        return _first_failed_check(violations)

    def deauthorise_sailors(self, form: dict) -> str | None:
        key = parse_reservation_key(form["rkey"])
        sailor = form["sailor"]
        if not key:
            return "bad_key"
        crew = self.crews.get(key, {})
        violations = {
            "missing_field": not sailor,
            "bad_value": None in key,
            "is_responsible": self.reservations.get(key) == sailor,
            "last_authorised": len(crew) <= 1,
            "not_found": sailor not in crew,
        }
        if not any(violations.values()):
            del crew[sailor]
        return _first_failed_check(violations)

    def register_trips(self, form: dict) -> str | None:
        key = parse_reservation_key(form["rkey"])
        skipper = form["skipper"]
        insurance = form["insurance"]
        takeoff = parse_date(form["takeoff"])
        arrival = parse_date(form["arrival"])
        origin = parse_point(form["from_loc"])
        destination = parse_point(form["to_loc"])
        if not key:
            return "bad_key"
        if not all(
            form[name] for name in (*TRIP_VALUE_COLUMNS[:4], "from_loc", "to_loc")
        ):
            return "missing_field"
        if takeoff and arrival and takeoff > arrival:
            return "bad_interval"
        if not origin or not destination:
            return "bad_location_key"
        if origin == destination and None not in origin:
            return "same_location"
        if skipper not in self.crews.get(key, {}):
            return "not_authorised"
        values = (takeoff, arrival, skipper, insurance, *origin, *destination)
        if None in values or len(skipper) > 50 or len(insurance) > 50:
            return "bad_value"
        trips = self.trips.setdefault(key, [])
        violations = {
            "before_reservation": takeoff < key[0],
            "duplicate": any(trip["takeoff"] == takeoff for trip in trips),
            "unknown_location": not {origin, destination} <= self.points,
            "overlap": any(
                trip["arrival"]
                and trip["takeoff"] < arrival
                and takeoff < trip["arrival"]
                for trip in trips
            ),
        }
        if not any(violations.values()):
            trips.append({"trip_id": None, **dict(zip(TRIP_VALUE_COLUMNS, values))})
        return _first_failed_check(violations)

    def delete_trips(self, form: dict) -> str | None:
        key = parse_reservation_key(form["rkey"])
        takeoff = parse_date(form["takeoff"])
        if not key:
            return "bad_key"
        remaining_trips = [
            trip for trip in self.trips.get(key, []) if trip["takeoff"] != takeoff
        ]
        violations = {
            "missing_field": not form["takeoff"],
            "bad_value": None in (*key, takeoff),
            "not_found": len(remaining_trips) == len(self.trips.get(key, [])),
        }
        if not any(violations.values()):
            self.trips[key] = remaining_trips
        return _first_failed_check(violations)


def _first_failed_check(violations: dict) -> str | None:
    return next((name for name, failed in violations.items() if failed), None)
