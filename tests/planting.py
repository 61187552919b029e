"""Synthetic row builders for the small club fixture, and test cases with hand-computed results."""

from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import SparkSession

from keelbook.cli import find_jobs
from tests.small_club import get_reservation_key, make_small_club
from tests.support import Tables, assert_same_rows, rows_of, write_tables

RESERVATION_KEY_SCHEMA = "start_date date, end_date date, country string, cni string"


@dataclass(frozen=True)
class JobTestCase:
    """Extra rows to add to the fixture, with the job's expected output schema and rows."""

    planted: Tables
    columns: str
    expected: list[tuple]

    def check(self, job_name: str, spark: SparkSession, data_dir: Path) -> None:
        result_df = find_jobs()[job_name](
            spark, write_tables(data_dir, make_club_with_rows(self.planted))
        )
        assert ", ".join(map(" ".join, result_df.dtypes)) == self.columns
        assert_same_rows(rows_of(result_df), self.expected)


def make_club_with_rows(extra_rows: Tables) -> Tables:
    club = make_small_club()
    return {
        name: [*club.get(name, []), *extra_rows.get(name, [])]
        for name in {*club, *extra_rows}
    }


def june_date(day: int) -> date:
    """Return a date in June 2025. Boat b1 is reserved from June 1 to June 5."""
    return date(2025, 6, day)


def key(boat: str) -> tuple:
    return tuple(get_reservation_key(boat).values())


def make_row(table_name: str, **overrides: object) -> dict:
    """Return the first row of a fixture table with the given overrides applied."""
    return make_small_club()[table_name][0] | overrides


def make_trip(
    trip_id: int, takeoff: int, arrival: int | None, **overrides: object
) -> dict:
    """Build a June trip, defaulting to boat b1 sailing from l1 to l2 with skipper s4."""
    dates = {"takeoff": june_date(takeoff), "arrival": arrival and june_date(arrival)}
    return make_row("trips", trip_id=trip_id, **dates) | overrides


def make_reservation(start_day: int, end_day: int, **overrides: object) -> dict:
    """Build a June reservation, defaulting to boat b1."""
    return make_row(
        "reservations",
        start_date=june_date(start_day),
        end_date=june_date(end_day),
        **overrides
    )


def make_crew_member(
    start_day: int, end_day: int, sailor: str, is_responsible: bool | None = False
) -> dict:
    """Build a crew row for a June reservation of boat b1."""
    return make_reservation(
        start_day, end_day, sailor=sailor, is_responsible=is_responsible
    )


def make_certificate(
    certificate_id: int,
    sailor: str,
    issued_at: str,
    expires_at: str,
    **overrides: object
) -> dict:
    """Build a certificate, by default valid for small boats in Portugal and Spain."""
    timestamps = dict(
        zip(
            ("issue_date", "expiry_date"),
            map(datetime.fromisoformat, (issued_at, expires_at)),
        )
    )
    return (
        make_row(
            "certificates", certificate_id=certificate_id, sailor=sailor, **timestamps
        )
        | overrides
    )


def make_location(
    latitude: str, longitude: str, country: str | None = "Portugal"
) -> dict:
    point = {"latitude": Decimal(latitude), "longitude": Decimal(longitude)}
    return make_row("locations", country_name=country, **point)


def make_request(request_id: int, page: str, action: str | None, **fields: str) -> dict:
    metadata = {"request_id": request_id, "submitted_at": datetime(2026, 1, 1)}
    return {**metadata, "page": page, "form_action": action, **fields}


def to_decimal_degrees(*values: object) -> tuple[Decimal, ...]:
    return tuple(round(Decimal(value), 6) for value in values)
