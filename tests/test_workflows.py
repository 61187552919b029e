"""Check workflow results against reference SQL run on tables built by applying requests sequentially."""

import subprocess
import sys
from pathlib import Path

import pytest

from keelbook.audits import bookings, impact
from keelbook.opening import open_registry
from keelbook.sources.ledger import Ledger
from keelbook.sources.schema import CREW_KEY, RESERVATION_KEY
from keelbook.sources.views import attach_store
from keelbook.specifications import get_specifications
from keelbook.workflows.model_answers import answer_questions
from tests.one_by_one import JOBS_BY_PAGE_ACTION, TRIP_VALUE_COLUMNS, OneByOne, key_of
from tests.planting import (
    RESERVATION_KEY_SCHEMA,
    make_reservation,
    june_date,
    key,
    make_request,
)
from tests.support import read_tables, rows_of, run_sql, write_tables

SPECIFICATIONS = get_specifications()
MUTABLE_TABLE_COLUMNS = {
    "sailors": ("email", "firstname", "surname", "subtypes"),
    "reservations": (*RESERVATION_KEY, "responsible"),
    "crew": (*CREW_KEY, "is_responsible"),
    "trips": ("trip_id", *RESERVATION_KEY, *TRIP_VALUE_COLUMNS),
}
LISTING_SCHEMA = (
    f"page string, {RESERVATION_KEY_SCHEMA}, row_no bigint, email string, firstname string, surname string, "
    "sailor_type string, boat_name string, takeoff date, arrival date, insurance string, "
    "from_name string, from_country string, to_name string, to_country string"
)
READ_VIEW_SCRIPT = """
import sys
from keelbook.session import build_session
from keelbook.sources.views import attach_store

spark = build_session("local[2]")
attach_store(spark, sys.argv[1])
print(*sorted(row.cni_boat for row in spark.table("trip_info").collect()))
"""


def write_expected_tables(
    data_dir: str, output_dir: Path, jobs=tuple(JOBS_BY_PAGE_ACTION.values())
) -> str:
    """Apply the requests for `jobs` sequentially and write the resulting tables to `output_dir`."""
    tables = read_tables(data_dir)
    state = OneByOne(tables).run(jobs)
    for table_name, columns in MUTABLE_TABLE_COLUMNS.items():
        tables[table_name] = [
            dict(zip(columns, row)) for row in state.table(table_name)
        ]
    for index, row in enumerate(tables["trips"]):
        row["trip_id"] = 10**15 + index if row["trip_id"] is None else row["trip_id"]
    return write_tables(output_dir, tables)


def run_specification(job: str, data_dir: str) -> list[dict]:
    columns, rows = run_sql(SPECIFICATIONS[job], data_dir)
    return [dict(zip(columns, row)) for row in rows]


def get_expected_listings(data_dir: str, columns: list[str]) -> list[tuple]:
    pages = [
        ("sailors", "list_sailors", "email"),
        ("reservations", "list_reservations", "responsible"),
        ("authorised", "reservation_crew", "sailor"),
        ("trips", "reservation_trips", "skipper"),
    ]
    return [
        tuple(map((row | {"page": page, "email": row[email_column]}).get, columns))
        for page, job, email_column in pages
        for row in run_specification(job, data_dir)
    ]


def get_expected_violations(data_dir: str) -> set[tuple]:
    tables = read_tables(data_dir)
    trip_keys_by_id = {
        row["trip_id"]: (*key_of(row), row["takeoff"]) for row in tables["trips"]
    }
    violations = set()
    for rule in (
        "skipper_authorised",
        "trip_within_reservation",
        "expired_certificate",
    ):
        violations |= {
            (rule, *trip_keys_by_id[row["trip_id"]])
            for row in run_specification(f"audit_{rule}", data_dir)
        }
    for side in ("first", "second"):
        for row in run_specification("audit_trip_overlap", data_dir):
            violations.add(("trip_overlap", *trip_keys_by_id[row[f"{side}_trip_id"]]))
        for row in run_specification("double_booked_boats", data_dir):
            period = row[f"{side}_start"], row[f"{side}_end"]
            violations.add(("double_booked", *period, row["country"], row["cni"], None))
    for row in run_specification("audit_responsible_sailor", data_dir):
        if row["problem"].startswith("responsible_"):
            violations.add((row["problem"], *key_of(row), None))
    keys_without_crew = set(map(key_of, tables["reservations"])) - set(
        map(key_of, tables["crew"])
    )
    return violations | {
        ("has_crew", *reservation_key, None) for reservation_key in keys_without_crew
    }


def get_expected_impact(before_dir: str, after_dir: str) -> list[tuple]:
    before = get_expected_violations(before_dir)
    after = get_expected_violations(after_dir)
    return [
        (*violation, "introduced" if violation in after else "resolved")
        for violation in before ^ after
    ]


def format_reservation_key(boat: str) -> str:
    return "||".join(map(str, key(boat)))


def get_schema_ddl(df) -> str:
    return ", ".join(map(" ".join, df.dtypes))


@pytest.fixture(scope="module")
def replayed_dir(messy_dir, tmp_path_factory) -> str:
    return write_expected_tables(messy_dir, tmp_path_factory.mktemp("replayed"))


def test_find_violations_matches_reference_audit_for_each_rule(
    spark, messy_dir, tmp_path
):
    tables = read_tables(messy_dir)
    tables["reservations"].append(make_reservation(1, 2, cni="crewless"))
    data_dir = write_tables(tmp_path, tables)
    expected = get_expected_violations(data_dir)
    assert len({rule for rule, *_ in expected}) == 8
    assert (
        set(rows_of(impact.find_violations(open_registry(spark, data_dir)))) == expected
    )


def test_double_booked_reservations_match_sql_for_all_period_pairs(spark, tmp_path):
    periods = [
        (june_date(start_day), june_date(end_day))
        for start_day in range(1, 5)
        for end_day in range(1, 5)
    ]
    reservations = [
        {
            "start_date": start_date,
            "end_date": end_date,
            "country": "Spain",
            "cni": f"{i} {j}",
        }
        for i, first_period in enumerate(periods)
        for j, second_period in enumerate(periods)
        for start_date, end_date in (first_period, second_period)
    ]
    data_dir = write_tables(tmp_path, {"reservations": reservations})
    expected = {
        violation[1:-1]
        for violation in get_expected_violations(data_dir)
        if violation[0] == "double_booked"
    }
    double_booked_df = bookings.find_double_booked_reservations(
        open_registry(spark, data_dir)
    )
    assert expected and set(rows_of(double_booked_df)) == expected


def test_missing_store_or_models_raises_file_not_found(spark, tmp_path):
    for reader in (attach_store, answer_questions):
        with pytest.raises(FileNotFoundError):
            reader(spark, str(tmp_path))
