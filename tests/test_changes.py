"""Test that batch processing of requests gives the same outcomes and tables as sequential replay."""

from collections import Counter
from datetime import datetime
from random import Random

import pytest

from keelbook.changes import jobs
from keelbook.changes.outcomes import OUTCOME_LOG
from keelbook.sources.files import FileSystemClient
from keelbook.sources.ledger import Delta, Ledger
from keelbook.sources.store import VersionedStore
from tests.messy_tables import generate_messy_tables
from tests.one_by_one import JOBS_BY_PAGE_ACTION, OneByOne
from tests.planting import make_trip
from tests.small_club import get_reservation_key, make_small_club
from tests.support import assert_same_rows, read_tables, rows_of, write_tables

MUTABLE_TABLES = ("sailors", "reservations", "date_intervals", "crew", "trips")
JOBS_BY_PAGE = {
    "maintain_sailors": ("create_sailors", "delete_sailors"),
    "maintain_reservations": ("create_reservations", "delete_reservations"),
    "maintain_crews": ("authorise_sailors", "deauthorise_sailors"),
    "maintain_trips": ("register_trips", "delete_trips"),
    "replay_all_requests": tuple(JOBS_BY_PAGE_ACTION.values()),
}


def assert_store_equals(spark, data_dir, store_dir, expected: OneByOne) -> None:
    """Assert that outcomes and stored tables match, and that unwritten tables needed no changes."""
    ledger = Ledger.open(spark, data_dir, store_dir)
    log = rows_of(
        ledger.store.read(OUTCOME_LOG), "request_id", "job", "kind", "reason", "trip_id"
    )
    assert_same_rows([row[:4] for row in log], expected.outcomes)

    initial_state = OneByOne(read_tables(data_dir))
    for name in MUTABLE_TABLES:
        if name not in ledger.store:
            assert_same_rows(initial_state.table(name), expected.table(name))
            continue
        rows = rows_of(ledger.current().rows(name).drop("crosses"))
        if name == "trips":
            ids, new_ids = [row[0] for row in rows], {row[4] for row in log}
            assert None not in ids and len(set(ids)) == len(ids)
            rows = [
                (None if trip_id in new_ids else trip_id, *rest)
                for trip_id, *rest in rows
            ]
        assert_same_rows(rows, expected.table(name))


def get_expected_result(job: str, state: OneByOne) -> list[tuple]:
    if job == "maintain_sailors":
        return [
            (
                *names,
                next((t for t in ("Junior", "Senior") if t in (subtypes or [])), "—"),
            )
            for *names, subtypes in state.table("sailors")
        ]
    if job == "maintain_reservations":
        return [
            (
                *key,
                responsible,
                len(state.crews.get(key, ())),
                len(state.trips.get(key, ())),
            )
            for key, responsible in state.reservations.items()
        ]
    table_by_job = {"maintain_crews": "crew", "maintain_trips": "trips"}
    return state.table(table_by_job[job]) if job in table_by_job else state.outcomes


def with_requests(tables: dict, *forms: tuple[str, str, dict]) -> dict:
    requests = [
        {
            "request_id": n,
            "submitted_at": datetime(2026, 1, 1),
            "page": page,
            "form_action": action,
        }
        | fields
        for n, (page, action, fields) in enumerate(forms)
    ]
    return {**tables, "form_requests": requests}


def get_rejection_reasons(outcomes_df) -> list[str | None]:
    return [
        reason for _, reason in sorted(rows_of(outcomes_df, "request_id", "reason"))
    ]


def make_key_fields(cni: str) -> dict:
    """Build all form fields that can identify a reservation in the small club dataset."""
    key = {name: str(value) for name, value in get_reservation_key(cni).items()}
    return {
        **key,
        "rkey": "||".join(key.values()),
        "boat_key": f"{key['country']}||{cni}",
    }


def make_create_trip_form(
    takeoff: int, arrival: int, **overrides: str
) -> tuple[str, str, dict]:
    dates = {"takeoff": f"2025-06-{takeoff:02}", "arrival": f"2025-06-{arrival:02}"}
    defaults = {
        "skipper": "s3",
        "insurance": "policy",
        "from_loc": "38||-9",
        "to_loc": "41||-8",
    }
    return "trips", "create", make_key_fields("b1") | dates | defaults | overrides


def make_crew_change_form(cni: str, action: str, sailor: str) -> tuple[str, str, dict]:
    return "authorised", action, make_key_fields(cni) | {"sailor": sailor}


def make_club_with_single_member_crew() -> dict:
    """Reduce b5's crew to s4, who is not responsible, so only crew size prevents their removal."""
    club = make_small_club()
    return club | {
        "crew": [r for r in club["crew"] if (r["cni"], r["sailor"]) != ("b5", "s6")]
    }


def test_messy_requests_cover_all_rejection_reasons(messy_dir):
    outcomes = OneByOne(read_tables(messy_dir)).run().outcomes
    n_reasons = Counter(
        job for job, _ in {(job, reason) for _, job, _, reason in outcomes}
    )
    assert [n_reasons[job] for job in JOBS_BY_PAGE_ACTION.values()] == [
        5,
        4,
        8,
        4,
        7,
        7,
        12,
        5,
    ]


def test_single_action_jobs_match_sequential_replay(
    spark, messy_dir, tmp_path, for_each
):
    def check(job):
        result = getattr(jobs, job)(spark, messy_dir, store_dir=tmp_path / job)
        expected = OneByOne(read_tables(messy_dir)).run([job])
        assert get_rejection_reasons(result) == [
            reason for *_, reason in expected.outcomes
        ]
        assert_store_equals(spark, messy_dir, tmp_path / job, expected)

    for_each(JOBS_BY_PAGE_ACTION.values(), check)


def test_failed_run_commits_nothing_and_retries_apply_requests_exactly_once(
    spark, tmp_path, monkeypatch
):
    tables = generate_messy_tables(seed=2, n_requests=900)
    first_batch = [
        request for request in tables["form_requests"] if request["request_id"] < 2500
    ]
    day1_dir = write_tables(
        tmp_path / "monday", {**tables, "form_requests": first_batch}
    )
    day2_dir = write_tables(tmp_path / "tuesday", tables)
    store_dir = tmp_path / "store"

    def fail(*_):
        raise OSError("stopped for the test")

    jobs.maintain_trips(spark, day1_dir, store_dir=store_dir)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(FileSystemClient, "move", fail)
        jobs.maintain_trips(spark, day2_dir, store_dir=store_dir)
    trip_jobs = JOBS_BY_PAGE["maintain_trips"]
    assert_store_equals(
        spark, day1_dir, store_dir, OneByOne(read_tables(day1_dir)).run(trip_jobs)
    )

    expected = OneByOne(read_tables(day2_dir)).run(trip_jobs)
    for _ in range(2):
        jobs.maintain_trips(spark, day2_dir, store_dir=store_dir)
        assert_store_equals(spark, day2_dir, store_dir, expected)


def test_staged_extract_is_published_once_on_commit(spark, club_dir, tmp_path):
    ledger = Ledger.open(spark, club_dir, tmp_path)
    sailors_df = ledger.current().rows("sailors")
    assert ledger.while_copying(["sailors"], sailors_df.count) == 6
    assert "sailors" not in ledger.store and "sailors" not in VersionedStore(
        spark, tmp_path
    )
    with pytest.raises(ValueError, match="only gain rows"):
        ledger.commit({"sailors": Delta(removed=[sailors_df.select("email")])}, logs={})

    template_df = sailors_df.filter("email = 's1'")
    for email in ("s7", "s8"):
        ledger.commit(
            {"sailors": Delta(template_df.replace("s1", email, "email"))}, logs={}
        )
    stored = rows_of(VersionedStore(spark, tmp_path).read("sailors"), "email")
    assert sorted(stored) == [(f"s{n}",) for n in range(1, 9)]


def test_new_trips_are_validated_against_existing_june_1_to_4_trip(spark, tmp_path):
    cases = [
        (make_create_trip_form(3, 6), "overlap"),
        (make_create_trip_form(2, 2), "overlap"),
        (make_create_trip_form(1, 1), "duplicate"),
        (make_create_trip_form(4, 6), None),
        (make_create_trip_form(11, 14), None),
        (make_create_trip_form(13, 17), "overlap"),
        (make_create_trip_form(16, 19), None),
        (make_create_trip_form(20, 21, to_loc="38.0||-9.00"), "same_location"),
        (make_create_trip_form(20, 21, skipper="s1"), "not_authorised"),
    ]
    data_dir = write_tables(
        tmp_path, with_requests(make_small_club(), *(form for form, _ in cases))
    )
    assert get_rejection_reasons(jobs.register_trips(spark, data_dir)) == [
        reason for _, reason in cases
    ]


def test_earlier_changes_are_visible_across_pages(spark, tmp_path, for_each):
    key = make_key_fields("b1")
    new_sailor = {"email": "s7", "sailor": "s7", "responsible": "s7"}
    details = {"firstname": "Gil", "surname": "Hart", "stype": "Senior"}
    cases = [
        (("authorised", "add", key | new_sailor), "unknown_sailor"),
        (("sailors", "create", new_sailor | details), None),
        (("authorised", "add", key | new_sailor), None),
        (make_create_trip_form(4, 5, skipper="s7"), None),
        (("authorised", "remove", key | new_sailor), None),
        (("sailors", "delete", new_sailor), "referenced"),
        (("reservations", "delete", key), None),
        (("sailors", "delete", {"email": "s3"}), None),
        (("reservations", "create", key | new_sailor), None),
        (("authorised", "add", key | {"sailor": "s3"}), "unknown_sailor"),
        (make_create_trip_form(1, 2, skipper="s4"), "not_authorised"),
        (make_create_trip_form(1, 2, skipper="s7"), None),
        (("authorised", "remove", key | new_sailor), "is_responsible"),
        (("authorised", "remove", key | {"sailor": "s1"}), "last_authorised"),
    ]
    data_dir = write_tables(
        tmp_path, with_requests(make_small_club(), *(form for form, _ in cases))
    )

    def check(n_commits):
        store_dir = tmp_path / f"store-{n_commits}"
        outcomes_df = jobs.replay_all_requests(
            spark, data_dir, store_dir=store_dir, n_commits=n_commits
        )
        assert get_rejection_reasons(outcomes_df) == [reason for _, reason in cases]
        assert Ledger.open(spark, data_dir, store_dir).store.version == n_commits
        assert_store_equals(
            spark, data_dir, store_dir, OneByOne(read_tables(data_dir)).run()
        )

    for_each([1, 2], check)


def make_delete_trip_form(takeoff: int) -> tuple[str, str, dict]:
    return (
        "trips",
        "delete",
        make_key_fields("b1") | {"takeoff": f"2025-06-{takeoff:02}"},
    )


def test_deleting_trip_rewrites_one_file_and_id_is_not_reused(spark, tmp_path):
    other_trips = [make_trip(n, 1, 2, cni=f"c{n}") for n in range(5, 400)]
    club = make_small_club() | {"trips": [*other_trips, make_trip(400, 1, 4)]}
    forms = [
        make_delete_trip_form(1),
        make_create_trip_form(4, 5),
        make_delete_trip_form(4),
        make_create_trip_form(4, 5),
        make_delete_trip_form(1),
    ]
    forms[-1][2]["rkey"] = forms[-1][2]["rkey"].replace("b1", "c200")
    store_dir, file_sets = tmp_path / "a store", []
    for n_requests in range(1, 6):
        data_dir = write_tables(
            tmp_path / str(n_requests), with_requests(club, *forms[:n_requests])
        )
        job = jobs.delete_trips if n_requests % 2 else jobs.register_trips
        job(spark, data_dir, store_dir=store_dir)
        file_sets.append(
            set(VersionedStore(spark, store_dir).read("trips").inputFiles())
        )

    store = VersionedStore(spark, store_dir)
    assert (
        len(file_sets[-2]) > 5
        and len(file_sets[-2] - file_sets[-1])
        == len(file_sets[-1] - file_sets[-2])
        == 1
    )
    stored_ids = rows_of(spark.read.parquet(*store.folders("trips")), "trip_id")
    assert sorted(stored_ids) == [(n,) for n in (*range(5, 200), *range(201, 400), 402)]
    new_ids = rows_of(store.read(OUTCOME_LOG).orderBy("request_id"), "trip_id")
    assert new_ids == [(None,), (401,), (None,), (402,), (None,)]


def test_new_trip_ids_fill_gap_when_ids_reach_both_bigint_limits(spark, tmp_path):
    existing_ids = (-(2**63), -(2**62), 2**63 - 1)
    club = make_small_club() | {
        "trips": [make_trip(trip_id, 1, 2) for trip_id in existing_ids]
    }
    tables = with_requests(
        club, make_create_trip_form(4, 5), make_create_trip_form(5, 6)
    )
    tables["form_requests"][1]["request_id"] = 2**63 - 1
    jobs.register_trips(
        spark, write_tables(tmp_path, tables), store_dir=tmp_path / "store"
    )
    stored_ids = rows_of(
        VersionedStore(spark, tmp_path / "store").read("trips"), "trip_id"
    )
    assert sorted(stored_ids) == sorted(
        (n,) for n in (*existing_ids, existing_ids[1] + 1, existing_ids[1] + 2)
    )
