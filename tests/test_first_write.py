"""Test that a table's first write applies deletes in its sort shuffle, matching an anti join."""

import pytest

from keelbook.sources.ledger import Delta, Ledger
from keelbook.sources.schema import CREW_KEY, RESERVATION_KEY
from tests.planting import june_date, make_crew_member
from tests.support import (
    assert_same_rows,
    rows_of,
    new_session_with_group_limit,
    write_tables,
)

CREW_SCHEMA = (
    "start_date date, end_date date, country string, cni string, sailor string"
)


def make_crew_row(cni: str | None, sailor: str | None) -> tuple:
    return june_date(1), june_date(5), "Portugal", cni, sailor


@pytest.mark.parametrize(("max_rows", "n_scans"), [(1000, 1), (5, 2)])
def test_deletes_need_extra_scan_only_for_hot_keys(
    spark, tmp_path, scanned, max_rows, n_scans
):
    session = new_session_with_group_limit(spark, max_rows)
    crew_keys = [
        (cni, sailor)
        for cni in ("b1", "b2", None)
        for sailor in ("s1", "s2", "s3", None)
    ]
    crew_rows = [
        make_crew_member(1, 5, sailor) | {"cni": cni} for cni, sailor in crew_keys
    ]
    conflicting_row = make_crew_member(1, 5, "s3", is_responsible=None)
    ledger = Ledger.open(
        session, write_tables(tmp_path, {"crew": [*crew_rows, conflicting_row] * 2})
    )

    def make_crew_df(*pairs):
        return session.createDataFrame(
            [make_crew_row(*pair) for pair in pairs], CREW_SCHEMA
        )

    deleted_df = make_crew_df(
        ("b1", "s1"),
        ("b1", "s1"),
        ("b1", "s2"),
        ("b1", None),
        (None, "s1"),
        ("b9", "s1"),
    )
    cancelled_df = make_crew_df(("b2", None), ("b2", None), (None, None)).select(
        *RESERVATION_KEY
    )
    inserted_df = make_crew_df(("b1", "s2"), ("b1", "s3"), ("b2", "s4"), ("b2", "s4"))
    delta = Delta(
        inserted_df.selectExpr("*", "false AS is_responsible"),
        [deleted_df, cancelled_df],
    )
    ledger.commit({"crew": delta}, logs={})

    expected_keys = [
        ("b1", "s2"),
        ("b1", "s3"),
        ("b1", None),
        ("b2", "s4"),
        *crew_keys[-4:],
    ]
    expected = [
        *((*make_crew_row(*pair), False) for pair in expected_keys),
        (*make_crew_row("b1", "s3"), None),
    ]
    assert_same_rows(
        rows_of(ledger.current().rows("crew"), *CREW_KEY, "is_responsible"), expected
    )
    assert (
        ledger.store.read("crew").columns == ledger.extracts._open_table("crew").columns
    )
    assert scanned.count("crew") == n_scans


def test_deletes_and_deduplication_share_one_shuffle_and_sort(spark, club_dir, capsys):
    ledger = Ledger.open(spark, club_dir)
    trips_df = ledger.extracts.rows("trips").filter("cni = 'b1'")
    delete_keys = [
        trips_df.select(*RESERVATION_KEY, "takeoff"),
        trips_df.select(*RESERVATION_KEY),
    ]
    ledger._rows_to_write("trips", Delta(trips_df, delete_keys), None).explain()
    plan = capsys.readouterr().out
    assert [plan.count(operator) for operator in ("Exchange", "Sort [", "Join")] == [
        1,
        1,
        0,
    ]
