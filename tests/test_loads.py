"""Test the output and idempotency of the load jobs."""

import json
from collections import Counter
from decimal import Decimal

import pytest

from keelbook.loads import jobs, text_rows
from keelbook.sources.files import FileSystemClient
from keelbook.sources.store import VersionedStore
from tests.small_club import get_reservation_key, make_small_club
from tests.support import assert_same_rows, day, rows_of, write_tables

NEW_BOAT = {
    "country": "Spain",
    "cni": "b7",
    "boat_name": "Tern",
    "boat_class": "small",
    "boat_length": "+7.005",
    "year_of_registr": "02001",
}


def with_load_rows(*rows: tuple[str, dict]) -> dict:
    load_rows = [
        {"load_id": n, "batch_date": day(1), "target_table": target}
        | {"column_names": list(values), "column_values": list(values.values())}
        for n, (target, values) in enumerate(rows)
    ]
    return {**make_small_club(), "load_rows": load_rows * 2}


def test_append_converts_types_and_is_idempotent(spark, tmp_path):
    start, end, country, cni = map(str, get_reservation_key("b1").values())
    reservation_key = {
        "start_date": start,
        "end_date": end,
        "boat_country": country,
        "cni": cni,
    }
    tables = with_load_rows(
        ("boats", NEW_BOAT),
        ("boats", NEW_BOAT | {"boat_name": "Second"}),
        ("crew", reservation_key | {"sailor": "s1", "is_responsible": None}),
        ("crew", reservation_key | {"sailor": "s1"}),
    )
    data_dir = write_tables(tmp_path / "data", tables)
    for _ in range(2):
        log_df = jobs.append_load_rows(spark, data_dir, store_dir=tmp_path / "store")
        assert log_df.count() == 4

    store = VersionedStore(spark, tmp_path / "store")
    boats = rows_of(store.read("boats"))
    crew = rows_of(store.read("crew"))
    assert (len(boats), len(crew), store.read("locations").count()) == (7, 11, 6)
    assert ("Spain", "b7", "Tern", "small", Decimal("7.01"), 2001, None) in boats
    assert (*get_reservation_key("b1").values(), "s1", False) in crew
    rejected = rows_of(store.read(text_rows.REJECTED_ROWS), "load_id", "reason")
    assert sorted(rejected) == [(1, "duplicate"), (2, "missing_value")]


def test_boat_upsert_is_idempotent(spark, tmp_path):
    tables = with_load_rows(
        ("boats", NEW_BOAT),
        ("boats", NEW_BOAT | {"boat_name": "Later"}),
        ("boats", NEW_BOAT | {"cni": "b3"}),
        ("boats", NEW_BOAT | {"boat_length": "0.004"}),
    )
    data_dir = write_tables(tmp_path / "data", tables)
    first_run, second_run = (
        rows_of(jobs.merge_boat_register(spark, data_dir, store_dir=tmp_path / "store"))
        for _ in range(2)
    )
    changed = {(row[1], row[2], row[-1]) for row in first_run if row[-1] != "unchanged"}
    assert changed == {("b7", "Later", "inserted"), ("b3", "Tern", "updated")}
    assert_same_rows(second_run, [(*row[:-1], "unchanged") for row in first_run])
    stored_df = spark.read.parquet(
        *VersionedStore(spark, tmp_path / "store").folders("boats")
    )
    assert_same_rows(rows_of(stored_df), [row[:-1] for row in first_run])
    invalid_df = VersionedStore(spark, tmp_path / "store").read(text_rows.INVALID_BOATS)
    assert rows_of(invalid_df, "load_id", "reason") == [(3, "check_failed")]


def test_surrogate_keys_join_to_correct_records(spark, club_dir):
    jobs.rebuild_id_key_model(spark, club_dir, namespace="club")
    crossings_df = spark.sql(
        """SELECT cni, flag_iso_code, email, category, is_responsible, o.name, d.name, j.name
           FROM club.trip t
           JOIN club.reservation r USING (reservation_id)
           JOIN club.participates p USING (reservation_id)
           JOIN club.boat b ON b.cni = r.boat_cni
           JOIN club.sailor s ON s.sailor_id = p.sailor_id
           JOIN club.location o ON o.location_id = t.start_location
           JOIN club.location d ON d.location_id = t.end_location
           JOIN club.crosses c USING (trip_id)
           JOIN club.jurisdiction j USING (jurisdict_id)
           WHERE trip_id = 3 AND sequence_no = 2 AND s.sailor_id != t.skipper_id"""
    )
    assert rows_of(crossings_df) == [
        ("b3", "ESP", "s5", "Junior", False, "l3", "l2", "ESP")
    ]
    assert spark.table("club.reservation").columns == [
        *("reservation_id", "boat_cni", "start_date", "end_date")
    ]


def test_rebuild_stores_rejected_rows_and_recovers_from_failed_run(
    spark, messy_dir, club_dir, tmp_path, monkeypatch
):
    def rebuild(data_dir):
        options = {"namespace": "twice", "output_dir": tmp_path}
        return rows_of(jobs.rebuild_natural_key_model(spark, data_dir, **options))

    def fail(*_):
        raise OSError("stopped for the test")

    counts = rebuild(messy_dir)
    rejected = rows_of(spark.table("twice.refused_rows"))
    assert Counter(row[0] for row in rejected) == Counter(
        {name: n for name, _, n in counts}
    )
    reason_by_country = {
        json.loads(record)["country_name"]: reason
        for table, reason, record in rejected
        if table == "country"
    }
    assert (reason_by_country["East"], reason_by_country["Void"]) == (
        "not_unique",
        "missing_value",
    )

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(FileSystemClient, "make_folder", fail)
        rebuild(club_dir)
    assert ("sailor", spark.table("twice.sailor").count()) in [
        row[:2] for row in counts
    ]

    counts = rebuild(club_dir)
    assert {
        ("sailor", 6, 0),
        ("junior", 2, 0),
        ("valid_for", 7, 0),
        ("trip", 4, 0),
    } < set(counts)
    assert spark.table("twice.refused_rows").isEmpty()


def test_rebuild_does_not_drop_managed_table(spark, club_dir):
    spark.sql("CREATE DATABASE taken")
    spark.range(3).write.saveAsTable("taken.boat")
    with pytest.raises(ValueError, match="taken.boat"):
        jobs.rebuild_id_key_model(spark, club_dir, namespace="taken")
    assert spark.table("taken.boat").count() == 3
