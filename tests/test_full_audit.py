"""Test that the full audit finds and stores the same violations as the individual audits."""

import json
from collections import Counter
from decimal import Decimal

import pytest

from keelbook.audits import full, jobs
from keelbook.loads import jobs as loads
from keelbook.sources.registry import Registry
from keelbook.sources.schema import TABLES
from keelbook.sources.store import VersionedStore
from keelbook.specifications import get_specifications
from tests.planting import make_club_with_rows, make_row, make_trip
from tests.support import rows_of, run_sql, write_tables

# Source extract for each model table that can reject a record directly, not just via its parent.
EXTRACT_BY_TABLE = {
    "country": "countries",
    **dict.fromkeys(("participates", "authorised"), "crew"),
    **dict.fromkeys(("certificate", "sailing_certificate"), "certificates"),
    **dict.fromkeys(("valid_for", "valid_in"), "certificates"),
    **dict.fromkeys(("trip", "crosses"), "trips"),
    **{
        name: f"{name}s"
        for name in ("boat", "sailor", "location", "jurisdiction", "reservation")
    },
    "boat_class": "boat_classes",
}


@pytest.fixture(scope="module")
def audited(spark, messy_dir, tmp_path_factory):
    """Run the full audit on the messy tables and return the counts and stored violations."""
    store_dir = tmp_path_factory.mktemp("audit")
    counts = rows_of(jobs.full_integrity_audit(spark, messy_dir, store_dir=store_dir))
    return counts, rows_of(VersionedStore(spark, store_dir).read(full.VIOLATIONS_TABLE))


def test_counts_and_stored_violations_match_individual_audits(messy_dir, audited):
    counts, violations = audited
    assert Counter({row[:3]: row[3] for row in counts}) == Counter(
        row[:3] for row in violations
    )

    expected = {}
    for audit in (audit for audit in full.AUDITS if audit.name != "model_rules"):
        _, rows = run_sql(get_specifications()[f"audit_{audit.name}"], messy_dir)
        if audit.name == "trip_overlap":
            rows = {trip_id for row in rows for trip_id in row[:2]}
        if audit.name == "location_spacing":
            rows = {point for row in rows for point in (row[:2], row[2:4])}
        expected[audit.name] = len(rows)
    assert Counter(row[0] for row in violations if row[0] != "model_rules") == expected


@pytest.mark.parametrize(
    "rebuild", [loads.rebuild_natural_key_model, loads.rebuild_id_key_model]
)
def test_reports_all_directly_rejected_records(spark, messy_dir, audited, rebuild):
    rebuild(spark, messy_dir, namespace="audited")
    rejected = set()
    for table, reason, record in rows_of(spark.table("audited.refused_rows")):
        if not reason.endswith("_not_loaded"):
            values, extract = (
                json.loads(record, parse_float=Decimal),
                EXTRACT_BY_TABLE[table],
            )
            key = (values[column] for column in TABLES[extract].key)
            parts = (
                f"{value:.6f}" if isinstance(value, Decimal) else str(value)
                for value in key
            )
            rejected.add((extract, "||".join(parts)))
    assert (
        len(rejected) > 50
        and rejected - {(row[1], row[3]) for row in audited[1]} == set()
    )


def test_reports_violations_of_rebuild_only_constraints(spark, tmp_path):
    def make_certificate(certificate_id, *max_lengths):
        entries = [
            {"country_name": "Spain", "max_length": Decimal(m)} for m in max_lengths
        ]
        return make_row(
            "certificates", certificate_id=certificate_id, valid_for=entries
        )

    extra_rows = {
        "boats": [make_row("boats", country="Spain"), make_row("boats", cni="B2")] * 2,
        "boat_classes": [
            {"class_name": "c" * n, "max_length": Decimal(1)} for n in (30, 31)
        ],
        "certificates": [make_certificate(8, 10, 12), make_certificate(9, 10, 10)],
        "trips": [make_trip(5, 4, 5, crosses=["PRT", None])],
    }
    registry = Registry.read(
        spark, write_tables(tmp_path / "data", make_club_with_rows(extra_rows))
    )
    store = VersionedStore(spark, tmp_path / "store")
    full.run_audits(
        registry, store, [audit for audit in full.AUDITS if audit.name == "model_rules"]
    )
    assert sorted(rows_of(store.read(full.VIOLATIONS_TABLE), "rule", "row_key")) == [
        ("named_waters", "5"),
        ("one_boat_per_cni", "Portugal||b1"),
        ("one_boat_per_cni", "Spain||b1"),
        ("one_limit_per_country", "8"),
        ("short_class_name", "c" * 31),
    ]
