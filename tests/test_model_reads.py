"""Test that loading both models deduplicates only where needed and detects duplicates once."""

from unittest.mock import Mock

from keelbook.loads import rebuild
from keelbook.operators import sparse
from keelbook.sources.registry import Registry
from keelbook.workflows.model_answers import load_models
from tests.planting import (
    make_reservation,
    make_club_with_rows,
    to_decimal_degrees,
    make_crew_member,
    make_trip,
)
from tests.support import assert_same_rows, rows_of, write_tables


def test_deduplication_is_not_repeated_per_lookup_or_model(spark, tmp_path, scanned):
    extra_rows = {
        "reservations": [make_reservation(1, 5)],
        "crew": [
            make_crew_member(1, 5, "s3"),
            make_crew_member(1, 5, None),
            make_crew_member(1, 5, "s1") | {"cni": None},
        ]
        * 2,
        "trips": [
            make_trip(5, 4, 4),
            make_trip(6, 5, 5),
            make_trip(7, 5, 5),
            make_trip(8, 9, 9, cni=None),
        ]
        * 2,
    }
    extracts = Registry.read(
        spark, write_tables(tmp_path / "data", make_club_with_rows(extra_rows))
    )
    load_models(extracts, str(tmp_path / "models"), "once_")
    orphan_reasons = ("sailor_not_loaded", "reservation_not_loaded")
    models = [
        ("id_key", "participates", 7, ("crosses", "trip_not_loaded")),
        ("natural_key", "authorised", 5, ("trip", "not_unique")),
    ]
    for model, crew_table, n_trips, repeated_rejection in models:
        rejected = rows_of(
            spark.table(f"once_{model}_model.refused_rows"), "table_name", "reason"
        )
        trip_rejections = [
            ("trip", "reservation_not_loaded"),
            repeated_rejection,
            repeated_rejection,
        ]
        assert_same_rows(
            rejected,
            [*((crew_table, reason) for reason in orphan_reasons), *trip_rejections],
        )
        assert spark.table(f"once_{model}_model.{crew_table}").count() == 10
        assert spark.table(f"once_{model}_model.trip").count() == n_trips
    # The models share the scans that detect duplicates, fetch them and collect foreign keys for
    # two or three parent tables. Each model then writes its valid and rejected rows; crossings,
    # overlaps and key conflicts add five scans.
    assert scanned.count("crew") == 2 + 2 + 2 * 2
    assert scanned.count("trips") == 2 + 3 + 2 * 2 + 5


def test_duplicate_search_is_reused_only_for_same_rows_and_keys_in_context(
    spark, monkeypatch
):
    source_df = spark.range(6).selectExpr("nullif(id % 4, 0) AS k", "id % 2 AS v")
    monkeypatch.setattr(
        sparse, "repeated_values", search_spy := Mock(wraps=sparse.repeated_values)
    )

    def deduplicate_and_count_searches(df, keys):
        assert_same_rows(
            rows_of(sparse.deduplicate_sparse(df, keys)), rows_of(df.distinct())
        )
        return search_spy.call_count

    with sparse.searched_once(spark, [(source_df, ["k"])]):
        assert deduplicate_and_count_searches(source_df.select("k"), ["k"]) == 1
        assert deduplicate_and_count_searches(source_df, ["v"]) == 2
        assert deduplicate_and_count_searches(source_df.union(source_df), ["k"]) == 3
    assert deduplicate_and_count_searches(source_df, ["k"]) == 4


def test_cached_duplicates_are_reused_only_for_unchanged_columns(spark):
    source_df = spark.range(12).selectExpr(
        "nullif(id % 9, 0) AS k", "id % 2 AS v", "id % 3 AS w"
    )
    with sparse.searched_once(spark, [(source_df, ["k"])]):
        for df, n_scans in [
            (source_df.select("w", "k"), 1),
            (source_df.selectExpr("k", "v AS w"), 2),
        ]:
            deduped_df = sparse.deduplicate_sparse(df, ["k"])
            assert_same_rows(rows_of(deduped_df), rows_of(df.distinct()))
            assert (
                str(deduped_df._jdf.queryExecution().optimizedPlan()).count("Range")
                == n_scans
            )


def test_foreign_keys_to_same_parent_share_lookup_with_separate_rejection_reasons(
    spark, tmp_path, monkeypatch
):
    unknown_origin_lat, unknown_destination_lat = to_decimal_degrees(1, 2)
    extra_rows = {
        "crew": [make_crew_member(1, 5, "stranger"), make_crew_member(1, 5, None)] * 2,
        "trips": [
            make_trip(5, 6, 6, from_latitude=unknown_origin_lat),
            make_trip(6, 7, 7, to_latitude=unknown_destination_lat),
            make_trip(7, 8, 8, to_longitude=None),
            make_trip(8, 9, 9, skipper="outsider"),
        ],
    }
    monkeypatch.setattr(
        rebuild, "_odd_keys", lookup_spy := Mock(wraps=rebuild._odd_keys)
    )
    extracts = Registry.read(
        spark, write_tables(tmp_path / "data", make_club_with_rows(extra_rows))
    )
    load_models(extracts, str(tmp_path / "models"), "shared_")
    reasons = [
        "origin_not_loaded",
        "destination_not_loaded",
        "missing_value",
        "skipper_not_loaded",
    ]
    for model in ("id_key", "natural_key"):
        rejected_df = spark.table(f"shared_{model}_model.refused_rows").filter(
            "table_name != 'crosses'"
        )
        expected = [(reason,) for reason in (*reasons, *["sailor_not_loaded"] * 2)]
        assert_same_rows(rows_of(rejected_df, "reason"), expected)
    # Both models look up reservations, sailors and locations; one also looks up boats and seniors.
    assert lookup_spy.call_count == 2 * 3 + 2
