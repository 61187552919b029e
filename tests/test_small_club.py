"""Check queries against hand-computed results, including edge cases that are easy to misread."""

from keelbook.audits import jobs as audits
from keelbook.plans import jobs
from tests.small_club import SAILORS, get_reservation_key, make_small_club
from tests.support import assert_same_rows, day, rows_of, write_tables


def values(df, column=None) -> list:
    return sorted(row[column or 0] for row in df.collect())


def test_core_queries_match_hand_computed_results(spark, club_dir, for_each):
    expected_by_job = {
        "boats_used_in_trips": ["b1", "b2", "b3", "b4"],
        "boats_idle_rows": ["b5", "b6"],
        "boats_by_flag_and_responsible": ["b1"],
        "skippers_without_class_certificate": ["Bo Lund", "Flo Vega"],
        "countries_with_most_boats": ["Portugal"],
        "sailors_with_min_certificates": ["s4"],
        "skippers_covering_all_locations": ["s1", "s4"],
        "sailors_with_most_tripless_reservations": ["s4", "s6"],
        "longest_total_trip_duration": ["s1"],
    }

    def check_job(job):
        assert values(getattr(jobs, job)(spark, club_dir)) == expected_by_job[job]

    for_each(expected_by_job, check_job)


def test_queries_accept_parameters(spark, club_dir):
    spanish_boats_df = jobs.boats_by_flag_and_responsible(
        spark, club_dir, iso_code="ESP", surname_ending="ega"
    )
    assert values(spanish_boats_df) == ["b3"]
    certified_df = jobs.sailors_with_min_certificates(spark, club_dir, minimum=1)
    assert values(certified_df) == ["s1", "s2", "s4"]


def test_all_sailors_cover_country_without_locations(spark, club_dir):
    skippers_df = jobs.skippers_covering_all_locations(
        spark, club_dir, country="Russia"
    )
    assert values(skippers_df) == list(SAILORS)


def test_used_boat_has_one_idle_row_per_reservation_without_trips(spark, tmp_path):
    tables = make_small_club()
    tables["reservations"] += [
        {**get_reservation_key("b1"), "start_date": day(n)} for n in (1, 2, 2)
    ]
    data_dir = write_tables(tmp_path, tables)
    assert values(jobs.boats_idle_rows(spark, data_dir)) == ["b1", "b1", "b5", "b6"]
    assert values(jobs.boats_never_sailed(spark, data_dir), "name") == ["b5", "b6"]


def test_trip_view_replaces_existing_view_and_is_queryable_with_sql(
    spark, club_dir, messy_dir
):
    jobs.trip_info(spark, messy_dir)
    jobs.trip_info(spark, club_dir)
    routes_df = spark.sql(
        "SELECT country_name_origin, country_name_dest FROM trip_info"
    )
    expected = [("Portugal", "Portugal")] * 2 + [
        ("Spain", "Portugal"),
        ("Portugal", "Spain"),
    ]
    assert_same_rows(rows_of(routes_df), expected)


def test_listings_are_sorted_and_include_keys_and_labels(spark, club_dir):
    reservations = rows_of(
        jobs.list_reservations(spark, club_dir), "row_no", "rkey", "label"
    )
    assert [row[0] for row in reservations] == [1, 2, 3, 4, 5]
    assert reservations[0][1:] == (
        "2025-10-01||2025-10-02||United Kingdom||b5",
        "2025-10-01 → 2025-10-02 | b5 (United Kingdom,b5) | responsible: Flo Vega",
    )
    assert rows_of(jobs.list_locations(spark, club_dir), "location_key", "label")[
        -1
    ] == (
        "50.000000||-0.500000",
        "l4 (United Kingdom) [50.000000, -0.500000]",
    )


def test_crew_candidates_for_latest_specified_and_unknown_reservations(spark, club_dir):
    def get_candidates(**kwargs):
        return [
            row.email
            for row in jobs.crew_candidates(spark, club_dir, **kwargs).collect()
        ]

    assert get_candidates() == ["s2", "s3", "s1", "s5"]
    assert get_candidates(reservation=[*get_reservation_key("b1").values()]) == [
        "s2",
        "s1",
        "s5",
        "s6",
    ]
    assert len(
        get_candidates(reservation=["2020-01-01", "2020-01-02", "Spain", "b9"])
    ) == len(SAILORS)


def test_small_club_violates_only_certificate_coverage_rule(spark, club_dir):
    violations_df = audits.full_integrity_audit(spark, club_dir).filter(
        "n_violations > 0"
    )
    assert rows_of(violations_df, "rule", "n_violations") == [
        ("certificate_coverage", 4)
    ]
