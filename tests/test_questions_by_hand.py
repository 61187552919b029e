"""Check listings, reports and request handling on the small club against hand-computed results."""

from datetime import date

from tests.planting import (
    RESERVATION_KEY_SCHEMA,
    JobTestCase,
    make_reservation,
    to_decimal_degrees,
    june_date,
    key,
    make_row,
    make_crew_member,
    make_request,
    make_trip,
)
from tests.small_club import SAILORS

B1_RESERVATION_KEY = "2025-06-01||2025-06-05||Portugal||b1"
NAME_SCHEMA = "firstname string, surname string"
POINT_SCHEMA_TEMPLATE = "{0}latitude decimal(8,6), {0}longitude decimal(9,6)"
SAILOR_WITHOUT_SURNAME = make_row(
    "sailors", email="s0", surname=None, subtypes=["Senior", "Junior"]
)

CASES = {
    "trip_routes": JobTestCase(
        {"trips": [make_trip(5, 1, 2), make_trip(6, 4, 5, cni="unknown")]},
        "country_name_origin string, country_name_dest string, cni_boat string, "
        "trip_start_date date",
        [
            *[("Portugal", "Portugal", "b1", june_date(1))] * 2,
            ("Portugal", "Portugal", "b2", date(2025, 7, 10)),
            ("Spain", "Portugal", "b3", date(2025, 8, 1)),
            ("Portugal", "Spain", "b4", date(2025, 9, 1)),
        ],
    ),
    "eligible_skippers": JobTestCase(
        {
            "crew": [
                make_crew_member(1, 5, "s1"),
                make_crew_member(1, 5, "s1"),
                make_crew_member(1, 5, "x"),
                make_crew_member(8, 9, "s2"),
            ]
        },
        f"{RESERVATION_KEY_SCHEMA}, sailor string, {NAME_SCHEMA}, row_no bigint",
        [
            (*key(boat), sailor, *SAILORS[sailor][:2], row_no)
            for boat, sorted_sailors in {
                "b1": ("s3", "s1", "s4"),
                "b2": ("s2", "s1"),
                "b3": ("s5", "s6"),
                "b4": ("s2", "s1"),
                "b5": ("s4", "s6"),
            }.items()
            for row_no, sailor in enumerate(sorted_sailors, 1)
        ],
    ),
    "country_traffic_totals": JobTestCase(
        {"trips": [make_trip(5, 4, 5, country="Spain", cni="b3")] * 2},
        "level string, country_name_origin string, country_name_dest string, "
        "n_trips bigint, n_boats bigint, n_foreign_flag bigint",
        [
            ("pair", "Portugal", "Portugal", 3, 3, 1),
            ("pair", "Portugal", "Spain", 1, 1, 0),
            ("pair", "Spain", "Portugal", 1, 1, 0),
            ("origin", "Portugal", None, 4, 4, 1),
            ("origin", "Spain", None, 1, 1, 0),
            ("destination", None, "Portugal", 4, 3, 1),
            ("destination", None, "Spain", 1, 1, 0),
            ("all", None, None, 5, 4, 1),
        ],
    ),
    "fleet_usage_report": JobTestCase(
        {
            "reservations": [
                make_reservation(8, 9),
                make_reservation(10, 11),
                make_reservation(10, 11),
            ]
        },
        "section string, answer string",
        [
            *(("used", boat) for boat in ("b1", "b2", "b3", "b4")),
            *(("idle", boat) for boat in ("b1", "b1", "b5", "b6")),
            ("responsible", "b1"),
            *(("uncertified", name) for name in ("Bo Lund", "Flo Vega")),
        ],
    ),
    "skipper_country_coverage": JobTestCase(
        {
            "trips": [
                make_trip(5, 4, 5, skipper="s3", to_latitude=None),
                make_trip(6, 5, 5, skipper="S3"),
            ]
        },
        "skipper string, country_name string, n_visited bigint, n_locations bigint, "
        "is_complete boolean",
        [
            *((skipper, "Portugal", 2, 2, True) for skipper in ("s1", "s4")),
            *((skipper, "Portugal", 1, 2, False) for skipper in ("s2", "s3", "s6")),
            *((skipper, "Spain", 1, 1, True) for skipper in ("s2", "s6")),
        ],
    ),
    "list_sailors": JobTestCase(
        {
            "sailors": [
                SAILOR_WITHOUT_SURNAME,
                make_row("sailors", email="s7", surname="de Sá", subtypes=None),
            ]
        },
        f"email string, {NAME_SCHEMA}, sailor_type string, row_no bigint",
        [
            ("s2", "Bo", "Lund", "Senior", 1),
            ("s3", "Cy", "Marr", "Junior", 2),
            ("s1", "Ana", "Reis", "Senior", 3),
            ("s4", "Di", "Santos", "Senior", 4),
            ("s5", "Ed", "Santos", "Junior", 5),
            ("s6", "Flo", "Vega", "Senior", 6),
            ("s7", "Ana", "de Sá", "—", 7),
            ("s0", "Ana", None, "Junior", 8),
        ],
    ),
    "list_seniors": JobTestCase(
        {"sailors": [SAILOR_WITHOUT_SURNAME]},
        f"email string, {NAME_SCHEMA}, label string, row_no bigint",
        [
            ("s2", "Bo", "Lund", "Bo Lund <s2>", 1),
            ("s1", "Ana", "Reis", "Ana Reis <s1>", 2),
            ("s4", "Di", "Santos", "Di Santos <s4>", 3),
            ("s6", "Flo", "Vega", "Flo Vega <s6>", 4),
            ("s0", "Ana", None, None, 5),
        ],
    ),
    "list_boats": JobTestCase(
        {"boats": [make_row("boats", cni="B9", boat_name=None)]},
        "country string, cni string, name string, boat_key string, label string, row_no bigint",
        [
            ("Portugal", "B9", None, "Portugal||B9", None, 1),
            ("Portugal", "b1", "b1", "Portugal||b1", "b1 (Portugal, b1)", 2),
            ("Portugal", "b2", "b2", "Portugal||b2", "b2 (Portugal, b2)", 3),
            ("Portugal", "b4", "b4", "Portugal||b4", "b4 (Portugal, b4)", 4),
            ("Romania", "b6", "b6", "Romania||b6", "b6 (Romania, b6)", 5),
            ("Spain", "b3", "b3", "Spain||b3", "b3 (Spain, b3)", 6),
            (
                "United Kingdom",
                "b5",
                "b5",
                "United Kingdom||b5",
                "b5 (United Kingdom, b5)",
                7,
            ),
        ],
    ),
    "latest_reservation": JobTestCase({}, RESERVATION_KEY_SCHEMA, [key("b5")]),
    "skipper_is_authorised": JobTestCase(
        {
            "form_requests": [
                make_request(
                    1,
                    "trips",
                    "create",
                    rkey=f" {B1_RESERVATION_KEY} ",
                    skipper="\xa0s3",
                ),
                make_request(2, "trips", None, rkey=B1_RESERVATION_KEY, skipper="s1"),
                make_request(
                    3,
                    "trips",
                    "create",
                    rkey=B1_RESERVATION_KEY.replace("06-01", "06-31"),
                    skipper="s4",
                ),
                make_request(
                    4, "authorised", "add", rkey=B1_RESERVATION_KEY, skipper="s4"
                ),
            ]
        },
        f"{RESERVATION_KEY_SCHEMA}, sailor string, is_authorised boolean",
        [(*key("b1"), "s3", True), (*key("b1"), "s1", False)],
    ),
    "reservation_lookups": JobTestCase(
        {
            "form_requests": [
                make_request(1, "authorised", " ", rkey=B1_RESERVATION_KEY),
                make_request(2, "authorised", None, rkey=f"{B1_RESERVATION_KEY}x"),
                make_request(3, "authorised", "add", rkey=B1_RESERVATION_KEY),
            ],
            "crew": [make_crew_member(1, 5, "stranger")] * 2,
        },
        f"request_id bigint, {RESERVATION_KEY_SCHEMA}, responsible string, {NAME_SCHEMA}, n_authorised bigint",
        [
            (1, *key("b1"), "s4", "Di", "Santos", 3),
            (2, june_date(1), june_date(5), "Portugal", "b1x", None, None, None, 0),
        ],
    ),
    "sailor_peak_bookings": JobTestCase(
        {
            "crew": [
                make_crew_member(5, 7, "s3"),
                make_crew_member(6, 7, "s4"),
                make_crew_member(4, 2, "s4"),
            ]
        },
        "sailor string, n_reservations bigint, peak bigint, first_peak_date date",
        [
            ("s1", 2, 1, date(2025, 7, 10)),
            ("s2", 2, 1, date(2025, 7, 10)),
            ("s3", 2, 2, june_date(5)),
            ("s4", 3, 1, june_date(1)),
            ("s5", 1, 1, date(2025, 8, 1)),
            ("s6", 2, 1, date(2025, 8, 1)),
        ],
    ),
    "boats_at_sea_daily": JobTestCase(
        {
            "trips": [
                make_trip(5, 2, 2),
                make_trip(6, 4, 4, cni="b2"),
                make_trip(7, 9, 8),
            ]
        },
        "boat_country string, sea_date date, n_boats bigint, n_takeoffs bigint, n_arrivals bigint",
        [
            ("Portugal", june_date(1), 1, 1, 0),
            ("Portugal", june_date(2), 1, 1, 1),
            ("Portugal", june_date(3), 1, 0, 0),
            ("Portugal", june_date(4), 2, 1, 2),
            *(
                ("Portugal", date(2025, 7, n), 1, int(n == 10), int(n == 14))
                for n in range(10, 15)
            ),
            *(
                ("Spain", date(2025, 8, n), 1, int(n == 1), int(n == 4))
                for n in range(1, 5)
            ),
            *(
                ("Portugal", date(2025, 9, n), 1, int(n == 1), int(n == 3))
                for n in range(1, 4)
            ),
        ],
    ),
    "fewest_legs_from_country": JobTestCase(
        {
            "trips": [
                make_trip(n, 4, 5)
                | dict(
                    zip(
                        (
                            "from_latitude",
                            "from_longitude",
                            "to_latitude",
                            "to_longitude",
                        ),
                        leg,
                    )
                )
                for n, leg in (
                    (5, to_decimal_degrees(42, -8, 44, 28)),
                    (6, to_decimal_degrees(46, 6, 38, -9)),
                )
            ]
        },
        f"{POINT_SCHEMA_TEMPLATE.format('')}, n_legs int",
        [
            (*to_decimal_degrees(38, -9), 0),
            (*to_decimal_degrees(41, -8), 0),
            (*to_decimal_degrees(42, -8), 1),
            (*to_decimal_degrees(44, 28), 2),
            (*to_decimal_degrees(46, 6), None),
            (*to_decimal_degrees(50, "-0.5"), None),
        ],
    ),
    "approx_frequent_routes": JobTestCase(
        {
            "trips": [
                make_trip(5, 4, 5),
                make_trip(5, 4, 5),
                make_trip(6, 5, 5, to_latitude=None),
            ]
        },
        f"{POINT_SCHEMA_TEMPLATE.format('from_')}, {POINT_SCHEMA_TEMPLATE.format('to_')}, n_trips bigint",
        [
            (*to_decimal_degrees(38, -9, 41, -8), 2),
            (*to_decimal_degrees(41, -8, 38, -9), 1),
            (*to_decimal_degrees(42, -8, 41, -8), 1),
            (*to_decimal_degrees(38, -9, 42, -8), 1),
        ],
    ),
    "clean_and_route_requests": JobTestCase(
        {
            "form_requests": [
                *[
                    make_request(
                        1, "sailors", " CREATE", email=" A@b\x1f", stype="Junior"
                    )
                ]
                * 2,
                make_request(2, "authorised", "create", sailor="s1"),
                make_request(3, "trips", "\t"),
                make_request(4, "Trips", "delete"),
            ]
        },
        "request_id bigint, form_action string, job string, status string, "
        "field_values array<string>, empty_fields array<string>",
        [
            (
                *(1, "create", "create_sailors", "routed"),
                ["A@b", "", "", "junior"],
                ["firstname", "surname"],
            ),
            (2, "create", None, "err", [], []),
            (3, "", None, "ignored", [], []),
            (4, "delete", None, "err", [], []),
        ],
    ),
    "decode_request_keys": JobTestCase(
        {
            "form_requests": [
                make_request(
                    1,
                    "trips",
                    None,
                    rkey="a|| b ||c||d",
                    from_loc="a|||b",
                    to_loc="1|| ",
                ),
                make_request(2, "sailors", None, rkey="a||b||c", boat_key=" x ||y||z"),
            ]
        },
        "request_id bigint, field string, is_valid boolean, pieces array<string>",
        [
            (1, "rkey", True, ["a", "b", "c", "d"]),
            (1, "from_loc", True, ["a", "|b"]),
            (1, "to_loc", False, None),
            (2, "rkey", False, None),
            (2, "boat_key", True, ["x ", "y||z"]),
        ],
    ),
    "ensure_date_intervals": JobTestCase(
        {
            "form_requests": [
                make_request(
                    n,
                    "reservations",
                    "Create",
                    start_date=f"2025-06-{start_day}",
                    end_date=f" {end_date}",
                )
                for n, start_day, end_date in (
                    (1, "01", "2025-06-05"),
                    (3, "09", "2025-06-09"),
                    (2, "09", "2025-06-09"),
                    (4, "10", "2025-06-09"),
                    (5, "9", "2025-06-12"),
                )
            ]
        },
        "start_date date, end_date date, inserted_by bigint",
        [
            *((*key(boat)[:2], None) for boat in ("b1", "b2", "b3", "b4", "b5")),
            (june_date(9), june_date(9), 2),
        ],
    ),
}


def test_jobs_match_hand_computed_results(spark, tmp_path, for_each):
    for_each(CASES, lambda job: CASES[job].check(job, spark, tmp_path / job))
