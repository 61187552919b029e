"""Test the graph jobs against reference implementations of the standard algorithms."""

from itertools import pairwise

import pytest

from keelbook.plans import jobs
from tests import brute_force
from tests.one_by_one import key_of
from tests.support import assert_same_rows, read_tables, rows_of


def get_distinct_points(tables) -> list[tuple]:
    return sorted({(row["latitude"], row["longitude"]) for row in tables["locations"]})


def test_crew_communities(spark, messy_dir, sample_dir, for_each):
    def check(data_dir):
        crew = sorted(
            (key_of(row), row["sailor"]) for row in read_tables(data_dir)["crew"]
        )
        edges = [(a, b) for (key_a, a), (key_b, b) in pairwise(crew) if key_a == key_b]
        components = brute_force.connected_components(
            {sailor for _, sailor in crew}, edges
        )
        expected = [
            (sailor, min(members), len(members))
            for sailor, members in components.items()
        ]
        assert_same_rows(rows_of(jobs.crew_communities(spark, data_dir)), expected)

    for_each([messy_dir, sample_dir], check)


def test_location_merge_groups(spark, messy_dir, sample_dir, for_each):
    def check(data_dir):
        points = get_distinct_points(read_tables(data_dir))
        components = brute_force.connected_components(
            points, brute_force.find_pairs_within_distance(points, 1852)
        )
        expected = [
            (*point, *min(members), len(members))
            for point, members in components.items()
        ]
        assert_same_rows(rows_of(jobs.location_merge_groups(spark, data_dir)), expected)

    for_each([messy_dir, sample_dir], check)


def test_location_rank(spark, messy_dir, sample_dir, for_each):
    def check(data_dir):
        tables = read_tables(data_dir)
        points = get_distinct_points(tables)
        endpoints_by_trip = {
            t["trip_id"]: [
                (t[f"{end}_latitude"], t[f"{end}_longitude"]) for end in ("from", "to")
            ]
            for t in tables["trips"]
        }
        vertices = set(points)
        edges = [
            (a, b)
            for a, b in endpoints_by_trip.values()
            if a != b and {a, b} <= vertices
        ]
        scores = {
            row[:2]: row[2] for row in rows_of(jobs.location_rank(spark, data_dir))
        }
        assert scores == pytest.approx(brute_force.page_rank(points, edges), rel=1e-6)

    for_each([messy_dir, sample_dir], check)
