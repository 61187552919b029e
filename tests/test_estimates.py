"""Test that approximate aggregations stay within their stated error bounds."""

import math

import pytest

from keelbook.plans import jobs
from tests import brute_force
from tests.support import rows_of, run_sql


def test_approx_active_sailors_is_within_tolerance(
    spark, messy_dir, sample_dir, for_each
):
    query = """SELECT boat_country, coalesce(year(start_date)::TEXT, 'all'), count(DISTINCT sailor)
               FROM crew GROUP BY boat_country, ROLLUP (year(start_date))"""

    def check(data_dir):
        result = jobs.approx_active_sailors(spark, data_dir)
        estimates = {row[:2]: row[2] for row in rows_of(result)}
        exact_counts = {row[:2]: row[2] for row in run_sql(query, data_dir)[1]}
        assert estimates == pytest.approx(exact_counts, rel=0.03, abs=1)

    for_each([messy_dir, sample_dir], check)


def test_distance_quantiles_are_within_rank_error(
    spark, messy_dir, sample_dir, for_each
):
    query = """SELECT DISTINCT trip_id, boat_class,
                       from_latitude, from_longitude, to_latitude, to_longitude
                FROM trips t JOIN boats b ON b.country = t.boat_country AND b.cni = t.cni"""

    def check(data_dir):
        distances = {}
        for row in run_sql(query, data_dir)[1]:
            if None not in row:
                km = brute_force.great_circle_metres(row[2:4], row[4:]) / 1000
                distances.setdefault(row[1], []).append(km)
        estimates = rows_of(jobs.approx_trip_distance_quantiles(spark, data_dir))
        assert {row[0]: row[1] for row in estimates} == {
            k: len(v) for k, v in distances.items()
        }
        for boat_class, n, *quantiles in estimates:
            sorted_km = sorted(distances[boat_class])
            for probability, km in zip((0.5, 0.9, 0.99), quantiles):
                min_rank = max(1, math.floor((probability - 0.005) * n))
                max_rank = min(n, math.ceil((probability + 0.005) * n))
                assert (
                    sorted_km[min_rank - 1] - 0.001
                    <= km
                    <= sorted_km[max_rank - 1] + 0.001
                )

    for_each([messy_dir, sample_dir], check)
