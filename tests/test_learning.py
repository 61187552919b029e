"""Test that the models beat simple baselines on held-out data without data leakage."""

from collections import Counter
from datetime import timedelta

import numpy as np

from keelbook.learning import jobs
from keelbook.learning.jobs import DEFAULT_CUTOFF
from tests.one_by_one import key_of
from tests.planting import june_date, make_trip
from tests.small_club import make_small_club
from tests.support import (
    assert_same_rows,
    day,
    read_tables,
    rows_of,
    run_sql,
    write_tables,
)


def split_visits_at_cutoff(tables, cutoff) -> tuple[dict, dict]:
    """Return each skipper's known destinations, split by takeoff before or on/after the cutoff."""
    points = {(row["latitude"], row["longitude"]) for row in tables["locations"]}
    before, after = {}, {}
    for trip in tables["trips"]:
        point = (trip["to_latitude"], trip["to_longitude"])
        if trip["skipper"] is not None and point in points:
            visits = before if trip["takeoff"] < cutoff else after
            visits.setdefault(trip["skipper"], set()).add(point)
    return before, after


def collect_recommendations(df) -> dict[str, list]:
    recommendations = {}
    for skipper, rank, *point in sorted(rows_of(df)):
        recommendations.setdefault(skipper, []).append(tuple(point))
        assert rank == len(recommendations[skipper])
    return recommendations


def test_unused_reservation_auc_meets_threshold(spark, sample_dir):
    tables = read_tables(sample_dir)
    used_keys = {key_of(trip) for trip in tables["trips"]}
    holdout_keys = {
        key_of(r) for r in tables["reservations"] if r["start_date"] >= DEFAULT_CUTOFF
    }
    predictions = rows_of(jobs.predict_unused_reservations(spark, sample_dir))
    assert_same_rows(
        [row[:5] for row in predictions],
        [(*key, key not in used_keys) for key in holdout_keys],
    )

    unused_scores = np.array(
        [score for *_, is_unused, score in predictions if is_unused]
    )
    used_scores = np.array(
        [score for *_, is_unused, score in predictions if not is_unused]
    )
    assert np.mean(unused_scores[:, None] > used_scores) >= 0.7


def test_trip_duration_mae_beats_mean_baseline(spark, sample_dir):
    predictions = rows_of(jobs.predict_trip_days(spark, sample_dir))
    holdout_query = """SELECT DISTINCT trip_id, arrival - takeoff FROM trips
                WHERE takeoff >= '2025-01-01' AND arrival >= takeoff
                  AND from_latitude + from_longitude + to_latitude + to_longitude IS NOT NULL"""
    assert_same_rows(
        [row[:2] for row in predictions], run_sql(holdout_query, sample_dir)[1]
    )

    _, actual, predicted = np.array(predictions).T
    training_rows = run_sql(
        holdout_query.replace("takeoff >= '2025", "takeoff < '2025"), sample_dir
    )[1]
    training_mean = np.mean([days for _, days in training_rows])
    assert (
        np.abs(predicted - actual).mean() <= 0.4 * np.abs(training_mean - actual).mean()
    )


def test_boat_class_prediction_changes_gradually_with_sample_size(
    spark, tmp_path, for_each
):
    def check(case):
        n_slow_trips, expected_days = case
        baseline_trips = [make_trip(n, 1, 1, cni="b2") for n in range(10, 1000)]
        slow_trips = [make_trip(-n, 1, 21) for n in range(n_slow_trips)]
        tables = make_small_club() | {
            "trips": [*baseline_trips, *slow_trips, make_trip(1, 9, 9)]
        }
        data_dir = write_tables(tmp_path / str(n_slow_trips), tables)
        predictions_df = jobs.predict_trip_days(spark, data_dir, cutoff=june_date(9))
        assert rows_of(predictions_df, "predicted_days") == [(expected_days,)]

    for_each([(0, 0), (1, 3), (5, 10), (29, 17), (30, 17)], check)


def test_recommendation_hit_rate_beats_popularity_baseline(spark, sample_dir):
    before, after = split_visits_at_cutoff(read_tables(sample_dir), DEFAULT_CUTOFF)
    visitor_counts = Counter(point for points in before.values() for point in points)
    popular = sorted(visitor_counts, key=lambda point: (-visitor_counts[point], point))
    baseline = {
        skipper: [p for p in popular if p not in visited][:5]
        for skipper, visited in before.items()
    }

    def count_hits(recommendations):
        return sum(
            not after.get(skipper, set()).isdisjoint(ports)
            for skipper, ports in recommendations.items()
        )

    assert count_hits(
        collect_recommendations(jobs.recommend_destinations(spark, sample_dir))
    ) > 1.5 * count_hits(baseline)


def test_recommends_up_to_five_unvisited_destinations(spark, messy_dir):
    tables = read_tables(messy_dir)
    points = {(row["latitude"], row["longitude"]) for row in tables["locations"]}
    before, _ = split_visits_at_cutoff(tables, DEFAULT_CUTOFF)
    recommendations = collect_recommendations(
        jobs.recommend_destinations(spark, messy_dir)
    )
    assert recommendations.keys() <= before.keys()
    assert any(len(points - visited) < 5 for visited in before.values())
    for skipper, visited in before.items():
        ports = recommendations.get(skipper, [])
        assert set(ports) <= points - visited
        assert len(set(ports)) == len(ports) == min(5, len(points - visited))


def test_segments_have_low_variance_and_are_ordered_by_activity(
    spark, sample_dir, messy_dir, for_each
):
    activity_query = """WITH trip AS (SELECT DISTINCT * FROM trips)
        SELECT DISTINCT email,
            (SELECT count(*) FROM (SELECT DISTINCT * FROM crew) WHERE sailor = email),
            (SELECT count(*) FROM trip WHERE skipper = email),
            (SELECT coalesce(sum(arrival - takeoff), 0) FROM trip
             WHERE skipper = email AND arrival > takeoff)
        FROM sailors"""

    def check(data_dir):
        sailors = rows_of(jobs.segment_sailors(spark, data_dir))
        assert_same_rows(
            [row[:4] for row in sailors], run_sql(activity_query, data_dir)[1]
        )
        assert len({row[1:] for row in sailors}) == len({row[1:4] for row in sailors})

        log_features = np.log1p([row[1:4] for row in sailors])
        scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
            axis=0
        )
        segments = [scaled_features[[row[4] == n for row in sailors]] for n in range(5)]
        inertia = sum(
            ((members - members.mean(axis=0)) ** 2).sum() for members in segments
        )
        assert inertia <= 0.2 * (scaled_features**2).sum()
        assert np.all(np.diff([members.mean() for members in segments]) > 0)

    for_each([sample_dir, messy_dir], check)


def test_post_cutoff_outcomes_do_not_leak_into_predictions(
    spark, messy_dir, tmp_path, for_each
):
    tables, cutoff = read_tables(messy_dir), day(5)
    trips = tables["trips"]
    label_cols = ("is_unused", "actual_days")

    def delay_arrival(trip):
        is_scored = trip["arrival"] and cutoff <= trip["takeoff"] <= trip["arrival"]
        return (
            {**trip, "arrival": trip["arrival"] + timedelta(9)} if is_scored else trip
        )

    modified_trips_by_job = {
        "predict_unused_reservations": [
            trip for trip in trips if trip["start_date"] < cutoff
        ],
        "predict_trip_days": [delay_arrival(trip) for trip in trips],
        "recommend_destinations": [trip for trip in trips if trip["takeoff"] < cutoff],
    }

    def check(job):
        modified_dir = write_tables(
            tmp_path / job, {**tables, "trips": modified_trips_by_job[job]}
        )
        original, modified = (
            rows_of(
                getattr(jobs, job)(spark, data_dir, cutoff=cutoff).drop(*label_cols)
            )
            for data_dir in (messy_dir, modified_dir)
        )
        assert original and None not in {value for row in original for value in row}
        assert_same_rows(original, modified)

    for_each(modified_trips_by_job, check)


def test_models_return_defaults_without_training_data(spark, club_dir):
    assert (
        rows_of(jobs.predict_unused_reservations(spark, club_dir), "probability")
        == [(0.5,)] * 5
    )
    assert (
        rows_of(jobs.predict_trip_days(spark, club_dir), "predicted_days")
        == [(0.0,)] * 4
    )
