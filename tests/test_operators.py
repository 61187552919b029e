"""Compare the generic operators with brute-force results on edge cases and skewed input."""

from datetime import date
from decimal import Decimal
from itertools import permutations
from random import Random

import pytest
from pyspark.sql import functions as F

from keelbook.operators import graph, ordering, periods, proximity
from keelbook.operators.relational import top_with_ties
from tests import brute_force
from tests.support import (
    assert_same_rows,
    day,
    rows_of,
    new_session_with_conf,
    new_session_with_group_limit,
)

POINT_SCHEMA = "latitude decimal(8,6), longitude decimal(9,6)"


def group_nodes_by_label(node_labels: list[tuple]) -> dict:
    """Given (node, label) rows, map each node to the set of nodes that share its label."""
    nodes_by_label = {}
    for node, label in node_labels:
        nodes_by_label.setdefault(label, set()).add(node)
    return {node: nodes_by_label[label] for node, label in node_labels}


def make_point(latitude: float, longitude: float) -> tuple[Decimal, Decimal]:
    return round(Decimal(latitude), 6), round(Decimal(longitude), 6)


def test_top_with_ties_keeps_all_rows_with_max_value(spark):
    df = spark.createDataFrame(
        [("a", -1), ("b", -1), ("c", -2), ("d", None)], "id string, n int"
    )
    assert sorted(rows_of(top_with_ties(df, "n"), "id")) == [("a",), ("b",)]


def test_row_numbers_are_consecutive_across_partitions(spark):
    session = new_session_with_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    numbered_df = ordering.with_row_number(session.range(1000), [F.desc("id")])
    assert numbered_df.rdd.getNumPartitions() > 1
    assert rows_of(numbered_df) == [(1000 - n, n) for n in range(1, 1001)]


@pytest.mark.parametrize(("max_rows", "n_shuffles"), [(50, 2), (500, 1)])
def test_deduplication_adds_shuffle_only_for_heavily_duplicated_row(
    spark, capsys, max_rows, n_shuffles
):
    ids_df = new_session_with_group_limit(spark, max_rows).range(900)
    df = ids_df.selectExpr("if(id < 300, NULL, id % 300) AS k").withColumn(
        "v", F.array("k")
    )
    deduplicated_df = ordering.deduplicate_by_range(df, ["k"])
    deduplicated_df.explain()
    assert capsys.readouterr().out.count("Exchange") == n_shuffles
    assert rows_of(deduplicated_df) == [(k, [k]) for k in (None, *range(300))]


@pytest.mark.parametrize("max_rows", [5, 100_000])
def test_running_aggregates_reset_per_group(spark, max_rows):
    rng = Random(1)
    keys = ["hot"] * 6 + [None, "b", "z"]
    rows = [(rng.choice(keys), n, rng.choice([None] * 40 + [n])) for n in range(300)]
    df = new_session_with_group_limit(spark, max_rows).createDataFrame(
        rows, "k string, n int, v int"
    )
    result = ordering.with_running_aggregates(
        df,
        ["k"],
        [F.desc("n")],
        totals={"total": F.col("v")},
        latest={"last": F.col("v")},
    )
    expected = []
    for key, n, value in rows:
        preceding = [v for k, m, v in rows if k == key and m > n and v is not None]
        expected.append((key, n, value, sum(preceding), min(preceding, default=None)))
    assert_same_rows(rows_of(result), expected)


def test_find_large_groups_returns_only_groups_over_limit(spark):
    df = spark.range(900_000).selectExpr("if(id % 3 = 0, -1, id % 100) AS k")
    assert rows_of(ordering.find_large_groups(df, ["k"])) == [(-1,)]


@pytest.fixture(scope="module")
def spans() -> list[tuple]:
    """Return periods near block boundaries, including reversed, null-ended and unbounded ones."""
    rng = Random(2)
    epoch = date(1970, 1, 1).toordinal()
    boundaries = (-4096, -64, 0, 64, 128, 4096, 3 * 4096)
    days = [
        date.fromordinal(epoch + boundary + offset)
        for boundary in boundaries
        for offset in (-1, 0, 1)
    ]
    end_dates = [*days, None, date.max]
    return [
        (n, n % 2, rng.choice([*days, date.min]), rng.choice(end_dates))
        for n in range(120)
    ]


@pytest.mark.parametrize("same_start", [False, True])
def test_overlapping_pairs(spark, spans, same_start):
    df = spark.createDataFrame(spans, "id int, k int, a date, z date")
    pairs_df = periods.overlapping_pairs(df, df, ["k"], "a", "z", same_start)
    expected = [
        (i, j)
        for (i, k1, start1, end1), (j, k2, start2, end2) in permutations(spans, 2)
        if k1 == k2 and end1 and end2 and start1 < end2 and start2 < end1
        if ((start1, end1) < (start2, end2) if same_start else start1 < start2)
    ]
    assert_same_rows(rows_of(pairs_df, "first_id", "second_id"), expected)


def test_overlapping_periods_for_all_pair_permutations(spark):
    intervals = [(day(start), day(end)) for start in range(4) for end in range(4)]
    cases = list(enumerate(permutations(intervals, 2)))
    df = spark.createDataFrame(
        [(k, *period) for k, pair in cases for period in pair], "k int, a date, z date"
    )
    expected = {
        (k, *period)
        for k, ((start1, end1), (start2, end2)) in cases
        for period in ((start1, end1), (start2, end2))
        if start1 != start2 and start1 < end2 and start2 < end1
    }
    assert set(rows_of(periods.overlapping_periods(df, ["k"], "a", "z"))) == expected


def test_connected_components_with_long_chain_star_and_self_loop(spark):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(2000, n) for n in range(1000, 1500)]
        + [(7, 7)]
    )
    components_df = graph.connected_components(
        spark.createDataFrame(edges, "src int, dst int")
    )
    nodes = {node for edge in edges for node in edge}
    assert group_nodes_by_label(
        rows_of(components_df)
    ) == brute_force.connected_components(nodes, edges)


def test_hop_counts_follow_shortest_directed_paths(spark):
    edges = [(n, n + 1) for n in range(20)] + [(3, 8), (15, 2), (21, 5)]
    hops_df = graph.hop_counts(
        spark.range(22).toDF("node"),
        spark.createDataFrame(edges, "src long, dst long"),
        spark.range(1, 2).toDF("node"),
    )
    assert dict(rows_of(hops_df)) == {
        n: n - 1 if n < 8 else n - 5 for n in range(1, 21)
    }


def test_page_rank_with_directed_cycle_dangling_node_and_isolated_node(spark):
    edges = [(n, (n + 1) % 7) for n in range(7)] + [(7, 0), (7, 0), (7, 8)]
    weighted_df = (
        spark.createDataFrame(edges, "src long, dst long").groupBy("src", "dst").count()
    )
    scores_df = graph.page_rank(
        spark.range(10).toDF("node"), weighted_df.toDF("src", "dst", "weight")
    )
    assert dict(rows_of(scores_df)) == pytest.approx(
        brute_force.page_rank(range(10), edges), rel=1e-6
    )


def test_proximity_at_poles_antimeridian_and_between_dense_clusters(spark, for_each):
    rng = Random(3)
    uniform = rng.uniform
    boundary_points = [
        *(make_point(uniform(89.9, 90), uniform(-180, 180)) for _ in range(60)),
        *(
            make_point(uniform(0, 0.1), rng.choice([1, -1]) * uniform(179.9, 180))
            for _ in range(60)
        ),
        *(make_point(-90, longitude) for longitude in (0, 90)),
    ]
    # Three clusters 110 m across; only a few pairs between the first two are within a nautical mile.
    cluster_points = [
        make_point(latitude + uniform(0, 0.001), uniform(5, 5.001))
        for latitude in (40, 40.0176, 40.0353)
        for _ in range(60)
    ]
    points = {*boundary_points, *cluster_points}
    pairs = brute_force.find_pairs_within_distance(points, 1852)
    df = spark.createDataFrame(sorted(points), POINT_SCHEMA)

    def check_pairs():
        expected = [(*a, *b, brute_force.great_circle_metres(a, b)) for a, b in pairs]
        assert_same_rows(rows_of(proximity.nearby_pairs(df, 1852)), expected)

    def check_groups():
        labelled_rows = rows_of(proximity.proximity_groups(df, 1852))
        groups = group_nodes_by_label([(row[:2], row[2]) for row in labelled_rows])
        assert groups == brute_force.connected_components(points, pairs)
        assert [len(groups[cluster_points[n]]) for n in (0, -1)] == [120, 60]

    def check_points_with_neighbours():
        expected = {point for pair in pairs for point in pair}
        assert_same_rows(rows_of(proximity.points_with_neighbours(df, 1852)), expected)

    for_each(
        [check_pairs, check_groups, check_points_with_neighbours], lambda check: check()
    )


def test_distance_threshold_is_configurable(spark):
    df = spark.createDataFrame(
        [make_point(20, 20), make_point(20.016, 20)], POINT_SCHEMA
    )
    assert [proximity.nearby_pairs(df, metres).count() for metres in (1852, 1609)] == [
        1,
        0,
    ]
