"""Check that Spark's physical plans scale to a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from keelbook.audits import certificates
from keelbook.audits import jobs as audits
from keelbook.operators import joins
from keelbook.plans import jobs as plans
from keelbook.sources.registry import Registry
from keelbook.sources.store import VersionedStore
from keelbook.sources.workspace import stage
from keelbook.streaming.flow import UpsertTable
from tests.small_club import make_small_club
from tests.support import new_session_with_conf, write_tables

# Simulate large data: disable auto-broadcast and let a partition of a few kilobytes count as skewed.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture
def large(spark):
    return new_session_with_conf(spark, LARGE_DATA_CONF)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        plans.trip_info,
        plans.skippers_covering_all_locations,
        plans.longest_total_trip_duration,
        plans.boat_utilisation,
        audits.audit_foreign_keys,
        audits.audit_location_spacing,
        audits.audit_trip_overlap,
        audits.audit_certificate_coverage,
        audits.trip_compliance_scorecard,
    ],
)
def test_plans_use_shuffle_equi_joins_and_no_python_udfs(large, club_dir, plan_of, job):
    plan = plan_of(job(large, club_dir))
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python|Arrow", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(large, club_dir, plan_of):
    plan = plan_of(plans.boats_by_flag_and_responsible(large, club_dir))
    assert "EqualTo(iso_code,PRT)" in plan and "StringEndsWith(surname,Santos)" in plan
    assert "firstname" not in plan and "picture_url" not in plan


@pytest.mark.parametrize(
    "lookup", [joins.matching, joins.flag_matches, joins.flag_stored]
)
def test_lookups_use_skew_join_when_both_sides_are_skewed(large, plan_of, lookup):
    def make_skewed_df(n_rows):
        return large.range(0, n_rows, 1, 8).selectExpr(
            "id", "if(id % 3 = 0, 0, id) AS k"
        )

    flag_args = [] if lookup is joins.matching else ["found"]
    result = lookup(make_skewed_df(9000), make_skewed_df(6000), ["k"], *flag_args)
    result.collect()
    assert "skew=true" in plan_of(result)


def test_certificate_matching_uses_skew_join_for_hot_skipper_key(
    large, tmp_path, plan_of
):
    trip = make_small_club()["trips"][0]
    tables = make_small_club() | {"trips": [trip | {"trip_id": n} for n in range(5000)]}
    data_dir = write_tables(tmp_path, tables)

    def read_table(name):
        return large.read.parquet(f"{data_dir}/{name}.parquet").repartition(8)

    result = certificates.uncovered_crossings(Registry(large, read_table))
    assert len(result.collect()) == 5000
    assert re.search(r"SortMergeJoin\(skew=true\) \[skipper", plan_of(result))


def test_small_batch_filters_table_before_first_shuffle(spark, plan_of):
    table_df = spark.range(10**9).selectExpr("id % 1000 AS k", "id").distinct()
    batch_df = spark.range(3).toDF("k")
    plan = plan_of(joins.per_key(table_df, ["k"], F.count("*"), only=batch_df))
    join_subplan = plan[
        plan.index("BroadcastHashJoin") : plan.index("Range (0, 1000000000")
    ]
    assert "Exchange" not in join_subplan


@pytest.mark.parametrize(
    ("n_keys", "pushed"),
    [
        (2, r"In\(k, \[500,501\]\)"),
        (99, r"GreaterThanOrEqual\(k,500\), LessThanOrEqual\(k,598\)"),
    ],
)
def test_batch_lookup_pushes_down_key_filter(large, tmp_path, plan_of, n_keys, pushed):
    table = UpsertTable("counts", ["k"])
    store = VersionedStore(large, tmp_path)
    table.replace(store, large.range(10_000).toDF("k"))
    matched_df = table.read(store, only=large.range(500, 500 + n_keys).toDF("k"))
    assert matched_df.count() == n_keys and re.search(
        f"PushedFilters: .*{pushed}", plan_of(matched_df)
    )


def test_foreign_key_audit_uses_one_join_per_parent_table(large, club_dir, plan_of):
    assert (
        plan_of(audits.audit_foreign_keys(large, club_dir)).count("SortMergeJoin") == 5
    )


def test_bucketed_table_aggregates_without_shuffle_and_leaves_no_catalog_entry(
    large, plan_of
):
    staged_df = stage(
        large.range(0, 90, 1, 2).selectExpr("id % 9 AS k"), bucket_by=["k"]
    )
    counts_df = staged_df.groupBy("k").count()
    assert sorted(counts_df.collect()) == [(k, 10) for k in range(9)]
    assert "Exchange" not in plan_of(counts_df) and not large.catalog.listTables(
        pattern="scratch*"
    )
