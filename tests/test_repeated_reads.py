"""Workflows avoid redundant scans and recomputation without changing their results."""

from keelbook.audits import bookings
from keelbook.changes.forms import FORMS
from keelbook.operators.ordering import GroupSizes, has_large_group
from keelbook.sources.ledger import Ledger
from keelbook.sources.registry import Registry
from keelbook.sources.workspace import stage
from tests.planting import make_reservation, make_club_with_rows, key
from tests.support import (
    assert_same_rows,
    rows_of,
    new_session_with_group_limit,
    write_tables,
)


def test_same_start_double_bookings_are_found_without_extra_scans(
    spark, tmp_path, scanned
):
    edge_cases = [
        make_reservation(1, 1),
        make_reservation(9, 2),
        make_reservation(1, 5, cni=None),
        make_reservation(1, 6, cni=None),
    ]
    extra_rows = {
        "reservations": [
            make_reservation(1, 3),
            make_reservation(4, 7),
            make_reservation(20, 22),
            *edge_cases,
        ]
        * 2
    }
    registry = Registry.read(
        spark, write_tables(tmp_path, make_club_with_rows(extra_rows))
    )
    double_booked_df = bookings.find_double_booked_reservations(registry)
    periods = {
        (start.day, end.day, cni) for start, end, _, cni in rows_of(double_booked_df)
    }
    assert periods == {(1, 3, "b1"), (1, 5, "b1"), (4, 7, "b1")}
    assert scanned.count("reservations") == 2
    assert not any(
        file.endswith("reservations.parquet") for file in double_booked_df.inputFiles()
    )


def test_group_sizes_are_recomputed_only_if_a_group_is_large(spark):
    df = (
        new_session_with_group_limit(spark, 20)
        .range(100)
        .selectExpr("id", "if(id < 5, id, NULL) AS k")
    )
    assert GroupSizes(df, ["id"]).to_measure(df).isEmpty()
    assert has_large_group(GroupSizes(df, ["k"]).to_measure(df), ["k"])


def test_staged_table_reads_use_partition_pruning(spark):
    df = spark.range(9).selectExpr(
        "id", "if(id < 3, 'crew', NULL) AS page", "id = 0 AS is_asked"
    )
    staged_df = stage(df, partition_by=["page", "is_asked"])
    assert staged_df.dtypes == df.dtypes
    assert_same_rows(rows_of(staged_df), rows_of(df))
    plan = (
        staged_df.filter("page = 'crew' AND is_asked")
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert plan.collectLeaves().head().selectedPartitions().totalNumberOfFiles() == 1
    assert (
        rows_of(
            stage(df.filter("id < 0"), partition_by=["page"]).filter("page = 'crew'")
        )
        == []
    )
