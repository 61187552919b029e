"""Every job with a SQL specification returns exactly the same result as that query."""

from keelbook.cli import find_jobs
from keelbook.specifications import get_specifications
from tests.support import (
    assert_matches_sql,
    rows_of,
    run_sql,
    new_session_with_group_limit,
)

JOBS = find_jobs()
SPECIFICATIONS = get_specifications()


def matches_sql(spark, data_dir):
    return lambda job: assert_matches_sql(
        JOBS[job](spark, data_dir), SPECIFICATIONS[job], data_dir
    )


def test_every_specification_returns_rows_on_messy_tables(messy_dir):
    assert [
        job for job, sql in SPECIFICATIONS.items() if not run_sql(sql, messy_dir)[1]
    ] == []


def test_jobs_match_their_sql_on_messy_tables(spark, messy_dir, for_each):
    for_each(reversed(SPECIFICATIONS), matches_sql(spark, messy_dir))


def test_jobs_match_their_sql_when_skewed_groups_are_split(spark, messy_dir, for_each):
    order_dependent_jobs = (
        "reservation_crew",
        "reservation_trips",
        "boat_position_breaks",
        "append_load_rows",
    )
    for_each(
        order_dependent_jobs,
        matches_sql(new_session_with_group_limit(spark, 2), messy_dir),
    )


def test_all_jobs_run_on_empty_tables(spark, empty_dir, for_each):
    def check_job(job):
        if job in SPECIFICATIONS:
            matches_sql(spark, empty_dir)(job)
        elif job == "full_integrity_audit":
            assert set(rows_of(JOBS[job](spark, empty_dir), "n_violations")) == {(0,)}
        else:
            assert rows_of(JOBS[job](spark, empty_dir)) == []

    for_each(reversed(JOBS), check_job)
