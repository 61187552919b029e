"""Streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from keelbook.loads.text_rows import REJECTED_ROWS
from keelbook.sources.store import VersionedStore
from keelbook.specifications import get_specifications
from keelbook.streaming import flow, jobs, requests
from tests.one_by_one import OneByOne
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_tables,
    rows_of,
    run_sql,
    write_tables,
)

SPECIFICATIONS = get_specifications()
JOBS = [name for name in vars(jobs) if name.startswith("stream_")]


def check_sailors(result, store, data_dir):
    state = OneByOne(read_tables(data_dir)).run(["create_sailors", "delete_sailors"])
    assert_same_rows(
        rows_of(requests.read_current_sailors(store)), state.table("sailors")
    )
    assert_same_rows(
        [row[:4] for row in rows_of(requests.OUTCOMES.read(store))], state.outcomes
    )

    accepted_by_email = {}
    for request_id, _, status, _ in state.outcomes:
        if status == "ok":
            accepted_by_email.setdefault(
                state.requests[request_id]["email"].strip(), []
            ).append(request_id)
    expected = []
    for email, request_ids in accepted_by_email.items():
        firstname, surname, subtypes = state.sailors.get(email, [None] * 3)
        values = (firstname, surname, subtypes and subtypes[0].lower())
        expected.append(
            (email, email in state.sailors, *values, len(request_ids), request_ids[-1])
        )
    assert_same_rows(rows_of(result), expected)


def check_crew(result, store, data_dir):
    added_rows = [(*row[:5], False) for row in rows_of(result)]
    assert_same_rows(rows_of(store.read(requests.NEW_CREW)), added_rows)
    n_valid = sum(row.n_requests for row in result.collect())
    n_total = len(run_sql(SPECIFICATIONS["authorise_sailors"], data_dir)[1])
    assert store.read(requests.REFUSED_CREW_REQUESTS).count() == n_total - n_valid


def check_locations(result, store, data_dir):
    invalid_rows = [
        (load_id, reason)
        for load_id, target, reason in run_sql(
            SPECIFICATIONS["append_load_rows"], data_dir
        )[1]
        if target == "locations" and reason not in (None, "duplicate")
    ]
    assert_same_rows(
        rows_of(store.read(REJECTED_ROWS), "load_id", "reason"), invalid_rows
    )


SIDE_TABLE_CHECKS = {
    "stream_sailor_changes": check_sailors,
    "stream_crew_authorisations": check_crew,
    "stream_location_loads": check_locations,
}


def assert_complete(job, result, store, data_dir):
    if job in SPECIFICATIONS:
        assert_matches_sql(result, SPECIFICATIONS[job], data_dir)
    if job in SIDE_TABLE_CHECKS:
        SIDE_TABLE_CHECKS[job](result, store, data_dir)


def test_streams_recover_from_failures_before_and_after_commit(
    spark, messy_dir, tmp_path, monkeypatch, for_each
):
    original_commit = VersionedStore.commit
    attempts = Counter()

    def failing_commit(store, *tables, progress=None, **kwargs):
        """Fail the second batch before its commit, then fail its retry just after the commit."""
        attempts[store.root] += bool(progress)
        attempt = attempts[store.root] if progress else None
        if attempt != 2:
            original_commit(store, *tables, progress=progress, **kwargs)
        if attempt in (2, 3):
            raise OSError("stopped for the test")

    monkeypatch.setattr(VersionedStore, "commit", failing_commit)
    monkeypatch.setattr(flow, "MAX_REVISIONS", 2)

    def check_job(job):
        store_dir = Path(tmp_path, job)
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                getattr(jobs, job)(spark, messy_dir, store_dir=store_dir, n_batches=4)
        result = getattr(jobs, job)(spark, messy_dir, store_dir=store_dir, n_batches=4)

        store = VersionedStore(spark, store_dir)
        assert list(store.progress.values()) >= [3]
        assert_complete(job, result, store, messy_dir)

    for_each(JOBS, check_job)


def test_incremental_run_ingests_new_rows(spark, messy_dir, tmp_path, for_each):
    """The source files are overwritten with twice the rows, so many requests arrive out of order."""
    tables = read_tables(messy_dir)

    def check_job(job):
        streamed_tables = ["form_requests", "load_rows"]
        if job not in SIDE_TABLE_CHECKS:
            streamed_tables += ["trips", "reservations"]
        for snapshot in (
            tables | {name: tables[name][::2] for name in streamed_tables},
            tables,
        ):
            data_dir = write_tables(tmp_path / job / "data", snapshot)
            options = {
                "store_dir": tmp_path / job / "store",
                "n_batches": 1,
                "state_partitions": 2,
            }
            result = getattr(jobs, job)(spark, data_dir, **options)
        assert_complete(
            job, result, VersionedStore(spark, options["store_dir"]), messy_dir
        )

    for_each(JOBS, check_job)


def test_ingests_only_new_files_and_required_columns_in_bounded_batches(
    spark, messy_dir, tmp_path
):
    source_table = pq.read_table(f"{messy_dir}/form_requests.parquet")
    source_dir = tmp_path / "data" / "form_requests.parquet"
    source_dir.mkdir(parents=True)
    options = {
        "store_dir": tmp_path,
        "n_batches": 1,
        "max_batch_bytes": 1,
        "state_partitions": 2,
    }
    for new_files in (
        {"a": source_table[:100], "b": source_table[100:200]},
        {"c": source_table[200:]},
        {},
    ):
        for name, chunk in new_files.items():
            pq.write_table(chunk, source_dir / f"{name}.parquet")
        result = jobs.stream_request_traffic(spark, str(source_dir.parent), **options)

    assert_matches_sql(result, SPECIFICATIONS["stream_request_traffic"], messy_dir)
    assert list(VersionedStore(spark, tmp_path).progress.values()) == [2]
    feed_table = pq.read_table(tmp_path / "feeds" / "form_requests" / "arrived")
    assert (len(feed_table), set(feed_table.column_names)) == (
        len(source_table),
        set(requests.TRAFFIC_COLUMNS),
    )
