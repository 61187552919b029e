"""History tables for sailors, reservations, crews and trips, and point-in-time registry reads.

A record's lifetime starts with the extracts or with an accepted insert. It ends with the next
accepted delete of its key or, for crews and trips, of its reservation. Accepted requests are read
from the outcome log, so they are not validated again.

Initial records are only joined to the earliest delete per key, and those that no request references
are not shuffled. Only the requests are sorted.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelbook.changes import crews, reservations, sailors, trips
from keelbook.changes.forms import ADD_TO_CREW, REMOVE_FROM_CREW
from keelbook.changes.outcomes import OUTCOME_LOG
from keelbook.operators.joins import per_key, union_all
from keelbook.operators.ordering import with_running_aggregates
from keelbook.operators.sieve import bloom_prefilter, split
from keelbook.session import run_concurrently
from keelbook.sources.ledger import EXTRACTS_DIR, Ledger
from keelbook.sources.registry import Registry, to_storage_names
from keelbook.sources.schema import CREW_KEY, RESERVATION_KEY, TABLES
from keelbook.sources.store import VersionedStore
from keelbook.sources.workspace import scratch_scope, stage

LIFETIME_COLUMNS = ("created_by", "deleted_by", "created_at", "deleted_at")


class _HistorySpec(NamedTuple):
    """A table's sailor column, and the delete key used by each job that deletes from it."""

    person: str
    deleted_through: Mapping[str, Sequence[str]]


_RESERVATION_DELETE_KEYS = {"delete_reservations": RESERVATION_KEY}
_HISTORY_SPECS = {
    "sailors": _HistorySpec("email", {"delete_sailors": ("email",)}),
    "reservations": _HistorySpec("responsible", _RESERVATION_DELETE_KEYS),
    "crew": _HistorySpec(
        "sailor", {"deauthorise_sailors": CREW_KEY, **_RESERVATION_DELETE_KEYS}
    ),
    "trips": _HistorySpec(
        "skipper", {"delete_trips": trips.TRIP_KEY, **_RESERVATION_DELETE_KEYS}
    ),
}


def write_history(ledger: Ledger, only_replayed: bool = False) -> None:
    """Overwrite the four `<table>_history` tables with each record and its `LIFETIME_COLUMNS`.

    The store must hold the outcomes of the extracts' requests, applied in request id order.
    Set `only_replayed` if nothing else has modified its tables. They then hold exactly one copy of
    each record that no request references, so the extracts need not be deduplicated again.
    """
    spark = ledger.store.spark
    # Changes made by a request with a null id cannot be traced back from its outcome.
    null_id_outcomes = ledger.store.read(OUTCOME_LOG).filter("request_id IS NULL")
    unchanged_source = (
        ledger.current()
        if only_replayed and not null_id_outcomes.count()
        else ledger.extracts
    )
    with scratch_scope(spark):
        inserts, deletes = _get_accepted_changes(ledger)

        def build_history(table: str) -> DataFrame:
            candidates, unchanged = _split_initial_records(
                ledger.extracts.rows(table),
                unchanged_source.records_in_place(table, "*"),
                _get_changed_keys(inserts[table], table, deletes),
            )
            initial = _build_initial_lifetimes(candidates, table, deletes)
            inserted = _build_inserted_lifetimes(inserts[table], table, deletes)
            if table == "crew":
                initial = stage(initial)
                inserted = _exclude_existing_crew(
                    inserted, bloom_prefilter(initial, inserts[table], CREW_KEY)
                )
            return union_all([initial, inserted, unchanged])

        histories = zip(
            _HISTORY_SPECS, run_concurrently(spark, build_history, _HISTORY_SPECS)
        )
        ledger.store.commit(replace={f"{table}_history": df for table, df in histories})


def read_history(store: VersionedStore) -> DataFrame:
    """Return the union of the four history tables. `trip_id` is set only for initial trips."""
    history = union_all(
        store.read(f"{table}_history").withColumns(
            {"table_name": F.lit(table), "email": F.col(sailor_column)}
        )
        for table, (sailor_column, _) in _HISTORY_SPECS.items()
    )
    trip_id = F.when(F.isnull("created_by"), F.col("trip_id")).alias("trip_id")
    return history.select(
        "table_name", *RESERVATION_KEY, "email", "takeoff", trip_id, *LIFETIME_COLUMNS
    )


def registry_as_of(spark: SparkSession, store_dir: str, request_id: int) -> Registry:
    """Return a snapshot of the registry just after a request, usable by any query or audit."""
    store = VersionedStore(spark, store_dir)
    if "trips_history" not in store:
        raise FileNotFoundError(f"{store_dir} holds no history")
    extracts = Registry.read(spark, store.notes[EXTRACTS_DIR])
    is_created = F.isnull("created_by") | (F.col("created_by") <= request_id)
    is_not_deleted = F.isnull("deleted_by") | (F.col("deleted_by") > request_id)

    def read_table(table: str) -> DataFrame:
        if table not in _HISTORY_SPECS:
            return to_storage_names(table, extracts.rows(table))
        return to_storage_names(
            table, store.read(f"{table}_history").filter(is_created & is_not_deleted)
        )

    return Registry(spark, read_table)


def _get_accepted_changes(ledger: Ledger) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return accepted inserts by table and all accepted deletes.

    Each row has an `event` struct holding the request id and submission time.
    """
    outcomes = (
        ledger.store.read(OUTCOME_LOG)
        .filter("kind = 'ok'")
        .select("request_id", "trip_id")
    )
    requests = bloom_prefilter(
        ledger.extracts.rows("form_requests"), outcomes, ["request_id"]
    )
    accepted = stage(requests.join(outcomes, "request_id").distinct())
    events = accepted.selectExpr(
        "request_id", "trip_id", "(request_id, submitted_at) AS event"
    )
    bookings = reservations.parse_creates(accepted)
    responsible_crew = bookings.selectExpr(
        "*", "responsible AS sailor", "true AS is_responsible"
    )
    parsed = {
        "sailors": [sailors.parse_creates(accepted)],
        "reservations": [bookings],
        "crew": [crews.parse(accepted, ADD_TO_CREW), responsible_crew],
        "trips": [trips.as_trips(trips.parse_creates(accepted))],
        "deletes": [
            *(page.parse_deletes(accepted) for page in (sailors, reservations, trips)),
            crews.parse(accepted, REMOVE_FROM_CREW),
        ],
    }

    def stage_with_events(name: str) -> DataFrame:
        return stage(union_all(parsed[name]).join(events, "request_id"))

    changes = dict(
        zip(parsed, run_concurrently(ledger.store.spark, stage_with_events, parsed))
    )
    return {table: changes[table] for table in _HISTORY_SPECS}, changes["deletes"]


def _get_changed_keys(
    inserts: DataFrame, table: str, deletes: DataFrame
) -> list[DataFrame]:
    """Return DataFrames of keys that together match every inserted or deleted row."""
    keys_by_job = _HISTORY_SPECS[table].deleted_through
    row_keys, *cascade_keys = (
        deletes.filter(F.col("job") == job).select(*key)
        for job, key in keys_by_job.items()
    )
    return [row_keys.union(inserts.select(*row_keys.columns)), *cascade_keys]


def _split_initial_records(
    extract: DataFrame, records: DataFrame, changed_keys: Sequence[DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return the `extract` rows that may match `changed_keys`, and the rest from `records`.

    Both inputs pass through the same Bloom filters, so no record is lost or duplicated.
    """
    combined = union_all([extract.withColumn("in_extract", F.lit(True)), records])
    candidates, unchanged = split(combined, changed_keys)
    return (
        candidates.filter("in_extract").drop("in_extract").distinct(),
        unchanged.filter("in_extract IS NULL").drop("in_extract"),
    )


def _build_initial_lifetimes(
    records: DataFrame, table: str, deletes: DataFrame
) -> DataFrame:
    df = records.withColumn("event", F.lit(None).cast(deletes.schema["event"].dataType))
    for job, key in _HISTORY_SPECS[table].deleted_through.items():
        first_deletes = per_key(
            deletes.filter(F.col("job") == job), key, F.min("event").alias(job)
        )
        df = df.join(first_deletes, list(key), "left")
    return _events_to_lifetimes(df, table)


def _build_inserted_lifetimes(
    inserts: DataFrame, table: str, deletes: DataFrame
) -> DataFrame:
    df = inserts.select(*TABLES[table].columns, "event", "adds")
    for job, key in _HISTORY_SPECS[table].deleted_through.items():
        job_deletes = deletes.filter(F.col("job") == job).select(*key, "event", "adds")
        df = with_running_aggregates(
            union_all([df, job_deletes]),
            key,
            [F.desc("event.request_id")],
            latest={job: F.expr("if(adds, NULL, event)")},
            sized_by=inserts.select(*key).union(job_deletes.select(*key)),
        ).filter("adds")
    return _events_to_lifetimes(df, table)


def _events_to_lifetimes(df: DataFrame, table: str) -> DataFrame:
    """Derive the lifetime columns from each row's `event` and its earliest subsequent delete.

    `df` must have one column per delete job, holding that job's next delete event.
    """
    events = F.col("event"), F.array_min(
        F.array(*_HISTORY_SPECS[table].deleted_through)
    )
    lifetime_values = (
        event[field] for field in ("request_id", "submitted_at") for event in events
    )
    return df.select(*TABLES[table].columns, *lifetime_values).toDF(
        *TABLES[table].columns, *LIFETIME_COLUMNS
    )


def _exclude_existing_crew(inserted: DataFrame, initial: DataFrame) -> DataFrame:
    """Drop inserts of responsible sailors whose initial crew row still existed at booking time."""
    existing_crew = initial.selectExpr(
        *CREW_KEY, "true AS was_aboard", "deleted_by AS left_by"
    )
    joined = inserted.join(existing_crew, list(CREW_KEY), "left")
    return joined.filter("was_aboard IS NULL OR left_by < created_by").select(
        *inserted.columns
    )
