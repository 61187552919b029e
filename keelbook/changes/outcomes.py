"""Compute and commit the outcomes and table deltas for a batch of requests."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelbook.changes.forms import Form, get_append_only_tables, matches_forms
from keelbook.changes.trip_ids import find_free_id_range
from keelbook.functions.rules import first_violation
from keelbook.operators.joins import per_key
from keelbook.operators.ordering import range_bounds
from keelbook.operators.presence import deleted_keys, surviving_inserts
from keelbook.sources.ledger import Delta, Ledger
from keelbook.sources.registry import Registry
from keelbook.sources.workspace import scratch_scope

OUTCOME_LOG = "request_outcomes"

# Populated only by the relevant jobs: a new trip's id, and row counts for a batch of deletes.
DETAIL_COLUMNS = ("trip_id", "n_crew_removed", "n_trips_removed")


@dataclass(frozen=True)
class Change:
    """Validated requests with their `job` and final `reason`, and the resulting table deltas.

    `trip_ids` is the remaining free id range, if the change allocated any ids.
    """

    decided: DataFrame
    deltas: Mapping[str, Delta]
    trip_ids: Mapping[str, int] | None = None


Handler = Callable[[Registry, DataFrame, Sequence[Form]], Change]


def apply_requests(
    ledger: Ledger, handler: Handler, forms: Sequence[Form], n_commits: int = 1
) -> DataFrame:
    """Apply the unprocessed submissions of `forms` and return all outcomes for those forms.

    Requests are split into `n_commits` id ranges that are committed separately, so an interrupted
    run loses only the range in progress.
    """
    requests = ledger.extracts.rows("form_requests")
    for upper_bound in [*range_bounds(requests, "request_id", n_commits), None]:
        eligible = (
            requests
            if upper_bound is None
            else requests.filter(F.col("request_id") <= upper_bound)
        )
        pending = ledger.unlogged(eligible, OUTCOME_LOG, "request_id")
        with scratch_scope(ledger.store.spark):
            compute_change = partial(handler, ledger.current(), pending, forms)
            change = ledger.while_copying(get_append_only_tables(forms), compute_change)
            trip_ids = change.trip_ids
            if trip_ids is None and "trips" in change.deltas:
                trip_ids = find_free_id_range(ledger.current())
            ledger.commit(
                change.deltas, {OUTCOME_LOG: outcomes(change.decided)}, trip_ids
            )
    return ledger.store.read(OUTCOME_LOG).filter(matches_forms(*forms))


def outcomes(validated: DataFrame) -> DataFrame:
    """Build outcome rows whose `kind` is `ok`, `warn` if there was nothing to delete, or `err`."""
    kind = first_violation(
        ok="reason IS NULL", warn="reason = 'not_found'", err="true"
    ).alias("kind")
    details = (
        c if c in validated.columns else F.expr(f"bigint(NULL) AS {c}")
        for c in DETAIL_COLUMNS
    )
    return validated.select("request_id", "job", kind, "reason", *details)


def compute_net_delta(
    validated: DataFrame, keys: Sequence[str], forms: Sequence[Form]
) -> Delta:
    """Return the net inserts and deletes that submissions of `forms` make to a table, by `keys`."""
    insert_flags = [form.adds for form in forms]
    return Delta(
        added=(
            surviving_inserts(validated, keys, "request_id")
            if any(insert_flags)
            else None
        ),
        removed=[] if all(insert_flags) else [deleted_keys(validated, keys)],
    )


def with_removed_count(
    deletes: DataFrame, registry: Registry, table: str, keys: Sequence[str]
) -> DataFrame:
    """Add `n_<table>_removed`, the number of stored records removed by each delete request."""
    count_column = f"n_{table}_removed"
    records = registry.records(table, *keys)
    counts = per_key(
        records,
        keys,
        F.count("*").alias(count_column),
        only=deleted_keys(deletes, keys),
    )
    joined = deletes.join(counts, list(keys), "left")
    return joined.withColumn(
        count_column, F.expr(f"if(reason IS NULL, coalesce({count_column}, 0), 0)")
    )
