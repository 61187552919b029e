"""Batch validation of key inserts and deletes, equivalent to applying them sequentially.

A request has these columns:

- `adds`: true for an insert, false for a delete;
- `reason`: why it is already rejected, regardless of stored data; null while it is pending;
- `objection`: why it must be rejected even if it passes the existence check.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelbook.functions.rules import first_violation
from keelbook.operators.joins import flag_stored
from keelbook.operators.ordering import with_running_aggregates
from keelbook.sources.workspace import stage


def validate_pending_requests(
    requests: DataFrame, validate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Call `validate` to add `reason` to the pending requests, then stage all results.

    Rejected requests bypass validation, so their empty and null keys do not cause skew.
    """
    staged_df = stage(requests)
    validated_df = validate(staged_df.filter("reason IS NULL").drop("reason"))
    return stage(staged_df.filter("reason IS NOT NULL").unionByName(validated_df))


def validate_by_existence(
    requests: DataFrame, stored_df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Validate all requests against the keys in `stored_df`; see `apply_existence_checks`."""

    def validate(pending_df: DataFrame) -> DataFrame:
        flagged_df = flag_stored(pending_df, stored_df, keys, "is_stored")
        return apply_existence_checks(
            flagged_df, keys, order_col, sized_by=pending_df
        ).drop("is_stored")

    return validate_pending_requests(requests, validate)


def apply_existence_checks(
    requests: DataFrame,
    keys: Sequence[str],
    order_col: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add the rejection `reason` to pending requests, which must have an `is_stored` column.

    Inserting an existing key is a `duplicate`, and deleting a missing key is `not_found`. After an
    insert with no `objection` the key exists, whether the insert was accepted or a duplicate, and
    after such a delete it does not. Each request thus depends only on the last such one before it.
    """
    exists_after_request = {"is_present": F.expr("if(objection IS NULL, adds, NULL)")}
    existence_violation = first_violation(
        duplicate="adds AND coalesce(is_present, is_stored)",
        not_found="NOT adds AND NOT coalesce(is_present, is_stored)",
    )
    state_df = with_running_aggregates(
        requests, keys, [order_col], latest=exists_after_request, sized_by=sized_by
    )
    return state_df.withColumn(
        "reason", F.coalesce(existence_violation, "objection")
    ).drop("is_present")


def accepted_inserts(validated_df: DataFrame) -> DataFrame:
    """Return all accepted inserts, including those that were later deleted."""
    return validated_df.filter("reason IS NULL AND adds")


def surviving_inserts(
    validated_df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return the accepted inserts that are not followed by an accepted delete of the same key."""
    accepted_df = validated_df.filter("reason IS NULL")
    latest_df = accepted_df.groupBy(*keys).agg(
        F.max_by(F.struct("*"), order_col).alias("last")
    )
    return latest_df.select("last.*").filter("adds")


def deleted_keys(validated_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys of accepted deletes. Their stored rows are removed even if reinserted later."""
    return validated_df.filter("reason IS NULL AND NOT adds").select(*keys)
