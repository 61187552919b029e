"""Streaming flows for form submissions. They apply the same rules as the batch change jobs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelbook.changes import crews, sailors
from keelbook.changes.forms import ADD_TO_CREW, CREATE_SAILOR, with_job
from keelbook.changes.outcomes import OUTCOME_LOG, outcomes
from keelbook.functions.rules import first_violation
from keelbook.operators.copies import deduplicate_by_key
from keelbook.operators.joins import (
    flag_stored,
    matching,
    per_key,
    union_all,
    anti_join,
)
from keelbook.operators.presence import (
    validate_pending_requests,
    apply_existence_checks,
)
from keelbook.sources.pruning import build_pushdown_filter
from keelbook.sources.registry import Registry, to_storage_names
from keelbook.sources.schema import CREW, CREW_KEY, SAILORS, TABLES
from keelbook.sources.store import VersionedStore
from keelbook.sources.workspace import stage
from keelbook.streaming.flow import StreamingFlow, UpsertTable

REQUEST_TRAFFIC = UpsertTable("request_traffic", ("hour_start", "page"))
SAILOR_REGISTER = UpsertTable("sailor_register", SAILORS.key)
OUTCOMES = UpsertTable(OUTCOME_LOG, ("request_id",))
SAILOR_REQUESTS = "sailor_requests"
NEW_CREW = "new_crew"
CREW_REQUESTS = "crew_requests"
REFUSED_CREW_REQUESTS = "refused_crew_requests"

# Request columns required by each flow.
_ROUTING_COLUMNS = ("request_id", "page", "form_action")
TRAFFIC_COLUMNS = (*_ROUTING_COLUMNS, "submitted_at")
SAILOR_COLUMNS = (*_ROUTING_COLUMNS, *CREATE_SAILOR.fields)
CREW_COLUMNS = (*_ROUTING_COLUMNS, *ADD_TO_CREW.fields)

# Built from date parts because `date_trunc` would shift hours in a DST gap of the session time zone.
_HOUR_START_SQL = """make_timestamp_ntz(
    year(submitted_at), month(submitted_at), day(submitted_at), hour(submitted_at), 0, 0
)"""


def build_request_traffic_flow(
    requests: DataFrame, store: VersionedStore
) -> StreamingFlow:
    """Build a flow that counts views, changes and unknown actions per page and hour.

    Late requests update the counts of past hours.
    """
    traffic = requests.select(*TRAFFIC_COLUMNS)
    counts = (
        with_job(deduplicate_by_key(traffic, "request_id"))
        .groupBy(F.expr(f"{_HOUR_START_SQL} AS hour_start"), "page")
        .agg(
            F.expr("count_if(form_action = '') AS n_views"),
            F.expr("count(job) AS n_changes"),
            F.expr("count_if(form_action != '' AND job IS NULL) AS n_unknown"),
        )
    )
    return StreamingFlow(counts, store, keyed=[REQUEST_TRAFFIC])


def build_sailor_change_flow(
    requests: DataFrame, registry: Registry, store: VersionedStore
) -> StreamingFlow:
    """Build a flow that updates the sailor register and logs the outcome of each request.

    The register is initialised from the stored sailors. It soft-deletes rows by setting
    `is_present` to false, and counts the changes per email. Batches should arrive in `request_id`
    order. If a request arrives out of order, all requests for its email are replayed and their
    outcomes updated.
    """
    if SAILOR_REGISTER.name not in store:
        audit_columns = (
            "true AS is_present",
            "0L AS n_changes",
            "bigint(NULL) AS last_request_id",
        )
        SAILOR_REGISTER.replace(
            store, registry.records("sailors", "*").selectExpr("*", *audit_columns)
        )
    referenced = stage(sailors.referenced_emails(registry).distinct().orderBy("email"))

    def process_batch(batch: DataFrame) -> dict[str, DataFrame]:
        prior_state = SAILOR_REGISTER.read(store, only=batch).selectExpr(
            "email", "is_present AS is_stored", "n_changes"
        )
        pending = batch
        if (to_replay := _get_requests_to_replay(batch, store)) is not None:
            initial_state = matching(
                registry.records("sailors"), to_replay, SAILORS.key
            )
            prior_state = anti_join(prior_state, to_replay, SAILORS.key).union(
                initial_state.selectExpr("email", "true", "0L")
            )
            pending = batch.unionByName(to_replay)
        referenced_in_range = referenced.filter(build_pushdown_filter(batch, "email"))
        enriched = (
            flag_stored(pending, referenced_in_range, SAILORS.key, "is_referenced")
            .join(prior_state, "email", "left")
            .fillna({"is_stored": False, "n_changes": 0})
            .withColumn("objection", first_violation(**sailors.OBJECTIONS))
        )
        validated = validate_pending_requests(
            enriched, lambda df: apply_existence_checks(df, ["email"], "request_id")
        )
        return {
            SAILOR_REGISTER.name: _build_sailor_updates(validated),
            OUTCOMES.name: outcomes(validated),
            SAILOR_REQUESTS: batch.filter("reason IS NULL"),
        }

    parsed = union_all(
        [sailors.parse_creates(requests), sailors.parse_deletes(requests)]
    )
    return StreamingFlow(parsed, store, process_batch, [SAILOR_REGISTER, OUTCOMES])


def read_current_sailors(store: VersionedStore) -> DataFrame:
    """Return the current sailors table maintained by the flow from `build_sailor_change_flow`."""
    return SAILOR_REGISTER.read(store).filter("is_present").select(*SAILORS.columns)


def read_sailor_changes(store: VersionedStore) -> DataFrame:
    """Return the current state and change count of each email changed by the sailor change flow."""
    return (
        SAILOR_REGISTER.read(store)
        .filter("n_changes > 0")
        .selectExpr(
            *("email", "is_present", "firstname", "surname"),
            "lower(subtypes[0]) AS stype",
            *("n_changes", "last_request_id"),
        )
    )


def build_crew_authorisation_flow(
    requests: DataFrame, registry: Registry, store: VersionedStore
) -> StreamingFlow:
    """Build a flow that inserts each new crew row once.

    Requests that are invalid or duplicate a crew row in the registry are quarantined.
    """

    def process_batch(batch: DataFrame) -> dict[str, DataFrame]:
        range_filters = {"start_date": build_pushdown_filter(batch, "start_date")}
        range_filters["email"] = build_pushdown_filter(
            batch.selectExpr("sailor AS email"), "email"
        )
        pruned_registry = _filter_by_key_ranges(range_filters, registry)
        checked = crews.check_adds(batch, pruned_registry)
        checked = flag_stored(
            checked,
            pruned_registry.rows("crew"),
            CREW_KEY,
            "is_stored",
            keys_from=batch,
        )
        reason = F.expr("coalesce(reason, if(is_stored, 'duplicate', objection))")
        validated = stage(
            checked.select("request_id", *CREW.columns, reason.alias("reason"))
        )
        valid = validated.filter("reason IS NULL").drop("reason")
        new_crew = valid.select(*CREW.columns).distinct()
        if CREW_REQUESTS in store:
            previous_requests = store.read(CREW_REQUESTS).filter(
                range_filters["start_date"]
            )
            new_crew = anti_join(
                new_crew, matching(previous_requests, new_crew, CREW_KEY), CREW_KEY
            )
        return {
            NEW_CREW: to_storage_names("crew", new_crew),
            CREW_REQUESTS: valid,
            REFUSED_CREW_REQUESTS: validated.filter("reason IS NOT NULL"),
        }

    return StreamingFlow(crews.parse(requests, ADD_TO_CREW), store, process_batch)


def read_crew_authorisations(store: VersionedStore) -> DataFrame:
    """Return each crew row the authorisation flow added, with its first request id and request count."""
    aggregations = (
        F.expr("min(request_id) AS first_request_id"),
        F.expr("count(*) AS n_requests"),
    )
    return store.read(CREW_REQUESTS).groupBy(*CREW_KEY).agg(*aggregations)


def _filter_by_key_ranges(
    range_filters: Mapping[str, Column], registry: Registry
) -> Registry:
    """Return a registry that applies a range filter to the first key column of each table."""

    def open_table(name: str) -> DataFrame:
        return to_storage_names(
            name, registry.rows(name).filter(range_filters[TABLES[name].key[0]])
        )

    return Registry(registry.spark, open_table)


def _get_requests_to_replay(
    batch: DataFrame, store: VersionedStore
) -> DataFrame | None:
    """Return all stored requests for emails with a late request, or None if the batch is in order."""
    if SAILOR_REQUESTS not in store:
        return None
    history = store.read(SAILOR_REQUESTS)
    # When batches are in order, Parquet statistics resolve this filter without reading any rows.
    later_requests = history.filter(
        F.col("request_id") > batch.agg(F.min("request_id")).first()[0]
    )
    if later_requests.isEmpty():
        return None
    min_request_ids = per_key(
        batch, SAILORS.key, F.min("request_id").alias("first_in_batch")
    )
    out_of_order = later_requests.join(min_request_ids, "email").filter(
        "request_id > first_in_batch"
    )
    return stage(matching(history, out_of_order, SAILORS.key))


def _build_sailor_updates(validated: DataFrame) -> DataFrame:
    """Return the register row to upsert for each email with an accepted request."""
    aggregations = (
        "max_by(struct(firstname, surname, subtypes, adds AS is_present), request_id) AS last",
        "max(n_changes) + count(*) AS n_changes",
        "max(request_id) AS last_request_id",
    )
    changes = (
        validated.filter("reason IS NULL")
        .groupBy("email")
        .agg(*map(F.expr, aggregations))
    )
    return changes.select("email", "last.*", "n_changes", "last_request_id")
