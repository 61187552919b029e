"""Streaming flow that loads raw location rows into the typed table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelbook.loads import text_rows
from keelbook.operators.copies import deduplicate_by_key
from keelbook.sources.registry import Registry
from keelbook.sources.schema import LOCATIONS, POINT
from keelbook.sources.store import VersionedStore
from keelbook.streaming.flow import StreamingFlow, UpsertTable

LOADED_LOCATIONS = UpsertTable("loaded_locations", POINT)


def build_location_load_flow(
    load_rows: DataFrame, registry: Registry, store: VersionedStore
) -> StreamingFlow:
    """Build a flow that upserts new locations and quarantines invalid rows with a reason.

    Locations already in the registry are never updated. A new point takes its values from the
    valid row with the lowest `load_id`, so it is corrected if that row arrives late.
    """
    if LOADED_LOCATIONS.name not in store:
        initial_locations = registry.records("locations", "*").selectExpr(
            "*", "bigint(NULL) AS load_id"
        )
        LOADED_LOCATIONS.replace(store, initial_locations)

    def process_batch(batch: DataFrame) -> dict[str, DataFrame]:
        validated = text_rows.check_foreign_keys(batch, LOCATIONS, registry)
        earliest_row = F.expr(
            "min_by(struct(location_name, country_name, load_id), load_id) AS first"
        )
        existing = LOADED_LOCATIONS.read(store, only=batch).selectExpr(
            *POINT, "true AS is_held", "load_id AS held_by"
        )
        upserts = (
            validated.filter("reason IS NULL")
            .groupBy(*POINT)
            .agg(earliest_row)
            .join(existing, list(POINT), "left")
            .filter("is_held IS NULL OR first.load_id < held_by")
            .select(*POINT, "first.*")
        )
        return {
            LOADED_LOCATIONS.name: upserts,
            text_rows.REJECTED_ROWS: text_rows.get_rejected_rows(validated),
        }

    parsed = deduplicate_by_key(text_rows.parse(load_rows, LOCATIONS), "load_id")
    return StreamingFlow(parsed, store, process_batch, [LOADED_LOCATIONS])
