"""Migrate a loaded id-keyed model to the natural-key model used by the application's pages.

Only the written id-keyed tables are read, so rows rejected by that load cannot cause conflicts.
Rows are mapped back to natural keys and then validated like any other extract. Rows that cannot
be migrated are quarantined with a reason. Surrogate keys are not included in the output.
"""

from pyspark.sql import DataFrame, SparkSession

from keelbook.loads import natural_key_model
from keelbook.loads.rebuild import rebuild
from keelbook.opening import model_extracts
from keelbook.session import run_concurrently
from keelbook.sources.registry import Registry
from keelbook.sources.schema import TABLES
from keelbook.sources.workspace import scratch_scope, stage

NAMESPACE_PREFIX = "migration_"

# Queries for tables where the models differ in more than their keys. A certificate is valid in the
# countries of its jurisdictions, up to the maximum length of its boat class. A reservation requires
# exactly one responsible participant. Trip crossings have no equivalent in the natural-key model.
_CONVERSION_QUERIES = {
    "certificates": """
        SELECT certificate_id, email AS sailor, class_name AS boat_class, issue_date, expiry_date,
            transform(countries, country -> struct(country, max_length)) AS valid_for
        FROM {certificate} JOIN {sailor} USING (sailor_id) JOIN {boat_class} USING (class_name)
        LEFT JOIN (
            SELECT certificate_id, sort_array(collect_set(c.name)) AS countries
            FROM {valid_in} JOIN {jurisdiction} USING (jurisdict_id)
            JOIN {country} c USING (iso_code) GROUP BY certificate_id
        ) USING (certificate_id)""",
    "reservations": """
        SELECT start_date, end_date, country, boat_cni AS cni, email AS responsible
        FROM {reservation} LEFT JOIN (
            SELECT reservation_id, min(sailor_id) AS sailor_id FROM {participates}
            WHERE is_responsible GROUP BY reservation_id HAVING count(*) = 1
        ) USING (reservation_id) LEFT JOIN {sailor} USING (sailor_id)""",
    "trips": """
        SELECT trip_id, start_date, end_date, country, boat_cni AS cni, takeoff_date AS takeoff,
            arrival_date AS arrival, email AS skipper, insurance_ref AS insurance,
            origin.latitude AS from_latitude, origin.longitude AS from_longitude,
            dest.latitude AS to_latitude, dest.longitude AS to_longitude
        FROM {trip}
        JOIN {location} origin ON origin.location_id = start_location
        JOIN {location} dest ON dest.location_id = end_location
        JOIN {sailor} ON sailor_id = skipper_id
        JOIN {reservation} USING (reservation_id)""",
}
# The load reads these tables once per rule, so they are staged to avoid recomputing their joins.
_REUSED_TABLES = ("certificates", "reservations", "crew", "trips")


def migrate(
    spark: SparkSession, model_dir: str, namespace: str, output_dir: str
) -> DataFrame:
    """Load the id-keyed model in `model_dir` into `namespace` and return row counts per table.

    The id-keyed model is not modified. A rerun overwrites the output of any previous run, whether
    it completed or was interrupted.
    """
    convert_table = model_extracts(spark, model_dir, _CONVERSION_QUERIES)
    with scratch_scope(spark):
        staged_dfs = run_concurrently(
            spark, lambda name: stage(convert_table(name)), _REUSED_TABLES
        )
        staged_by_name = dict(zip(_REUSED_TABLES, staged_dfs))
        converted = Registry(
            spark,
            lambda name: (
                staged_by_name[name] if name in staged_by_name else convert_table(name)
            ),
            free_of_copies=TABLES,
        )
        return rebuild(converted, natural_key_model.MODEL, namespace, output_dir)
