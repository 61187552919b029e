"""Run all integrity audits and write their violations to a single table."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelbook.audits import bookings, certificates, declared, registers
from keelbook.functions.geo import NAUTICAL_MILE_METRES
from keelbook.functions.keys import encode_key
from keelbook.operators.joins import matching, union_all
from keelbook.operators.periods import overlapping_periods
from keelbook.operators.proximity import points_with_neighbours
from keelbook.operators.sieve import bloom_prefilter
from keelbook.session import run_concurrently
from keelbook.sources.registry import Registry
from keelbook.sources.schema import EXTRACTS, RESERVATION_KEY, TABLES, Table
from keelbook.sources.store import VersionedStore
from keelbook.sources.workspace import stage

VIOLATIONS_TABLE = "violations"
RULE_COUNTS_TABLE = "rule_counts"

_RULE_KEY = ["audit", "table_name", "rule"]

ViolationFinder = Callable[[Registry], DataFrame]


@dataclass(frozen=True)
class Audit:
    """An audit definition, with the rules it checks grouped by table.

    `find` returns violations with `table_name`, `rule` and `row_key` columns. Any other columns
    are stored as violation details.
    """

    name: str
    find: ViolationFinder
    rules: Mapping[str, Iterable[str]]


def _build_multi_table_audit(
    name: str, find: ViolationFinder, get_rules: Callable[[Table], Iterable[str]]
) -> Audit:
    return Audit(name, find, {table.name: get_rules(table) for table in EXTRACTS})


def _build_table_audit(
    name: str, table_name: str, find: ViolationFinder, rule_names: Iterable[str] = ()
) -> Audit:
    """Build an audit for a single table.

    `find` must return the table's key columns, plus a `problem` column if `rule_names` is given.
    """
    key_columns = TABLES[table_name].key

    def find_labelled_violations(registry: Registry) -> DataFrame:
        rule = F.col("problem") if rule_names else F.lit(name)
        id_columns = {
            "table_name": F.lit(table_name),
            "rule": rule,
            "row_key": encode_key(*key_columns),
        }
        return find(registry).withColumns(id_columns).drop(*key_columns, "problem")

    return Audit(name, find_labelled_violations, {table_name: rule_names or [name]})


def _find_primary_key_violations(registry: Registry) -> DataFrame:
    return declared.find_duplicate_keys(registry).withColumn(
        "rule", F.lit("primary_key")
    )


def _find_trip_overlap_violations(registry: Registry) -> DataFrame:
    periods = overlapping_periods(
        registry.rows("trips"), RESERVATION_KEY, "takeoff", "arrival"
    )
    periods, join_keys = stage(periods), periods.columns
    trips = matching(
        bloom_prefilter(registry.rows("trips"), periods, join_keys), periods, join_keys
    )
    return trips.select("trip_id", *join_keys).distinct()


def _find_location_spacing_violations(registry: Registry) -> DataFrame:
    return points_with_neighbours(
        registry.records("locations", "*"), NAUTICAL_MILE_METRES
    )


# The two pairwise rules report records rather than pairs, so output size is bounded by input size.
AUDITS = (
    _build_table_audit(
        "location_spacing", "locations", _find_location_spacing_violations
    ),
    _build_table_audit("trip_overlap", "trips", _find_trip_overlap_violations),
    _build_multi_table_audit(
        "foreign_keys", declared.orphans, lambda table: table.foreign_keys
    ),
    _build_multi_table_audit(
        "primary_keys",
        _find_primary_key_violations,
        lambda t: ["primary_key"] * t.has_copies,
    ),
    _build_multi_table_audit(
        "unique", declared.shared_second_keys, lambda table: table.second_keys
    ),
    _build_multi_table_audit(
        "not_null", declared.missing_values, declared.missing_value_faults
    ),
    _build_multi_table_audit("checks", declared.failed_checks, declared.check_faults),
    Audit("model_rules", declared.model_faults, declared.MODEL_RULES),
    Audit(
        "mandatory_participation",
        declared.missing_participation,
        {
            "reservations": ["has_crew"],
            "certificates": ["has_scope"],
            "trips": ["has_crossing"],
        },
    ),
    _build_table_audit(
        "sailor_subtypes",
        "sailors",
        registers.sailors_without_one_subtype,
        registers.SUBTYPE_CHECKS,
    ),
    _build_table_audit("boat_length", "boats", registers.boats_over_class_limit),
    _build_table_audit(
        "country_has_location", "countries", registers.flags_without_location
    ),
    _build_table_audit(
        "jurisdiction_country",
        "jurisdictions",
        registers.misassigned_jurisdictions,
        registers.JURISDICTION_CHECKS,
    ),
    _build_table_audit(
        "responsible_sailor",
        "reservations",
        bookings.responsible_sailor_problems,
        bookings.RESPONSIBLE_CHECKS,
    ),
    _build_table_audit("skipper_authorised", "trips", bookings.unauthorised_skippers),
    _build_table_audit(
        "trip_within_reservation", "trips", bookings.trips_outside_reservation
    ),
    _build_table_audit(
        "expired_certificate", "trips", certificates.expired_certificates
    ),
    _build_table_audit(
        "certificate_coverage", "trips", certificates.uncovered_crossings
    ),
)


def run_audits(
    registry: Registry, store: VersionedStore, audits: Sequence[Audit] = AUDITS
) -> DataFrame:
    """Write the violations and per-rule counts, and return the counts (0 for passing rules)."""

    def run_audit(audit: Audit) -> DataFrame:
        result = audit.find(registry).withColumn("audit", F.lit(audit.name))
        detail_columns = [
            name for name in result.columns if name not in (*_RULE_KEY, "row_key")
        ]
        return stage(
            result.select(
                *_RULE_KEY,
                "row_key",
                F.to_json(F.struct(*detail_columns)).alias("detail"),
            )
        )

    violations = union_all(run_concurrently(registry.spark, run_audit, audits))
    values_sql = ", ".join(
        f"('{audit.name}', '{table}', '{rule}')"
        for audit in audits
        for table, rules in audit.rules.items()
        for rule in rules
    )
    all_rules = registry.spark.sql(f"VALUES {values_sql}").toDF(*_RULE_KEY)
    grouped = union_all([all_rules, violations]).groupBy(*_RULE_KEY)
    counts = grouped.agg(F.count("row_key").alias("n_violations"))
    store.commit(
        {VIOLATIONS_TABLE: violations, RULE_COUNTS_TABLE: counts},
        partition_by={VIOLATIONS_TABLE: "audit"},
    )
    return store.read(RULE_COUNTS_TABLE)
