"""Audit job entry points. Each reads the tables in `data_dir` and returns the audit results."""

from pyspark.sql import DataFrame, SparkSession

from keelbook.audits import bookings, certificates, declared, full, registers, scorecard
from keelbook.functions.geo import NAUTICAL_MILE_METRES
from keelbook.loads import text_rows
from keelbook.opening import open_registry
from keelbook.sources.store import VersionedStore


def full_integrity_audit(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Check every rule across all extracts, store the violations and return a count per rule."""
    return full.run_audits(
        open_registry(spark, data_dir), VersionedStore(spark, store_dir)
    )


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys in the extracts."""
    return declared.find_duplicate_keys(open_registry(spark, data_dir))


def audit_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct records that violate a unique constraint."""
    return declared.shared_second_keys(open_registry(spark, data_dir))


def audit_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in required columns."""
    return declared.missing_values(open_registry(spark, data_dir))


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose foreign keys have no matching parent row."""
    return declared.orphans(open_registry(spark, data_dir))


def audit_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that violate a check constraint or a column length limit."""
    return declared.failed_checks(open_registry(spark, data_dir))


def audit_mandatory_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reservations without crew, certificates without a country, trips without a crossing."""
    return declared.missing_participation(open_registry(spark, data_dir))


def audit_load_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw load values that do not fit their column's type, precision or length."""
    return text_rows.find_domain_violations(
        open_registry(spark, data_dir).rows("load_rows")
    )


def audit_sailor_subtypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sailors who are both junior and senior, or neither."""
    return registers.sailors_without_one_subtype(open_registry(spark, data_dir))


def audit_boat_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find boats that exceed the maximum length for their class."""
    return registers.boats_over_class_limit(open_registry(spark, data_dir))


def audit_country_has_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find countries that have registered boats but no location."""
    return registers.flags_without_location(open_registry(spark, data_dir))


def audit_location_spacing(
    spark: SparkSession, data_dir: str, *, metres: float = NAUTICAL_MILE_METRES
) -> DataFrame:
    """Find all pairs of locations less than `metres` apart (one nautical mile by default)."""
    return registers.find_close_location_pairs(open_registry(spark, data_dir), metres)


def audit_jurisdiction_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find international waters that have a country and other jurisdictions that lack one."""
    return registers.misassigned_jurisdictions(open_registry(spark, data_dir))


def audit_responsible_sailor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reservations that lack exactly one senior, authorised responsible sailor."""
    return bookings.responsible_sailor_problems(open_registry(spark, data_dir))


def audit_skipper_authorised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose skipper is not in the reservation's crew."""
    return bookings.unauthorised_skippers(open_registry(spark, data_dir))


def audit_trip_within_reservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that start before or end after their reservation."""
    return bookings.trips_outside_reservation(open_registry(spark, data_dir))


def audit_trip_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of overlapping trips within the same reservation."""
    return bookings.find_overlapping_trips(open_registry(spark, data_dir))


def double_booked_boats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of overlapping reservations for the same boat."""
    return bookings.find_double_bookings(open_registry(spark, data_dir))


def audit_expired_certificate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose skipper's certificates for the class had all expired before arrival."""
    return certificates.expired_certificates(open_registry(spark, data_dir))


def audit_certificate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crossings that no certificate of the skipper covers for the class and trip dates."""
    return certificates.uncovered_crossings(open_registry(spark, data_dir))


def trip_country_length_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips to or from a country where the skipper is not certified for the boat length."""
    return certificates.find_country_length_violations(open_registry(spark, data_dir))


def certificate_lapses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find certification gaps per sailor and boat class, and count the trips in each gap."""
    return certificates.find_certificate_lapses(open_registry(spark, data_dir))


def trip_compliance_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips violating crew, period, overlap or certificate rules by boat country and month."""
    return scorecard.build_trip_compliance_scorecard(open_registry(spark, data_dir))
