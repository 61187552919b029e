"""Compare booking and trip rule violations between two registry snapshots.

A violation is identified by its rule, reservation key and, for trips, takeoff. Trip ids are
ignored, so deleting a trip and reinserting it with the same violation does not count as a change.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelbook.audits import bookings, certificates
from keelbook.changes.forms import RESERVATION_FORMS, SAILOR_FORMS, matches_forms
from keelbook.operators.joins import union_all
from keelbook.operators.periods import overlapping_periods
from keelbook.operators.sieve import BloomFilter, bloom_prefilter, split
from keelbook.operators.sparse import sparse_anti_join
from keelbook.session import run_concurrently
from keelbook.sources.registry import Registry, to_storage_names
from keelbook.sources.schema import BOAT_KEY, RESERVATION_KEY
from keelbook.sources.workspace import stage

VIOLATION_KEY = ("rule", *RESERVATION_KEY, "takeoff")

# The (registry, booking_registry) arguments of `find_violations`.
_RegistryPair = tuple[Registry, Registry]


def find_violations(
    registry: Registry, booking_registry: Registry | None = None
) -> DataFrame:
    """Find all booking and trip rule violations. The result may contain duplicates.

    Overlaps are detected without generating pairs. If `booking_registry` is given, its
    reservations are checked for double bookings instead of those in `registry`.
    """
    trips = registry.rows("trips")
    reservations = registry.rows("reservations")
    violations_by_rule = {
        "skipper_authorised": bookings.unauthorised_skippers(registry),
        "trip_within_reservation": bookings.trips_outside_reservation(registry),
        "expired_certificate": certificates.find_trips_after_expiry(registry),
        "trip_overlap": overlapping_periods(
            trips, RESERVATION_KEY, "takeoff", "arrival"
        ),
        "has_crew": sparse_anti_join(
            reservations, registry.rows("crew"), RESERVATION_KEY
        ),
        "double_booked": bookings.find_double_booked_reservations(
            booking_registry or registry
        ),
    }
    violation_dfs = [
        df.withColumn("rule", F.lit(rule)) for rule, df in violations_by_rule.items()
    ]
    ineligible = bookings.find_ineligible_responsibles(registry).withColumnRenamed(
        "problem", "rule"
    )
    return union_all([*violation_dfs, ineligible]).select(*VIOLATION_KEY)


def get_accepted_keys(decisions: DataFrame) -> DataFrame:
    """Return the `job`, reservation key and `email` of each accepted request, across all forms."""
    return decisions.filter("reason IS NULL").select("job", *RESERVATION_KEY, "email")


def diff_violations(
    before: Registry, after: Registry, changes: DataFrame | None = None
) -> DataFrame:
    """Return violations found in only one snapshot, with `effect` `resolved` or `introduced`.

    If the snapshots differ only by applied requests, pass the output of `get_accepted_keys` as
    `changes`. The result is the same, but unaffected rows are not audited in both snapshots.
    """
    full_snapshots = [(before, before), (after, after)]
    registry_pairs = (
        full_snapshots
        if changes is None
        else _filter_to_affected_rows(before, after, changes)
    )
    before_violations, after_violations = run_concurrently(
        before.spark, lambda pair: find_violations(*pair), registry_pairs
    )
    return (
        before_violations.withColumn("is_later", F.lit(False))
        .unionByName(after_violations.withColumn("is_later", F.lit(True)))
        .groupBy(*VIOLATION_KEY)
        .agg(
            F.expr("bool_or(NOT is_later) AS held"),
            F.expr("bool_or(is_later) AS holds"),
        )
        .filter("held != holds")
        .selectExpr(*VIOLATION_KEY, "if(holds, 'introduced', 'resolved') AS effect")
    )


def _filter_to_affected_rows(
    before: Registry, after: Registry, changes: DataFrame
) -> list[_RegistryPair]:
    """Filter both snapshots to the rows that the changes could affect.

    These are the rows with a changed reservation key and the reservations whose responsible sailor
    was added or removed. The double booking check uses all reservations of any boat that had one
    added or removed. Both snapshots use the same Bloom filters, so violations reported for any
    other key still cancel out in the diff.
    """
    changed_keys = changes.filter(f"NOT {matches_forms(*SAILOR_FORMS)}").select(
        *RESERVATION_KEY
    )
    changed_sailors = changes.filter(matches_forms(*SAILOR_FORMS)).selectExpr(
        "email AS responsible"
    )
    reservation_changes = changes.filter(matches_forms(*RESERVATION_FORMS))

    def union_snapshots(name: str, *columns: str) -> DataFrame:
        return union_all(
            snapshot.rows(name).select(
                *RESERVATION_KEY, *columns, F.lit(is_later).alias("is_later")
            )
            for snapshot, is_later in ((before, False), (after, True))
        )

    key_filter, trips = BloomFilter(changed_keys), union_snapshots(
        "trips", "trip_id", "takeoff", "arrival", "skipper"
    )
    affected_dfs = [
        split(
            union_snapshots("reservations", "responsible"),
            [changed_keys, changed_sailors],
        )[0],
        key_filter.passing(union_snapshots("crew", "sailor"), RESERVATION_KEY),
        key_filter.passing(trips, RESERVATION_KEY),
        bloom_prefilter(union_snapshots("reservations"), reservation_changes, BOAT_KEY),
    ]
    reservations, crew, trips, boat_reservations = run_concurrently(
        before.spark, stage, affected_dfs
    )
    return [
        (
            _replace_tables(
                snapshot, is_later, reservations=reservations, crew=crew, trips=trips
            ),
            _replace_tables(snapshot, is_later, reservations=boat_reservations),
        )
        for snapshot, is_later in ((before, False), (after, True))
    ]


def _replace_tables(
    snapshot: Registry, is_later: bool, **tables: DataFrame
) -> Registry:
    """Override the snapshot's tables with the rows of `tables` that match `is_later`.

    Missing columns are filled with nulls.
    """

    def open_table(name: str) -> DataFrame:
        rows = snapshot.rows(name)
        if name in tables:
            rows = union_all(
                [rows.limit(0), tables[name].filter(F.col("is_later") == is_later)]
            )
        return to_storage_names(name, rows)

    return Registry(snapshot.spark, open_table)
