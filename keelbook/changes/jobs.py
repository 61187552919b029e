"""Entry points for the change jobs.

Each job applies requests from `data_dir` and commits the changed tables, plus one outcome per
request, to the store at `store_dir`. When rerun on the same store, a job resumes from its tables
and skips requests that already have an outcome. If `store_dir` is omitted, a new store is created
in the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelbook.changes import crews, forms, reservations, sailors, trips
from keelbook.changes.outcomes import apply_requests
from keelbook.changes.replay import all_pages
from keelbook.functions.sailors import sailor_type
from keelbook.operators.joins import flag_matches, union_all
from keelbook.sources.ledger import Ledger
from keelbook.sources.registry import Registry
from keelbook.sources.schema import RESERVATION_KEY

_OUTCOME_COLUMNS = ("request_id", "kind", "reason")


def clean_and_route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw form submissions, flag their empty fields and route each to a job."""
    return forms.clean_and_route(Registry.read(spark, data_dir).rows("form_requests"))


def decode_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the reservation, boat and location keys in form submissions and flag malformed ones."""
    return forms.decode_keys(Registry.read(spark, data_dir).rows("form_requests"))


def create_sailors(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Insert each valid new sailor with one subtype; return the outcomes."""
    ledger = Ledger.open(spark, data_dir, store_dir)
    return apply_requests(ledger, sailors.change, [forms.CREATE_SAILOR]).select(
        *_OUTCOME_COLUMNS
    )


def delete_sailors(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Delete the requested sailors unless another record references them; return the outcomes."""
    ledger = Ledger.open(spark, data_dir, store_dir)
    return apply_requests(ledger, sailors.change, [forms.DELETE_SAILOR]).select(
        *_OUTCOME_COLUMNS
    )


def maintain_sailors(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Apply sailor inserts and deletes in order; return the resulting sailors."""
    ledger = Ledger.open(spark, data_dir, store_dir)
    apply_requests(ledger, sailors.change, forms.SAILOR_FORMS)
    current_sailors = ledger.current().rows("sailors")
    return current_sailors.withColumn("sailor_type", sailor_type()).drop("subtypes")


def ensure_date_intervals(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Insert requested reservation periods missing from the date intervals; return all intervals."""
    ledger = Ledger.open(spark, data_dir, store_dir)
    registry = ledger.current()
    requested_periods = reservations.get_requested_periods(
        registry.rows("form_requests")
    )
    ledger.commit(
        {"date_intervals": reservations.get_new_periods(requested_periods, registry)},
        logs={},
    )
    return ledger.current().rows("date_intervals")


def create_reservations(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Insert valid reservations with their period and responsible crew row; return the outcomes."""
    ledger = Ledger.open(spark, data_dir, store_dir)
    return apply_requests(
        ledger, reservations.change, [forms.CREATE_RESERVATION]
    ).select(*_OUTCOME_COLUMNS)


def delete_reservations(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Delete reservations, cascading to crews and trips; return the outcomes with delete counts."""
    ledger = Ledger.open(spark, data_dir, store_dir)
    outcomes = apply_requests(ledger, reservations.change, [forms.DELETE_RESERVATION])
    return outcomes.select(*_OUTCOME_COLUMNS, "n_crew_removed", "n_trips_removed")


def maintain_reservations(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Apply bookings and cancellations in order; return reservations with crew and trip counts."""
    ledger = Ledger.open(spark, data_dir, store_dir)
    apply_requests(ledger, reservations.change, forms.RESERVATION_FORMS)
    registry = ledger.current()
    tagged = union_all(
        registry.rows(table).withColumn("source", F.lit(table))
        for table in ("reservations", "crew", "trips")
    )
    aggregated = tagged.groupBy(*RESERVATION_KEY).agg(
        F.expr("max(responsible) AS responsible"),
        F.expr("count_if(source = 'crew') AS n_crew"),
        F.expr("count_if(source = 'trips') AS n_trips"),
        F.expr("bool_or(source = 'reservations') AS is_reserved"),
    )
    return aggregated.filter("is_reserved").drop("is_reserved")


def authorise_sailors(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Add existing sailors to the crews of existing reservations; return the outcomes."""
    ledger = Ledger.open(spark, data_dir, store_dir)
    return apply_requests(ledger, crews.change, [forms.ADD_TO_CREW]).select(
        *_OUTCOME_COLUMNS
    )


def deauthorise_sailors(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Remove crew members, except the responsible sailor or last member; return the outcomes."""
    ledger = Ledger.open(spark, data_dir, store_dir)
    return apply_requests(ledger, crews.change, [forms.REMOVE_FROM_CREW]).select(
        *_OUTCOME_COLUMNS
    )


def maintain_crews(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Apply crew inserts and deletes in order; return the resulting crews."""
    ledger = Ledger.open(spark, data_dir, store_dir)
    apply_requests(ledger, crews.change, forms.CREW_FORMS)
    return ledger.current().rows("crew")


def register_trips(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Insert valid trips with an authorised skipper and no overlap; return the outcomes."""
    ledger = Ledger.open(spark, data_dir, store_dir)
    return apply_requests(ledger, trips.change, [forms.CREATE_TRIP]).select(
        *_OUTCOME_COLUMNS
    )


def delete_trips(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Delete trips by reservation and takeoff; return the outcomes with delete counts."""
    ledger = Ledger.open(spark, data_dir, store_dir)
    outcomes = apply_requests(ledger, trips.change, [forms.DELETE_TRIP])
    return outcomes.selectExpr(*_OUTCOME_COLUMNS, "n_trips_removed AS n_removed")


def maintain_trips(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Apply trip inserts and deletes in order; return the resulting trips.

    `trip_id` is the id from the extracts, so it is null for newly registered trips. Their generated
    ids are available in the stored table and in the outcomes.
    """
    ledger = Ledger.open(spark, data_dir, store_dir)
    outcomes = apply_requests(ledger, trips.change, forms.TRIP_FORMS)
    result = flag_matches(
        ledger.current().rows("trips"), outcomes, ["trip_id"], "is_registered"
    )
    return result.withColumn(
        "trip_id", F.expr("if(is_registered, NULL, trip_id)")
    ).drop("crosses", "is_registered")


def replay_all_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    n_commits: int = 1
) -> DataFrame:
    """Apply the change requests of all pages in global order; return the outcomes with their job."""
    ledger = Ledger.open(spark, data_dir, store_dir)
    outcomes = apply_requests(ledger, all_pages.change, forms.FORMS, n_commits)
    return outcomes.select("request_id", "job", "kind", "reason")
