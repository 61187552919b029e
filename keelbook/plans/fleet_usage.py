"""Fleet usage queries: which boats are used, by whom, and whether their skippers are certified."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelbook.functions.sailors import full_name
from keelbook.operators.joins import matching, per_key, union_all, anti_join
from keelbook.sources.registry import Registry
from keelbook.sources.schema import BOAT_KEY, RESERVATION_KEY

DEFAULT_ISO_CODE = "PRT"
DEFAULT_SURNAME_ENDING = "Santos"


def boats_used_in_trips(registry: Registry) -> DataFrame:
    """Return the distinct names of boats with a reservation that has a trip."""
    used_boats = matching(
        registry.rows("boats"), _sailed_reservations(registry), BOAT_KEY
    )
    return used_boats.selectExpr("boat_name AS name").distinct()


def boats_never_sailed(registry: Registry) -> DataFrame:
    """Return boats with no trip on any reservation, including boats that were never reserved."""
    unused_boats = anti_join(
        registry.rows("boats"), _sailed_reservations(registry), BOAT_KEY
    )
    return unused_boats.selectExpr(*BOAT_KEY, "boat_name AS name").distinct()


def boats_idle_rows(registry: Registry) -> DataFrame:
    """Return each boat's name once per reservation without a trip, or once if never reserved."""
    unused = anti_join(
        registry.records("reservations"), registry.rows("trips"), RESERVATION_KEY
    )
    boats = registry.records("boats", "boat_name")
    reserved_unused = unused.join(boats, list(BOAT_KEY))
    never_reserved = anti_join(boats, registry.rows("reservations"), BOAT_KEY)
    return union_all([reserved_unused, never_reserved]).selectExpr("boat_name AS name")


def boats_by_flag_and_responsible(
    registry: Registry,
    iso_code: str = DEFAULT_ISO_CODE,
    surname_ending: str = DEFAULT_SURNAME_ENDING,
) -> DataFrame:
    """Return distinct boat names, filtered by flag country and responsible sailor.

    A boat matches if it is registered under `iso_code` and has a reservation whose responsible
    crew member's surname ends with `surname_ending`.
    """
    countries = registry.rows("countries").filter(F.col("iso_code") == iso_code)
    sailors = registry.rows("sailors").filter(F.col("surname").endswith(surname_ending))
    crew = registry.rows("crew").filter("is_responsible")
    crew = matching(crew, countries.selectExpr("country_name AS country"), ["country"])
    crew = matching(crew, sailors.selectExpr("email AS sailor"), ["sailor"])
    reservations = matching(registry.rows("reservations"), crew, RESERVATION_KEY)
    boats = matching(registry.rows("boats"), reservations, BOAT_KEY)
    return boats.selectExpr("boat_name AS name").distinct()


def skippers_without_class_certificate(registry: Registry) -> DataFrame:
    """Return the distinct full names of skippers never certified for a boat class they sailed."""
    trips = registry.rows("trips").selectExpr(*RESERVATION_KEY, "skipper AS sailor")
    trips_with_class = matching(
        trips, registry.rows("reservations"), RESERVATION_KEY
    ).join(registry.records("boats", "boat_class"), list(BOAT_KEY))
    join_keys = ["sailor", "boat_class"]
    uncertified = anti_join(
        per_key(trips_with_class, join_keys), registry.rows("certificates"), join_keys
    )
    skippers = uncertified.selectExpr("sailor AS email")
    sailors = matching(registry.rows("sailors"), skippers, ["email"])
    return sailors.select(full_name().alias("full_name")).distinct()


def report(registry: Registry) -> DataFrame:
    """Combine the four fleet usage queries into one report with `section` and `answer` columns."""
    return union_sections(
        used=boats_used_in_trips(registry),
        idle=boats_idle_rows(registry),
        responsible=boats_by_flag_and_responsible(registry),
        uncertified=skippers_without_class_certificate(registry),
    )


def union_sections(**sections: DataFrame) -> DataFrame:
    """Union single-column DataFrames into one with `section` and `answer` columns."""
    return union_all(
        df.toDF("answer").select(F.lit(section).alias("section"), "answer")
        for section, df in sections.items()
    )


def _sailed_reservations(registry: Registry) -> DataFrame:
    return matching(
        registry.rows("reservations"), registry.rows("trips"), RESERVATION_KEY
    )
