"""The `fleet_usage` queries, implemented for the id-keyed model.

That model has referential integrity and no duplicate rows, so the queries need fewer joins and
use single-column ids as join keys.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelbook.functions.sailors import full_name
from keelbook.operators.joins import matching, per_key, union_all, anti_join
from keelbook.plans.fleet_usage import (
    DEFAULT_ISO_CODE,
    DEFAULT_SURNAME_ENDING,
    union_sections,
)

TableReader = Callable[[str], DataFrame]


def used_boats(read_table: TableReader) -> DataFrame:
    """Return the distinct names of boats with a reservation that has a trip."""
    used_reservations = matching(
        read_table("reservation"), read_table("trip"), ["reservation_id"]
    )
    return (
        matching(_boats(read_table), used_reservations, ["boat_cni"])
        .select("name")
        .distinct()
    )


def idle_boats(read_table: TableReader) -> DataFrame:
    """Return each boat's name once per reservation without a trip, or once if never reserved."""
    boats = _boats(read_table)
    reservations = read_table("reservation")
    unused = anti_join(reservations, read_table("trip"), ["reservation_id"]).join(
        boats, "boat_cni"
    )
    return union_all([unused, anti_join(boats, reservations, ["boat_cni"])]).select(
        "name"
    )


def boats_by_flag_and_responsible(
    read_table: TableReader,
    iso_code: str = DEFAULT_ISO_CODE,
    surname_ending: str = DEFAULT_SURNAME_ENDING,
) -> DataFrame:
    """Return distinct boat names, filtered by flag country and responsible sailor.

    A boat matches if it is registered under `iso_code` and has a reservation whose responsible
    crew member's surname ends with `surname_ending`.
    """
    sailors = read_table("sailor").filter(F.col("surname").endswith(surname_ending))
    crew = matching(
        read_table("participates").filter("is_responsible"), sailors, ["sailor_id"]
    )
    reservations = matching(read_table("reservation"), crew, ["reservation_id"])
    boats = _boats(read_table).filter(F.col("flag_iso_code") == iso_code)
    return matching(boats, reservations, ["boat_cni"]).select("name").distinct()


def uncertified_skippers(read_table: TableReader) -> DataFrame:
    """Return the distinct full names of skippers never certified for a boat class they sailed."""
    trips_with_class = (
        read_table("trip")
        .selectExpr("reservation_id", "skipper_id AS sailor_id")
        .join(read_table("reservation"), "reservation_id")
        .join(_boats(read_table), "boat_cni")
    )
    join_keys = ["sailor_id", "class_name"]
    uncertified = anti_join(
        per_key(trips_with_class, join_keys), read_table("certificate"), join_keys
    )
    sailors = read_table("sailor").withColumnRenamed("first_name", "firstname")
    skippers = matching(sailors, uncertified, ["sailor_id"])
    return skippers.select(full_name().alias("full_name")).distinct()


def report(read_table: TableReader) -> DataFrame:
    """Combine the four fleet usage queries into one report with `section` and `answer` columns."""
    return union_sections(
        used=used_boats(read_table),
        idle=idle_boats(read_table),
        responsible=boats_by_flag_and_responsible(read_table),
        uncertified=uncertified_skippers(read_table),
    )


def _boats(read_table: TableReader) -> DataFrame:
    return read_table("boat").selectExpr(
        "cni AS boat_cni", "name", "class_name", "flag_iso_code"
    )
