"""Encode and parse composite keys as delimited strings, as used by forms and audit reports."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelbook.functions.conversion import convert
from keelbook.functions.text import strip
from keelbook.sources.schema import LATITUDE, LONGITUDE

SEPARATOR = "||"


def encode_key(*columns: str) -> Column:
    """Concatenate columns into a key string, with dates as yyyy-MM-dd and decimals at full scale."""
    values = ", ".join(f"string({column})" for column in columns)
    return F.expr(f"concat_ws('{SEPARATOR}', {values})")


def split_key(key: Column | str, n_parts: Column | int) -> Column:
    """Split a key into trimmed parts; null unless there are exactly `n_parts`, all non-empty."""
    parts = F.transform(F.split(key, re.escape(SEPARATOR)), strip)
    # Filtering a single-element array evaluates the split once; `when` would do so three times.
    valid = F.filter(
        F.array(parts), lambda p: (F.size(p) == n_parts) & ~F.array_contains(p, "")
    )
    return F.get(valid, 0)


def split_boat_key(key: Column | str) -> Column:
    """Split at the first separator into untrimmed country and cni; null if there is no separator."""
    parts = F.split(key, re.escape(SEPARATOR), 2)
    return F.when(F.size(parts) == 2, parts)


def parse_reservation_key(parts: str) -> dict[str, Column]:
    """Parse a four-element array into typed reservation key columns; invalid dates become null."""
    return {
        "start_date": convert(f"{parts}[0]", "date"),
        "end_date": convert(f"{parts}[1]", "date"),
        "country": F.expr(f"{parts}[2]"),
        "cni": F.expr(f"{parts}[3]"),
    }


def parse_point(parts: str, column_names: tuple[str, str]) -> dict[str, Column]:
    """Parse a two-element array into latitude and longitude columns; invalid values become null."""
    latitude_column, longitude_column = column_names
    return {
        latitude_column: convert(f"{parts}[0]", LATITUDE),
        longitude_column: convert(f"{parts}[1]", LONGITUDE),
    }
