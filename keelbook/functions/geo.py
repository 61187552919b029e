"""Coordinates and distances on a spherical earth. A point is (latitude, longitude) in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_008.8
NAUTICAL_MILE_METRES = 1852.0

Point = tuple[str, str]


def distance_metres(origin: Point, destination: Point) -> Column:
    """Return the haversine great-circle distance in metres, or null if any coordinate is null."""
    (lat1, lon1), (lat2, lon2) = origin, destination
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    # `abs` guards against floating-point error just outside [0, 1]; unlike a clamp, it keeps nulls.
    central_angle = f"2 * atan2(sqrt(abs({haversine})), sqrt(abs(1 - ({haversine}))))"
    return F.expr(f"{EARTH_RADIUS_METRES}D * {central_angle}")


def distance_km(origin: Point, destination: Point) -> Column:
    """Return the great-circle distance in kilometres."""
    return distance_metres(origin, destination) / 1000


def cartesian_sql(point: Point) -> dict[str, str]:
    """Return SQL expressions for the earth-centred `x`, `y` and `z` coordinates in metres.

    Cartesian coordinates need no special handling at the poles or the antimeridian.
    """
    latitude, longitude = (f"radians({degrees})" for degrees in point)
    return {
        "x": f"{EARTH_RADIUS_METRES}D * cos({latitude}) * cos({longitude})",
        "y": f"{EARTH_RADIUS_METRES}D * cos({latitude}) * sin({longitude})",
        "z": f"{EARTH_RADIUS_METRES}D * sin({latitude})",
    }


def point_id(point: Point) -> Column:
    """Encode a six-decimal point as a unique integer that sorts by latitude, then longitude."""
    latitude, longitude = (f"bigint({degrees} * 1000000)" for degrees in point)
    return F.expr(f"{latitude} * 2000000000 + {longitude}")
