"""Great-circle distances.

A *point* is a unit vector ``struct<x, y, z>``. Vectors need no special handling at the date line or
the poles, and their Euclidean distance (the *chord*) increases with great-circle distance, so
distant pairs can be pruned without trigonometry. Shipping distances are stored as integer
*tenths* of a mile so that sums and comparisons are exact.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius, and the mile used in reports, which is rounded to whole metres.
EARTH_RADIUS_METRES = 6_371_008.8
METRES_PER_MILE = 1609

_DIAMETER_MILES = 2 * EARTH_RADIUS_METRES / METRES_PER_MILE


def make_point(lat: str, lon: str) -> Column:
    """Convert latitude and longitude in degrees to a unit vector, or null if either is null."""
    return F.expr(f"""CASE WHEN {lat} IS NOT NULL AND {lon} IS NOT NULL THEN struct(
                cos(radians({lat})) * cos(radians({lon})) AS x,
                cos(radians({lat})) * sin(radians({lon})) AS y,
                sin(radians({lat})) AS z) END""")


def latitude_of(point: str) -> Column:
    """Return a point's latitude in degrees."""
    return F.expr(f"degrees(atan2({point}.z, hypot({point}.x, {point}.y)))")


def longitude_of(point: str) -> Column:
    """Return a point's longitude in degrees."""
    return F.expr(f"degrees(atan2({point}.y, {point}.x))")


def _chord_distance_sql(a: str, b: str) -> str:
    squared_diffs = (
        f"({a}.{axis} - {b}.{axis}) * ({a}.{axis} - {b}.{axis})" for axis in "xyz"
    )
    return f"sqrt({' + '.join(squared_diffs)})"


def _distance_miles_sql(a: str, b: str) -> str:
    # least() clamps the asin argument for antipodal points, but it skips nulls, hence the explicit null check.
    return f"""CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL
               THEN {_DIAMETER_MILES!r}D * asin(least({_chord_distance_sql(a, b)} / 2, 1D)) END"""


def chord_distance(a: str, b: str) -> Column:
    """Return the Euclidean distance between two points, in Earth radii."""
    return F.expr(_chord_distance_sql(a, b))


def miles_between(a: str, b: str) -> Column:
    """Return the unrounded great-circle distance between two points in miles."""
    return F.expr(_distance_miles_sql(a, b))


def rounded_miles_between(a: str, b: str) -> Column:
    """Return the great-circle distance between two points in miles, rounded half up."""
    return F.expr(f"floor({_distance_miles_sql(a, b)} + 0.5D)")


def mile_tenths_between(a: str, b: str) -> Column:
    """Return the great-circle distance between two points in tenths of a mile, rounded half up."""
    return F.expr(f"floor({_distance_miles_sql(a, b)} * 10 + 0.5D)")


def tenths_to_miles(tenths: str) -> Column:
    """Convert tenths of a mile to miles for reporting."""
    return F.expr(f"({tenths}) / 10D")


def miles_to_chord(miles: float) -> float:
    """Convert a great-circle distance in miles to a chord length in Earth radii."""
    return 2 * math.sin(min(miles / _DIAMETER_MILES, math.pi / 2))
