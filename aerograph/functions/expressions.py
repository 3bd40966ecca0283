"""Scalar expressions: the origin predicate, report formatting, distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in miles, for great-circle distances.
EARTH_RADIUS_MILES = 3958.8


def south_west(lat: Column | str = "lat", lon: Column | str = "lon") -> Column:
    """Latitude and longitude both strictly negative.

    NULL, NaN (greater than every number in Spark), 0.0 and -0.0 all fail.
    """
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    return (lat < 0) & (lon < 0) & lat.isNotNull() & lon.isNotNull()


def null_text(c: Column | str) -> Column:
    """A text field as printed in reports: NULL prints as ``null``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit("null"))


def format_array(c: Column | str) -> Column:
    """Render an array as ``[a,b,c]``: no spaces, NULL elements as ``null``."""
    c = F.col(c) if isinstance(c, str) else c
    body = F.array_join(c.cast("array<string>"), ",", "null")
    return F.concat(F.lit("["), F.coalesce(body, F.lit("")), F.lit("]"))


def format_label(code: Column | str, name: Column | str) -> Column:
    """Render ``code (name)``, printing NULL parts as ``null``."""
    return F.concat(null_text(code), F.lit(" ("), null_text(name), F.lit(")"))


def haversine_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                    radius: float = EARTH_RADIUS_MILES) -> Column:
    """Great-circle distance in miles between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
