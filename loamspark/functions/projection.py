"""Map projections as column expressions.

Transverse Mercator for the UTM zones on the GRS80 ellipsoid, both ways, by
Krueger's series in the third flattening (to about a ten-thousandth of a
millimetre, also far from the zone's own meridian), and the affine frame of a
grid (cell size and origin, rows growing southwards).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: GRS80 semi-major axis (m) and flattening.
GRS80_A = 6378137.0
GRS80_F = 1.0 / 298.257222101
#: UTM scale on the central meridian and false easting / northing (m).
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING_SOUTH = 10000000.0

_N = GRS80_F / (2 - GRS80_F)
#: Length of a radian along the central meridian, scaled.
_UNIT = UTM_K0 * GRS80_A / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
#: Series from the sphere to the map, from the map to the sphere, and from conformal to geographic latitude.
_TO_MAP = (
    _N / 2 - 2 / 3 * _N**2 + 5 / 16 * _N**3 + 41 / 180 * _N**4,
    13 / 48 * _N**2 - 3 / 5 * _N**3 + 557 / 1440 * _N**4,
    61 / 240 * _N**3 - 103 / 140 * _N**4,
    49561 / 161280 * _N**4,
)
_FROM_MAP = (
    _N / 2 - 2 / 3 * _N**2 + 37 / 96 * _N**3 - 1 / 360 * _N**4,
    1 / 48 * _N**2 + 1 / 15 * _N**3 - 437 / 1440 * _N**4,
    17 / 480 * _N**3 - 37 / 840 * _N**4,
    4397 / 161280 * _N**4,
)
_LATITUDE = (
    2 * _N - 2 / 3 * _N**2 - 2 * _N**3 + 116 / 45 * _N**4 + 26 / 45 * _N**5,
    7 / 3 * _N**2 - 8 / 5 * _N**3 - 227 / 45 * _N**4 + 2704 / 315 * _N**5,
    56 / 15 * _N**3 - 136 / 35 * _N**4 - 1262 / 105 * _N**5,
    4279 / 630 * _N**4 - 332 / 35 * _N**5,
    4174 / 315 * _N**5,
)


def utm_central_meridian(zone: int | Column) -> float | Column:
    return zone * 6.0 - 183.0


def _series(terms: Sequence[float], wave: Callable, growth: Callable, along: Column, across: Column) -> Column:
    return sum((term * wave(2.0 * (k + 1) * along) * growth(2.0 * (k + 1) * across) for k, term in enumerate(terms)), F.lit(0.0))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def lonlat_to_utm(lon: Column, lat: Column, zone: int | Column, north: bool = True) -> Column:
    """``STRUCT<x, y>`` easting and northing (m) of longitude/latitude degrees in a UTM zone."""
    squash = 2 * math.sqrt(_N) / (1 + _N)
    false_northing = 0.0 if north else UTM_FALSE_NORTHING_SOUTH

    def conformal(p: Column) -> Column:
        return F.struct(F.sinh(F.atanh(p["sin"]) - squash * F.atanh(squash * p["sin"])).alias("tan"), p["lam"].alias("lam"))

    def on_sphere(p: Column) -> Column:
        return F.struct(F.atan2(p["tan"], F.cos(p["lam"])).alias("along"), F.atanh(F.sin(p["lam"]) / F.sqrt(1 + p["tan"] * p["tan"])).alias("across"))

    def on_map(p: Column) -> Column:
        along, across = p["along"], p["across"]
        x = UTM_FALSE_EASTING + _UNIT * (across + _series(_TO_MAP, F.cos, F.sinh, along, across))
        y = false_northing + _UNIT * (along + _series(_TO_MAP, F.sin, F.cosh, along, across))
        return F.struct(x.alias("x"), y.alias("y"))

    start = F.struct(F.sin(F.radians(lat)).alias("sin"), F.radians(lon - utm_central_meridian(zone)).alias("lam"))
    return let(let(let(start, conformal), on_sphere), on_map)


def utm_to_lonlat(x: Column, y: Column, zone: int | Column, north: bool = True) -> Column:
    """``STRUCT<x, y>`` longitude and latitude (degrees) of a point of a UTM zone."""
    false_northing = 0.0 if north else UTM_FALSE_NORTHING_SOUTH

    def on_sphere(p: Column) -> Column:
        along, across = p["along"], p["across"]
        return F.struct(
            (along - _series(_FROM_MAP, F.sin, F.cosh, along, across)).alias("up"),
            (across - _series(_FROM_MAP, F.cos, F.sinh, along, across)).alias("right"),
        )

    def conformal(p: Column) -> Column:
        return F.struct(F.asin(F.sin(p["up"]) / F.cosh(p["right"])).alias("lat"), F.degrees(F.atan2(F.sinh(p["right"]), F.cos(p["up"]))).alias("lon"))

    def geographic(p: Column) -> Column:
        lat = p["lat"] + sum((term * F.sin(2.0 * (k + 1) * p["lat"]) for k, term in enumerate(_LATITUDE)), F.lit(0.0))
        return F.struct((p["lon"] + utm_central_meridian(zone)).alias("x"), F.degrees(lat).alias("y"))

    start = F.struct(((y - false_northing) / _UNIT).alias("along"), ((x - UTM_FALSE_EASTING) / _UNIT).alias("across"))
    return let(let(let(start, on_sphere), conformal), geographic)


def grid_to_map(x: Column, y: Column, x0: Column, y0: Column, cell: Column) -> Column:
    """Grid units (column, row; rows grow southwards) to map units of a north-up grid."""
    return F.struct((x0 + x * cell).alias("x"), (y0 - y * cell).alias("y"))
