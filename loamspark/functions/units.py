"""Unit conversions for gauge and rain records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Cubic metres in one cubic foot (0.3048 m per foot, cubed).
CUBIC_FEET_TO_M3 = 0.3048**3
SECONDS_PER_DAY = 86400.0
MM_PER_INCH = 25.4


def runoff_depth_mm(flow_cf_per_day: Column, area_m2: Column) -> Column:
    """Daily runoff depth in mm from a flow in ft3/day over a catchment area in m2."""
    return flow_cf_per_day / area_m2 * F.lit(CUBIC_FEET_TO_M3) * F.lit(1000.0)


def cfd_to_cfs(flow_cf_per_day: Column) -> Column:
    """ft3/day to ft3/s."""
    return flow_cf_per_day / F.lit(SECONDS_PER_DAY)


def inches_to_mm(inches: Column) -> Column:
    return inches * F.lit(MM_PER_INCH)


def rain_flag(prcp: Column, above: float = 0.0) -> Column:
    """1 when rain exceeds ``above``, 0 otherwise, null when unknown."""
    return F.when(prcp.isNull(), F.lit(None).cast("int")).otherwise((prcp > above).cast("int"))
