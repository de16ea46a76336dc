"""Zone-free parsing of the text dates and times found in field data.

All timestamps are ``TIMESTAMP_NTZ`` (wall-clock, no zone), so results never
depend on the session or machine time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, in calendar order (January first).
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_DMY_PATTERN = r"^(\d{1,2})-([A-Za-z]{3})-(\d{2})$"


def parse_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as TIMESTAMP_NTZ; null when it does not parse."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_day_dmy(text: Column, pivot_year: int = 69) -> Column:
    """``dd-Mon-yy`` (any case) as DATE; null when invalid.

    Two-digit years from ``pivot_year`` to 99 are 19yy, the others 20yy.
    Impossible dates such as ``32-Jan-07`` give null.
    """
    trimmed = F.trim(text)
    day = F.regexp_extract(trimmed, _DMY_PATTERN, 1)
    month = F.array_position(
        F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]),
        F.lower(F.regexp_extract(trimmed, _DMY_PATTERN, 2)),
    )
    yy = F.regexp_extract(trimmed, _DMY_PATTERN, 3).try_cast("int")
    year = F.when(yy >= pivot_year, yy + 1900).otherwise(yy + 2000)
    iso = F.format_string("%04d-%02d-%s", year, month.cast("int"), F.lpad(day, 2, "0"))
    return F.when(month > 0, iso.try_cast("date"))


def parse_compact_date(text: Column) -> Column:
    """``yyyyMMdd`` as DATE; null when invalid."""
    iso = F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2))
    return F.when(text.rlike(r"^\d{8}$"), iso.try_cast("date"))


def shift_hours(ts: Column, hours: int) -> Column:
    """Adds a fixed clock offset (logger clocks run a fixed number of hours behind)."""
    return ts + F.make_dt_interval(hours=F.lit(hours))


def water_month(month: Column, start: int = 10) -> Column:
    """Month of the water year: ``start`` is 1, the month before it is 12."""
    return (F.pmod(month - F.lit(start), F.lit(12)) + 1).cast("int")


def date_from_yday(year: Column, yday: Column) -> Column:
    """1 January of ``year`` plus ``yday - 1`` days."""
    return F.date_add(F.make_date(year, F.lit(1), F.lit(1)), (yday - 1).cast("int"))
