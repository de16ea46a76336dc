"""Text codes of the sensor network: channel names, loggers, sites."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unquote(field: Column) -> Column:
    """``field`` without one pair of enclosing double quotes (``"a"`` is ``a``; ``"`` stays)."""
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    return F.when(quoted, field.substr(F.lit(2), F.length(field) - 2)).otherwise(field)


def split_fields(line: Column) -> Column:
    """Comma-separated logger fields with their outer double quotes removed.

    Plain prefix and suffix tests rather than a regular expression per field:
    a line has dozens of fields and this runs on every data line.
    """
    return F.transform(F.split(line, ","), unquote)


def normalize_channel(name: Column) -> Column:
    """Inserts ``_Avg`` before the first ``(`` unless the name already has it.

    ``VWC_d1(1)`` becomes ``VWC_d1_Avg(1)``; names without ``(`` are kept.
    """
    return F.when(
        name.contains("_Avg") | ~name.contains("("),
        name,
    ).otherwise(F.regexp_replace(name, r"^([^(]*)\(", "$1_Avg("))


def normalize_logger(statname: Column) -> Column:
    """Station name without the underscore in position 4 (``QAR_A`` is ``QARA``)."""
    return F.when(
        F.substring(statname, 4, 1) == "_",
        F.concat(F.substring(statname, 1, 3), F.substr(statname, F.lit(5))),
    ).otherwise(statname)


def channel_address(channel: Column) -> Column:
    """The two characters after the first underscore (``VWC_d1_Avg(1)`` is ``d1``)."""
    pos = F.instr(channel, "_")
    return F.when(pos > 0, F.substring(channel, pos + 1, 2))


def site_plot(site: Column) -> Column:
    """All leading digits of a site code as the plot number (``16a`` is 16)."""
    return F.regexp_substr(site, F.lit(r"^[0-9]+")).try_cast("int")


def site_subplot(site: Column) -> Column:
    """The letters after the plot digits (``16a`` is ``a``); null when absent."""
    return F.nullif(F.regexp_extract(site, r"^[0-9]+([A-Za-z]+)$", 1), F.lit(""))
