"""Reading the input tables of a data folder.

Every table is one Parquet data set named ``<table>.parquet`` inside a
folder.  Reads are lazy, so Catalyst prunes columns and pushes filters into
the scan of whatever a job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loamspark.session import table_path

#: Tables of the hydrology data model and what one row is.
TABLES = {
    "logger_lines": "one text line of a raw logger download",
    "sensor_wiring": "one logger channel and the plot and depth it measures",
    "plot_design": "one sensor of a plot and subplot, with its address on the logger",
    "soil_profile": "one half-hour reading of a site in one download, nine depths wide",
    "daily_flow": "one gauge-day of stream flow in ft3/day",
    "catchments": "one gauge of a paired comparison, with its role, area and rain station",
    "daily_rain": "one station-day of rain in inches",
    "dem_cells": "one cell of an elevation grid",
    "outlets": "one watershed outlet point",
    "plot_zones": "one experimental plot polygon",
    "soil_polygons": "one soil map polygon",
    "soil_attributes": "attributes of one soil map unit",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder`` as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))
