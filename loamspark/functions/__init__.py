"""Column functions: parsing, codes, units and calendar helpers.

Every function takes and returns :class:`pyspark.sql.Column` objects built
from native Spark expressions, so they stay inside whole-stage code
generation and never call back into Python.
"""

from loamspark.functions.codes import (
    channel_address,
    normalize_channel,
    normalize_logger,
    site_plot,
    site_subplot,
    split_fields,
)
from loamspark.functions.timeparse import (
    date_from_yday,
    parse_compact_date,
    parse_day_dmy,
    parse_timestamp,
    shift_hours,
    water_month,
)
from loamspark.functions.units import (
    CUBIC_FEET_TO_M3,
    cfd_to_cfs,
    inches_to_mm,
    rain_flag,
    runoff_depth_mm,
)
