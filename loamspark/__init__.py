"""loamspark: field-hydrology analytics on Spark DataFrames.

Sensor-logger ingest, soil-water storage and evapotranspiration, baseflow
separation and paired-catchment comparison, and terrain analysis on
elevation grids, all expressed as DataFrame plans that scale with the
number of sites, gauges and grid cells.
"""

__version__ = "0.1.0"

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Python workers (grouped pandas
# functions) are shipped by value, so executors need only PySpark, NumPy and
# pandas, not an installed copy of the package.
_cloudpickle.register_pickle_by_value(__import__(__name__))
