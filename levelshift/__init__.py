"""levelshift: change-point detection over keyed time series on Apache Spark.

The package reads typed event tables, validates and orders keyed series, finds the
points where each series shifts level with a penalised least-squares search
(PELT) run per series inside a grouped map, and reports on the results.  It also
generates reproducible, deliberately skewed synthetic series, ingests CSV line
files, writes Parquet and hands results to pandas through Arrow.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]

import sys as _sys

try:
    # Functions from this package run inside Python workers (grouped maps); ship them
    # by value so executors need not have the package installed or on their path.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except ImportError:
    pass
