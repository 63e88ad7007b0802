"""Market data, company fundamentals and filings on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the few NumPy routines with their tasks, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
