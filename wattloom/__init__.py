"""Clean, store, forecast and score metered power load across many time series with PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few functions that run in Python workers are serialized with the task,
# and executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
