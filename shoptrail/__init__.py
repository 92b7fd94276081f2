"""Clickstream analytics for online shops on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers that run inside tasks by value, so this package
# does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
