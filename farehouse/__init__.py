"""Farehouse: bronze, silver and gold layers of airline fare quotes on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Serialize the few Python functions that run inside tasks by value, so executors do not need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
