"""Telemetry analytics for shared bike and scooter fleets on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the library's helpers by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
