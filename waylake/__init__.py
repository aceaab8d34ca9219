"""A vehicle telemetry data lake on Spark: position ingestion, reverse geocoding and trip reports."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in tasks by value, so executors don't need waylake installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
