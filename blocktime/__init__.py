"""Airline on-time analytics on Spark: ingest, rankings, serving tables, audits and models."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
