"""Tallyforge: cleaning, profiling, modelling and forecasting jobs for business tables on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
