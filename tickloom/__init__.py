"""Batch and streaming index-option analytics on Apache Spark: ticks, features, models and signals."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
