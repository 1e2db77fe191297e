"""Spark jobs for versioned customer-profile scores: daily extracts, labels and their delivery."""

import sys

from pyspark import cloudpickle

from scoreloom.settings import Settings

__all__ = ["Settings"]

# The few helpers that run inside Python tasks are pickled by value, so this package does not need
# to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
