"""Moving statistics and z-scores for price ticks, on Spark tables and streams."""

import sys

from pyspark import cloudpickle

from tickpane.windows import Windows

__all__ = ["Windows"]

# Pickle by value so the few functions that run in Python workers ship with their tasks and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
