"""Collect, store, repair and analyse market price ticks on Spark."""

import sys

from pyspark import cloudpickle

# Serialize Python UDFs by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
