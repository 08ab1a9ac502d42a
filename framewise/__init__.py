"""Spark analytics for CPU profiles of repeated benchmark runs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few Python functions that run on executors are serialized with the task.
# Executors then need only numpy, pandas and pyarrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
