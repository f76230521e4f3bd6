"""Air-quality features, models and forecasts for any number of stations, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the NumPy helpers are serialized with their tasks and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
