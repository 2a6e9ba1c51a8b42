"""Turn weekly music charts into a track catalog with lyrics, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side helpers by value, so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
