"""Linear algebra kernels that run on Arrow batches inside Spark tasks."""

import sys

from pyspark import cloudpickle

# Serialize this code with the tasks so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
