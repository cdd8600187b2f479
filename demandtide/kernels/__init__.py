"""Small NumPy kernels that run inside Spark tasks on aggregates or blocks prepared by Spark.

They import nothing else from this library and are pickled by value with each task, so the
library doesn't need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
