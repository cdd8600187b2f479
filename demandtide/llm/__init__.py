"""Text corpus preparation for language model training.

Nothing else in the library depends on this package. Its task code is pickled by value with each
task, so the library doesn't need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
