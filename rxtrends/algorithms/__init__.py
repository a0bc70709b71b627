"""Domain-independent distributed algorithms that Spark does not provide.

This package runs in Python workers. It is pickled by value and shipped with each job, so
executors need NumPy, pandas and PyArrow but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
