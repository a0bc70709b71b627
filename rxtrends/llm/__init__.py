"""Operators that turn raw text into training data for language models.

Code that runs in Python workers is pickled by value and shipped with each job, so executors need
NumPy, PyArrow, xxhash and tokenizers but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
